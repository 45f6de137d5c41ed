"""Spark session management, scratch storage and execution helpers shared by all jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from streetbook.filesystem import FileSystem

T = TypeVar("T")
R = TypeVar("R")

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load generates more classes than the default codegen cache holds, and later loads and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64()}

_settings_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_scratch_lock = threading.Lock()
_scratch_roots: dict[str, str] = {}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("streetbook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. The original is restored when the last overriding thread exits."""
    with _settings_lock:
        value_stack = _active_overrides.setdefault(
            (spark, key), [spark.conf.get(key, None)]
        )
        value_stack.insert(0, value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            value_stack.remove(value)
            if value_stack[0] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value_stack[0])
            if len(value_stack) == 1:
                del _active_overrides[spark, key]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in this context, so the largest step bounds peak disk usage."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _get_scratch_base_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``.

    All such folders lie in one that this process makes for itself and that goes away when the application ends.
    """
    with _scratch_lock:
        base_dir = _get_scratch_base_dir(spark).rstrip("/")
        if base_dir not in _scratch_roots:
            root = f"{base_dir}/streetbook-{uuid.uuid4().hex}"
            fs = FileSystem(spark, root)
            fs.hadoop.mkdirs(fs.path(root))
            fs.hadoop.deleteOnExit(fs.path(root))
            _scratch_roots[base_dir] = root
    return f"{_scratch_roots[base_dir]}/{prefix}-{uuid.uuid4().hex}"


def create_local_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small metadata DataFrame of string and bigint columns. Uses Arrow, so no Python worker is needed."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_measured(
    df: DataFrame, path: str, mode: str = "error", **aggregates: str
) -> dict[str, Any]:
    """Write ``df`` as Parquet and return the row count (``rows``) and named aggregates observed during the write."""
    observation = Observation()
    metric_exprs = {"rows": "count(*)", **aggregates}
    observed_df = df.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items())
    )
    observed_df.write.parquet(path, mode)
    return observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate sizes for join selection.
    """
    path = scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, plus the :func:`write_measured` metrics, so a loop needs one job per iteration."""
    path = scratch_dir(df.sparkSession, "step")
    metrics = write_measured(df, path, **aggregates)
    return df.sparkSession.read.schema(df.schema).parquet(path), metrics


@contextmanager
def passing_dir(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary :func:`scratch_dir` and delete it on exit."""
    path = scratch_dir(spark, prefix)
    try:
        yield path
    finally:
        FileSystem(spark, path).delete(path)


@contextmanager
def staged(
    spark: SparkSession, df: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit, so long-running jobs don't fill up scratch storage."""
    with passing_dir(spark, "staged") as path:
        df.write.parquet(path, partitionBy=partition_by)
        yield spark.read.schema(df.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the configured shuffle partitions, but at least one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` before an explode multiplies its row count.

    The partition count is explicit because adaptive query execution would coalesce partitions based on their size
    before the explode, leaving the work to only a few tasks.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(lambda item=item: action(item) for item in items))
