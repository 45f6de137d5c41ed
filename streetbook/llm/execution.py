"""Execution helpers for corpus operators: Arrow batches in Python tasks and intermediate tables in shared storage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, length

from streetbook.filesystem import FileSystem
from streetbook.llm.arrays import text_slices
from streetbook.runtime import (
    shuffle_cleanup,
    scratch_dir,
    session_setting,
    write_measured,
)

# The `text` column sanitised for Python tasks: nulls become empty strings and invalid UTF-8 is replaced.
TEXT = "make_valid_utf8(coalesce(string(text), ''))"

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's sources to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = scratch_dir(spark, "library") + ".zip"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.uri(path))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so a task's working arrays don't grow with Spark's batch size."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to each small batch of a DataFrame with a ``text`` column."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(batch)) for batch in split_batches(batches))

    return map_batches(df, transform_batches, schema)


def text_column(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Compute a column by applying ``func`` to ``text`` in small batches. All other columns stay in the JVM."""

    def apply_in_slices(texts):
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    ship_library(spark)
    return arrow_udf(apply_in_slices, result_type)(expr(TEXT))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if it exists as an integer column."""
    updated_df = docs.withColumn("text", text)
    dtypes = dict(docs.dtypes)
    if dtypes.get("n_chars") in ("int", "bigint"):
        return updated_df.withColumn("n_chars", length("text").cast(dtypes["n_chars"]))
    return updated_df


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which AQE uses a shuffled hash join if all partitions of one side are small enough.

    This avoids sorting either side. Unlike a hint, it still uses a sort-merge join, which can spill, for larger inputs.
    Sizes are measured after compression, so it is intended for rows of hashes.
    """
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return session_setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", threshold
    )


class Workspace:
    """The intermediate tables of one operator call, under ``spark.checkpoint.dir``.

    They have no lineage and outlive any executor. A step's shuffle files are freed as soon as its table is written,
    and the tables when the ``with`` block ends, so disk use follows the largest step and not the sum of all steps.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._paths: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._paths:
            FileSystem(self.spark, path).delete(path)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` for use inside the ``with`` block."""
        return self.save_counted(df)[0]

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`save`, but also return the row count."""
        self._paths.append(scratch_dir(self.spark, "work"))
        return self._write(df, self._paths[-1])

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a result that stays readable until the application ends."""
        return self._write(df, scratch_dir(self.spark, "result"))[0]

    def _write(self, df: DataFrame, path: str) -> tuple[DataFrame, int]:
        with shuffle_cleanup(self.spark):
            row_count = write_measured(df, path)["rows"]
        return self.spark.read.schema(df.schema).parquet(path), row_count
