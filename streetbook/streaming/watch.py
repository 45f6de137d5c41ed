"""Entry points for the streaming jobs, which watch a directory of input tables for new files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetbook.operators.branches import range_partition_by_code
from streetbook.operators.houses import resolve_sets
from streetbook.operators.masters import Snapshot
from streetbook.runtime import scratch_dir, get_parallelism
from streetbook.sinks.store import Store
from streetbook.sources.tables import InputTables
from streetbook.streaming import classifier, traffic


def _make_refreshing_loader(
    tables: InputTables,
    release: int | None,
    transform: Callable[[Snapshot], DataFrame],
    *raw_tables: str,
) -> Callable[[], DataFrame]:
    """Return a loader for a table derived from ``release`` (default: latest), rebuilt when the raw files change."""
    path, cached_df, cached_files = scratch_dir(tables.spark, "release"), None, None

    def load() -> DataFrame:
        nonlocal cached_df, cached_files
        input_files = {
            path
            for name in raw_tables
            for path in tables.read(f"raw_{name}").inputFiles()
        }
        if input_files != cached_files:
            derived_df = transform(
                tables.release(release or tables.newest_release(*raw_tables))
            )
            range_partition_by_code(
                derived_df, get_parallelism(tables.spark)
            ).write.parquet(path, "overwrite")
            cached_df, cached_files = (
                tables.spark.read.schema(derived_df.schema).parquet(path),
                input_files,
            )
        return cached_df

    return load


def archives(
    tables: InputTables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Ingest incoming dBASE files."""
    return classifier.stream_archives(tables.stream("archive_files"), store, every)


def objects(
    tables: InputTables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert raw places and streets."""
    return classifier.stream_objects(
        tables.stream("raw_places"), tables.stream("raw_streets"), store, every
    )


def house_index(
    tables: InputTables,
    store: Store,
    every: str | None = None,
    release: int | None = None,
) -> StreamingQuery:
    """Upsert raw house blocks and index them using the objects of ``release`` (default: latest as of each batch)."""
    load_objects = _make_refreshing_loader(
        tables, release, Snapshot.objects, "places", "streets"
    )
    return classifier.stream_house_index(
        tables.stream("raw_houses"), load_objects, store, every
    )


def feed_states(
    tables: InputTables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track which feeds have a load due."""
    return traffic.stream_feed_states(
        tables.stream("fetches"), tables.read("load_log"), store, every
    )


def fetch_health(
    tables: InputTables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily check counts per loader host."""
    return traffic.stream_fetch_health(tables.stream("fetches"), store, every)


def entry_checks(
    tables: InputTables,
    store: Store,
    every: str | None = None,
    release: int | None = None,
) -> StreamingQuery:
    """Validate address entries against the houses of ``release`` (default: latest as of each batch)."""

    def build_house_sets(snapshot: Snapshot) -> DataFrame:
        return resolve_sets(snapshot.blocks(), snapshot.objects())

    load_house_sets = _make_refreshing_loader(
        tables, release, build_house_sets, "places", "streets", "houses"
    )
    return traffic.stream_entry_checks(
        tables.stream("address_entries"), load_house_sets, store, every
    )


STREAMING_JOBS = {
    job.__name__: job
    for job in (archives, objects, house_index, feed_states, fetch_health, entry_checks)
}
