"""Streaming jobs, each run until it has processed all available data in the input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streetbook.jobs.ingest import ingest_summary
from streetbook.operators.rendering import join_lists
from streetbook.schema import HOUSE_INDEX
from streetbook.sinks.store import StoreVersion, Store
from streetbook.sources.tables import RELEASES, InputTables
from streetbook.streaming import classifier, traffic, watch


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[InputTables, Store], StreamingQuery],
) -> StoreVersion:
    store = Store.scratch(spark)
    start_query(InputTables(spark, data_dir), store).awaitTermination()
    return store.edition()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dBASE files as they arrive, then count files and stored records per download and table."""
    return ingest_summary(_run_stream_to_completion(spark, data_dir, watch.archives))


def stream_objects_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the objects table from a stream of rows from all releases."""
    return classifier.read_streamed_objects(
        _run_stream_to_completion(spark, data_dir, watch.objects)
    )


def stream_house_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the house index from a stream of block upserts."""
    store_version = _run_stream_to_completion(
        spark, data_dir, partial(watch.house_index, release=RELEASES[-1])
    )
    return join_lists(store_version.read(HOUSE_INDEX.name))


def stream_version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each feed's available version, and whether a load is due, from a stream of fetches."""
    states_df = _run_stream_to_completion(spark, data_dir, watch.feed_states).read(
        traffic.FEED_STATES
    )
    return states_df.selectExpr(
        "feed", "checks", "last_checked_at", "offer.version", "load_due"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed fetches per loader and day, with failures broken down by reason."""
    return _run_stream_to_completion(spark, data_dir, watch.fetch_health).read(
        traffic.FETCH_HEALTH
    )


def stream_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate user-entered addresses as they arrive, and count the verdicts per day and region."""
    return _run_stream_to_completion(
        spark, data_dir, partial(watch.entry_checks, release=RELEASES[-1])
    ).read(traffic.VERDICT_COUNTS)
