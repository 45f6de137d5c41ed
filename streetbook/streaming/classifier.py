"""Streaming ingestion of the address classifier: archive files, objects and house blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetbook.jobs.indexes import update_house_index
from streetbook.jobs.ingest import ingest_archives
from streetbook.jobs.masters import rejects_table_name
from streetbook.operators.branches import CodePrefixFilter
from streetbook.operators.changes import get_changed_keys, build_upsert_patch
from streetbook.operators.masters import StagingTable, union_places_and_streets
from streetbook.operators.relational import aggregate, semi_join, nulls_last_sort_key
from streetbook.runtime import run_concurrently, staged
from streetbook.schema import HOUSE_BLOCKS, OBJECTS
from streetbook.sinks.store import Transaction, StoreVersion, Store
from streetbook.streaming.runner import write_stream_to_store


def stream_archives(
    files: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the records of incoming dBASE files to the raw tables."""
    return write_stream_to_store(
        files, store, "archives", ingest_archives, trigger_interval
    )


def _upsert_releases(txn: Transaction, staging: StagingTable) -> None:
    """Upsert each key's row from its latest release, tracking the first and last release it appeared in.

    Existing and incoming rows are merged in a single aggregation that is idempotent and order-independent.
    """
    table = staging.table
    rows = staging.accepted("release_no").selectExpr(
        *table.columns, "release_no AS first_release", "release_no AS last_release"
    )
    changed_keys = get_changed_keys(rows, table.keys)
    if table.name in txn:
        existing = CodePrefixFilter.around(changed_keys).within(txn.read(table.name))
        rows = rows.unionByName(semi_join(existing, changed_keys, table.keys))
    latest_payload = f"min(struct(-bigint(last_release), {nulls_last_sort_key(table.payload)} AS payload)).payload"
    merged = aggregate(
        rows,
        table.keys,
        newest=latest_payload,
        first_release="min(first_release)",
        last_release="max(last_release)",
    )
    merged = merged.selectExpr(
        *table.keys,
        *(f"newest.{column}" for column in table.payload),
        "first_release",
        "last_release",
    )
    run_concurrently(
        txn.spark,
        lambda: txn.patch(table.name, build_upsert_patch(merged, table.keys)),
        lambda: txn.append(rejects_table_name(table), staging.malformed()),
    )


def stream_objects(
    places: DataFrame,
    streets: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert raw places and streets into the objects table. Releases may arrive in any order."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _upsert_releases(txn, StagingTable(OBJECTS, batch_df))

    return write_stream_to_store(
        union_places_and_streets(places, streets),
        store,
        "objects",
        process_batch,
        trigger_interval,
    )


def read_streamed_objects(version: StoreVersion) -> DataFrame:
    """Read the objects written by :func:`stream_objects`, flagging those in the latest release seen as ``live``."""
    objects = version.read(OBJECTS.name)
    latest_release = objects.selectExpr("max(last_release)").scalar()
    return objects.withColumn("live", objects.last_release == latest_release)


def stream_house_index(
    houses: DataFrame,
    load_objects: Callable[[], DataFrame],
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming house blocks and rebuild the house index for only the codes in each batch.

    ``load_objects`` is called per batch and returns the stored table from which postcodes are inherited.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        staging = StagingTable(HOUSE_BLOCKS, batch_df)
        _upsert_releases(txn, staging)
        with staged(
            txn.spark, get_changed_keys(staging.accepted(), ["code"])
        ) as changed_codes:
            update_house_index(txn, changed_codes, load_objects())

    return write_stream_to_store(
        houses, store, "house_index", process_batch, trigger_interval
    )
