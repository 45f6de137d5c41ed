"""Full builds and incremental refreshes of the keyword and house indexes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streetbook.jobs import indexes
from streetbook.jobs.masters import changes_table_name, sync_master
from streetbook.operators.hierarchy import find_nearest_postcode
from streetbook.operators.houses import expand_house_listings, resolve_houses
from streetbook.operators.masters import Snapshot
from streetbook.operators.relational import lookup
from streetbook.operators.rendering import join_lists
from streetbook.runtime import (
    run_concurrently,
    create_local_df,
    map_concurrently,
    staged,
)
from streetbook.schema import HOUSE_BLOCKS, HOUSE_INDEX, KEYWORD_INDEX, OBJECTS
from streetbook.sinks.store import Transaction, Store
from streetbook.sources.tables import RELEASES, InputTables

_INDEX_SOURCE_TABLES = (HOUSE_BLOCKS, OBJECTS)
_DRAIN_REPORT_TABLES = {
    "object_changes": changes_table_name(OBJECTS),
    "block_changes": changes_table_name(HOUSE_BLOCKS),
    "keyword_index": KEYWORD_INDEX.name,
    "house_index": HOUSE_INDEX.name,
}


def keyword_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the inverted index from name keywords to objects."""
    with Store.scratch(spark).update() as txn:
        indexes.rebuild_keyword_index(
            txn, InputTables(spark, data_dir).latest().objects()
        )
    return txn.read(KEYWORD_INDEX.name)


def keyword_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the previous release's keyword index with the objects changed in the latest release."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    with store.update() as txn:
        indexes.rebuild_keyword_index(
            txn, txn.replace(OBJECTS.name, tables.previous().objects())
        )
    with store.update() as txn:
        sync_master(txn, OBJECTS, tables.latest().objects())
        indexes.refresh_keyword_index(txn)
    changes = txn.read(changes_table_name(OBJECTS)).selectExpr(*OBJECTS.keys, "action")
    return lookup(txn.read(KEYWORD_INDEX.name), changes, OBJECTS.keys).selectExpr(
        *KEYWORD_INDEX.columns, "action IS NOT NULL AS rebuilt"
    )


def house_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each block's house list into one row per listed house."""
    listings = expand_house_listings(InputTables(spark, data_dir).latest().blocks())
    return listings.selectExpr(
        "code", "code_ext", "token_no", "house", "is_literal", "idx", "ifns", "ocato"
    )


def ancestor_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each object and block code, find the nearest object with a postcode: itself or an ancestor."""
    snapshot = InputTables(spark, data_dir).latest()
    objects = snapshot.objects()
    target_codes = snapshot.intake(OBJECTS).accepted().selectExpr("code")
    target_codes = target_codes.unionByName(
        snapshot.intake(HOUSE_BLOCKS).accepted().selectExpr("code")
    ).distinct()
    return target_codes.join(
        find_nearest_postcode(target_codes, objects), "code", "left"
    )


def house_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each house to a single postcode, tax office and territory, and report the postcode's source."""
    snapshot = InputTables(spark, data_dir).latest()
    return resolve_houses(snapshot.blocks(), snapshot.objects())


def house_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index of each street's houses by postcode, tax office and territory."""
    snapshot = InputTables(spark, data_dir).latest()
    with staged(spark, snapshot.blocks()) as blocks, Store.scratch(
        spark
    ).update() as txn:
        indexes.rebuild_house_index(txn, blocks, snapshot.objects())
    return join_lists(txn.read(HOUSE_INDEX.name))


def _store_masters(txn: Transaction, snapshot: Snapshot) -> list[DataFrame]:
    return map_concurrently(
        txn.spark,
        lambda table: txn.replace(table.name, snapshot.master(table)),
        _INDEX_SOURCE_TABLES,
    )


def _merge_masters(txn: Transaction, snapshot: Snapshot) -> None:
    map_concurrently(
        txn.spark,
        lambda table: sync_master(txn, table, snapshot.master(table)),
        _INDEX_SOURCE_TABLES,
    )


def _build_and_patch_house_index(
    spark: SparkSession, data_dir: str, cascade: bool
) -> DataFrame:
    """Index the previous release, merge the latest, refresh the index, and add the ``cause`` of each rebuilt row."""
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    with store.update() as txn:
        indexes.rebuild_house_index(txn, *_store_masters(txn, tables.previous()))
    with store.update() as txn:
        _merge_masters(txn, tables.latest())
        indexes.refresh_house_index(txn, cascade)
    return lookup(
        join_lists(txn.read(HOUSE_INDEX.name)),
        txn.read(indexes.REBUILT_CODES),
        ["code"],
    )


def house_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous release's house index, rebuilding only codes whose blocks changed in the latest release."""
    index = _build_and_patch_house_index(spark, data_dir, cascade=False)
    return index.selectExpr(*HOUSE_INDEX.columns, "cause IS NOT NULL AS rebuilt")


def house_index_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the previous release's house index, also cascading postcode changes to the houses that inherit them."""
    index = _build_and_patch_house_index(spark, data_dir, cascade=True)
    return index.selectExpr(*HOUSE_INDEX.columns, "coalesce(cause, 'none') AS cause")


def change_log_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate consumer lag and report the row counts of both change logs and indexes before and after each purge.

    Only the keyword index is refreshed after merging the second release, and only the house index after the third.
    The keyword index then catches up. A change is retained until every index that depends on it has consumed it.
    Superseded directories are deleted immediately.
    """
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark, keep=1)
    rows = []
    with store.update() as txn:
        blocks, objects = _store_masters(txn, tables.release(RELEASES[0]))
        run_concurrently(
            spark,
            lambda: indexes.rebuild_keyword_index(txn, objects),
            lambda: indexes.rebuild_house_index(txn, blocks, objects),
        )
    keyword_fn = indexes.refresh_keyword_index
    house_fn = partial(indexes.refresh_house_index, cascade=True)
    for stage, (release, refresh) in enumerate(
        [(RELEASES[1], keyword_fn), (RELEASES[2], house_fn), (None, keyword_fn)], 1
    ):
        with store.update() as before:
            if release:
                _merge_masters(before, tables.release(release))
            refresh(before)
        with store.update() as after:
            indexes.purge_consumed_changes(after)
        rows += [
            (stage, label, before.count(name), after.count(name))
            for label, name in _DRAIN_REPORT_TABLES.items()
        ]
    report = create_local_df(
        spark,
        "stage bigint, table_name string, rows_before bigint, rows_after bigint",
        rows,
    )
    return report.selectExpr("int(stage) AS stage", "* EXCEPT (stage)")
