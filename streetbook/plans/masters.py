"""Full loads, merges and change tracking for the four master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.functions import codes
from streetbook.jobs.masters import (
    changes_table_name,
    publish_change_feed,
    reload_master,
    sync_master,
)
from streetbook.operators.changes import (
    ACTION_COUNTS,
    compare_releases,
    build_version_history,
    label_merge_actions,
)
from streetbook.operators.relational import aggregate, union_all
from streetbook.schema import (
    ABBREVIATIONS,
    HOUSE_BLOCKS,
    MASTER_TABLES,
    OBJECTS,
    REPLACEMENTS,
    Table,
)
from streetbook.sinks.store import Store
from streetbook.sources.tables import RELEASES, InputTables


def _reload(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    with Store.scratch(spark).update() as txn:
        reload_master(txn, InputTables(spark, data_dir).latest().intake(table))
    return txn.read(table.name)


def objects_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest places and streets into one table, deduplicated on canonical code and status."""
    return _reload(spark, data_dir, OBJECTS)


def abbreviations_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest lookup table of object types."""
    return _reload(spark, data_dir, ABBREVIATIONS)


def replacements_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest distinct mappings from old codes to their replacements."""
    return _reload(spark, data_dir, REPLACEMENTS)


def house_blocks_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest house blocks."""
    return _reload(spark, data_dir, HOUSE_BLOCKS)


def _sync(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    tables = InputTables(spark, data_dir)
    store = Store.scratch(spark)
    with store.update() as txn:
        txn.replace(table.name, tables.previous().master(table))
    with store.update() as txn:
        sync_master(txn, table, tables.latest().master(table))
    return label_merge_actions(
        txn.read(table.name), txn.read(changes_table_name(table)), table.keys
    )


def objects_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest objects into the stored previous release and report the merge action per key."""
    return _sync(spark, data_dir, OBJECTS)


def abbreviations_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest object types into the stored previous release and report the merge action per key."""
    return _sync(spark, data_dir, ABBREVIATIONS)


def replacements_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest replacement pairs into the stored previous release and report the merge action per pair."""
    return _sync(spark, data_dir, REPLACEMENTS)


def house_blocks_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest house blocks into the stored previous release and report the merge action per key."""
    return _sync(spark, data_dir, HOUSE_BLOCKS)


def _build_change_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    intake = InputTables(spark, data_dir).every_release().intake(table)
    with Store.scratch(spark).update() as txn:
        return publish_change_feed(txn, intake, RELEASES[1:])


def object_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the before and after images of the objects changed in each release."""
    return _build_change_feed(spark, data_dir, OBJECTS)


def block_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the before and after images of the house blocks changed in each release."""
    return _build_change_feed(spark, data_dir, HOUSE_BLOCKS)


def object_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each object version with the range of releases in which it was valid (SCD Type 2)."""
    objects = (
        InputTables(spark, data_dir)
        .every_release()
        .intake(OBJECTS)
        .accepted("release_no")
    )
    with Store.scratch(spark).update() as txn:
        return txn.replace(
            "object_history", build_version_history(objects, OBJECTS, RELEASES)
        )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each release's raw row counts with its loaded, malformed, duplicate and conflicting rows."""
    snapshot = InputTables(spark, data_dir).every_release()
    return union_all(
        snapshot.intake(table)
        .reconcile("release_no")
        .selectExpr(f"'{table.name}' AS table_name", "*")
        for table in MASTER_TABLES
    )


def release_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per release and region to help detect a faulty snapshot before it is applied."""
    snapshot = InputTables(spark, data_dir).every_release()
    actions = union_all(
        compare_releases(
            snapshot.intake(table).accepted("release_no"), table, RELEASES[1:]
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "release_no",
            f"{codes.region('code')} AS region_code",
            "action",
        )
        for table in (OBJECTS, HOUSE_BLOCKS)
    )
    return aggregate(
        actions,
        ["table_name", "release_no", "region_code"],
        **ACTION_COUNTS,
        kept="count_if(action = 'keep')",
        changed_share="count_if(action != 'keep') / count(*)",
    )
