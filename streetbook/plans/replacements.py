"""Queries that resolve and audit code replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators.entries import migrate_entries
from streetbook.operators.graph import connected_groups, follow_chains
from streetbook.operators.replacements import audit_pairs
from streetbook.schema import REPLACEMENTS
from streetbook.sinks.store import Store
from streetbook.sources.tables import InputTables


def replacement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag replacement pairs with a missing or retired target, or an old code that is still current."""
    snapshot = InputTables(spark, data_dir).latest()
    return audit_pairs(snapshot.master(REPLACEMENTS), snapshot.objects())


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively resolve each replaced code to its final replacement."""
    return follow_chains(InputTables(spark, data_dir).latest().master(REPLACEMENTS))


def replacement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each code with a stable ID for its connected component in the replacement graph."""
    return connected_groups(InputTables(spark, data_dir).latest().master(REPLACEMENTS))


def entry_code_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate address entries to current codes, store the old and new codes, and return each entry's outcome."""
    tables = InputTables(spark, data_dir)
    entries = tables.read("address_entries").distinct()
    migrated = migrate_entries(
        entries, replacement_chains(spark, data_dir), tables.latest().current_objects()
    )
    with Store.scratch(spark).update() as transaction:
        return transaction.replace("migrated_entries", migrated).selectExpr(
            "entry_id", "old_code", "outcome", "new_code"
        )
