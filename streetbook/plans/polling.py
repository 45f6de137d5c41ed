"""Queries over the HTTP responses of polled snapshot feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.jobs.audit import import_load_log, record_fetches
from streetbook.operators.polling import apply_version_gate, last_loads, parse_responses
from streetbook.sinks.store import Store
from streetbook.sources.tables import InputTables


def fetch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTTP status and the snapshot version of each fetch."""
    fetches = InputTables(spark, data_dir).read("fetches")
    return parse_responses(fetches.selectExpr("fetch_id", "feed", "headers")).distinct()


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded version of each feed."""
    return last_loads(InputTables(spark, data_dir).read("load_log"))


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each fetched snapshot should be loaded, in both normal and forced mode."""
    return apply_version_gate(
        fetch_metadata(spark, data_dir), InputTables(spark, data_dir).read("load_log")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each fetch as a check and each accepted fetch as a load, in chronological order, and return the loads."""
    tables = InputTables(spark, data_dir)
    with Store.scratch(spark).update() as txn:
        import_load_log(txn, tables.read("load_log"))
        loads = record_fetches(txn, tables.read("fetches"))
    return loads.selectExpr(
        "fetch_id",
        "feed",
        "hostname",
        "lm AS version",
        "previous_version",
        "checks",
        "load_id",
    )
