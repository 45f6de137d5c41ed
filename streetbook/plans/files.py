"""Inspection and ingestion of raw source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.jobs import ingest
from streetbook.operators.deliveries import schema_drift
from streetbook.sinks.store import Store
from streetbook.sources import dbase, delimited
from streetbook.sources.tables import InputTables


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbase.catalog(InputTables(spark, data_dir).read("archive_files"))


def dbf_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered dBASE files, validating each header against the file size."""
    return _read_catalog(spark, data_dir).drop("fields")


def dbf_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the fields of every dBASE file with a readable header."""
    fields = dbase.describe(_read_catalog(spark, data_dir), "file_id", "table_name")
    return fields.selectExpr(
        "file_id", "field_no", "table_name", "field_name", "declared_type", "width"
    )


def dbf_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields added to or removed from a table's files between deliveries."""
    return schema_drift(
        InputTables(spark, data_dir).read("downloads"), _read_catalog(spark, data_dir)
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every valid dBASE file into raw tables and return the records as tab-separated text."""
    with Store.scratch(spark).update() as txn:
        ingest.ingest_archives(txn, InputTables(spark, data_dir).read("archive_files"))
    return ingest.raw_records(txn)


def delimited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tilde-delimited dumps into a raw streets table, quarantining malformed lines."""
    with Store.scratch(spark).update() as txn:
        ingest.load_dumps(txn, InputTables(spark, data_dir).read("text_dumps"))
    return txn.read(ingest.DUMP_ROWS)


def transcode_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each dump as CP1251 and UTF-8, and report both checksums and the characters lost in transcoding."""
    with Store.scratch(spark).update() as txn:
        converted = txn.replace(
            "converted_dumps",
            delimited.transcode(InputTables(spark, data_dir).read("text_dumps")),
        )
    return delimited.compute_checksums(converted)
