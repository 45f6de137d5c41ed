"""File exports for consumers outside Spark.

Each export is written to a new directory in the store and atomically replaces the previous export of the same name
when the transaction commits. Consumers therefore never see a partial export or stale files from an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions.codepages import WINDOWS_ENCODING, code_pages, decode, encode
from streetbook.functions.text import escape_for_bulk_load, tab_separated
from streetbook.sinks.store import Transaction, StoreVersion


def write_bulk_text(
    txn: Transaction, name: str, df: DataFrame, encoding: str = WINDOWS_ENCODING
) -> None:
    """Export tab-separated text in the format expected by ``COPY`` and ``LOAD DATA``."""
    line_expr = tab_separated(
        escape_for_bulk_load(f"string({column})") for column in df.columns
    )
    # The text writer passes a string's bytes through unchanged, regardless of their encoding.
    with code_pages(df.sparkSession):
        lines_df = df.selectExpr(f"string({encode(line_expr, encoding)}) AS value")
    txn.replace_export(name, lambda path: lines_df.write.text(path, lineSep="\n"))


def read_bulk_text(
    store_version: StoreVersion, name: str, encoding: str = WINDOWS_ENCODING
) -> DataFrame:
    """Read a :func:`write_bulk_text` export into a ``line`` column, decoded but still escaped."""
    lines_df = store_version.spark.read.text(
        store_version.exports()[name], lineSep="\n"
    )
    with code_pages(store_version.spark):
        return lines_df.selectExpr(f"{decode('binary(value)', encoding)} AS line")


def write_partitioned(
    txn: Transaction, name: str, df: DataFrame, partition_column: str
) -> DataFrame:
    """Export Parquet partitioned by ``partition_column``, and read the result back."""
    txn.replace_export(
        name, lambda path: df.write.parquet(path, partitionBy=partition_column)
    )
    return (
        txn.spark.read.schema(df.schema)
        .parquet(txn.exports()[name])
        .selectExpr(*df.columns)
    )
