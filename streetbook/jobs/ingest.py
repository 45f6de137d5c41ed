"""Ingest source files into raw tables, keeping all fields as strings."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame

from streetbook.functions.text import literal
from streetbook.operators.relational import aggregate, lookup, union_all
from streetbook.runtime import (
    run_concurrently,
    create_local_df,
    map_concurrently,
    staged,
)
from streetbook.sinks.store import Transaction, StoreVersion
from streetbook.sources import dbase, delimited

log = logging.getLogger(__name__)

# Catalog of every dBASE file seen so far, with its state. Corrupt files are listed here but not loaded.
INGESTED_FILES = "ingested_files"
RAW_PREFIX = "raw/"
DUMP_ROWS = "dumped_streets"
DUMP_REJECTS = "dumped_streets_rejects"

# Lineage columns for raw rows. The names exceed the dBASE field name limit, so they can't collide with source fields.
LINEAGE_COLUMNS = {
    "file_id": "source_file_id",
    "download_id": "source_download_id",
    "record_no": "source_record_no",
}

# Spark column names are case-insensitive, and a header may contain duplicate names or arbitrary bytes.
_SANITIZED_NAMES = r"transform(fields, field -> upper(regexp_replace(field.name, r'[^\p{L}\p{N}_]|\A\z', '_')))"
_UNIQUE_NAMES = "transform(plain, (name, n) -> IF(array_position(plain, name) = n + 1, name, name || '#' || (n + 1)))"


def _bucket(table_name: str) -> str:
    return f"pmod(hash({table_name}), 1024)"


def _columns_by_table(catalog: DataFrame) -> dict[str, list[str]]:
    """Return each raw table's column names, merged across its valid files, in header order."""
    columns_df = catalog.filter("state = 'ok'").selectExpr(
        "table_name", "posexplode(columns) AS (position, name)"
    )
    schemas = defaultdict(list)
    column_rows = aggregate(
        columns_df, ["table_name", "name"], position="min(position)"
    ).collect()
    for row in sorted(column_rows, key=lambda row: (row.position, row.name)):
        schemas[row.table_name].append(row.name)
    return schemas


def ingest_archives(
    txn: Transaction, files: DataFrame, slice_bytes: int = dbase.SLICE_BYTES
) -> None:
    """Append the records of all valid dBASE files to one raw table per table name.

    The files are read once. Their slices are partitioned by table name hash, so each write scans only its own bucket.
    """
    bucketed_slices = (
        dbase.slice_files(files, slice_bytes)
        .selectExpr("*", f"{_SANITIZED_NAMES} AS plain")
        .selectExpr(
            "* EXCEPT (plain)",
            f"{_UNIQUE_NAMES} AS columns",
            f"{_bucket('table_name')} AS bucket",
        )
    )
    with staged(txn.spark, bucketed_slices, partition_by="bucket") as slices:
        catalog = slices.filter("skipped = 0").selectExpr(
            *dbase.CATALOG_COLUMNS, "columns"
        )
        (_, metrics), schemas = run_concurrently(
            txn.spark,
            lambda: txn.append_measured(
                INGESTED_FILES, catalog, damaged="count_if(state != 'ok')"
            ),
            lambda: _columns_by_table(catalog),
        )
        if metrics["damaged"]:
            log.warning(
                "skipping %d damaged files; see the table %s",
                metrics["damaged"],
                INGESTED_FILES,
            )

        def load_table(table_name: str) -> None:
            table_slices = slices.filter(
                f"bucket = {_bucket(literal(table_name))} AND table_name = {literal(table_name)}"
            )
            columns = {
                f"column_{i}": name for i, name in enumerate(schemas[table_name])
            }
            records = dbase.decode_slices(table_slices, columns, names="columns")
            select_exprs = (
                f"{column} AS `{name}`"
                for column, name in (LINEAGE_COLUMNS | columns).items()
            )
            txn.append(RAW_PREFIX + table_name, records.selectExpr(*select_exprs))

        map_concurrently(txn.spark, load_table, schemas)


def raw_tables(store_version: StoreVersion) -> dict[str, DataFrame]:
    """Return the raw tables keyed by table name, such as ``STREETS.DBF``."""
    return {
        name.removeprefix(RAW_PREFIX): store_version.read(name)
        for name in store_version.names()
        if name.startswith(RAW_PREFIX)
    }


def _record_texts(table: DataFrame, files: DataFrame) -> DataFrame:
    columns = [
        column for column in table.columns if column not in LINEAGE_COLUMNS.values()
    ]
    name_literals = ", ".join(map(literal, columns))
    column_refs = ", ".join(f"`{column}`" for column in columns)
    positions = (
        f"transform(columns, name -> int(array_position(array({name_literals}), name)))"
    )
    rows = table.selectExpr(
        *(f"{column} AS {name}" for name, column in LINEAGE_COLUMNS.items()),
        f"array({column_refs}) AS cells",
    )
    text_expr = r"array_join(transform(picks, pick -> element_at(cells, pick)), '\t')"
    return lookup(
        rows,
        files.selectExpr("file_id", "table_name", f"{positions} AS picks"),
        ["file_id"],
    ).selectExpr(
        "file_id",
        "record_no",
        "download_id",
        "table_name",
        f"{text_expr} AS record_text",
    )


def raw_records(store_version: StoreVersion) -> DataFrame:
    """Return the rows of all raw tables, with fields tab-separated in source header order as ``record_text``."""
    files = store_version.read(INGESTED_FILES)
    record_dfs = [
        _record_texts(table, files.filter(f"table_name = {literal(table_name)}"))
        for table_name, table in raw_tables(store_version).items()
    ]
    schema = "file_id bigint, record_no bigint, download_id bigint, table_name string, record_text string"
    return (
        union_all(record_dfs)
        if record_dfs
        else create_local_df(store_version.spark, schema, [])
    )


def ingest_summary(store_version: StoreVersion) -> DataFrame:
    """Count files, corrupt files and ingested records per download and table name."""
    keys = ["download_id", "table_name"]
    dfs = [store_version.read(INGESTED_FILES).selectExpr(*keys, "state")]
    for table_name, table in raw_tables(store_version).items():
        dfs.append(
            table.selectExpr(
                "source_download_id AS download_id",
                f"{literal(table_name)} AS table_name",
            )
        )
    return aggregate(
        union_all(dfs),
        keys,
        files="count(state)",
        damaged_files="count_if(state != 'ok')",
        records="count_if(state IS NULL)",
    )


def load_dumps(
    txn: Transaction, dumps: DataFrame, chunk_bytes: int = delimited.CHUNK_BYTES
) -> None:
    """Append street records from text dumps to a raw table, and malformed lines to a rejects table."""
    rows, rejects = delimited.split_fields(delimited.read_lines(dumps, chunk_bytes))
    run_concurrently(
        txn.spark,
        lambda: txn.append(DUMP_ROWS, rows),
        lambda: txn.append(DUMP_REJECTS, rejects),
    )
