"""Generic relational operators designed to tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from streetbook.schema import Table


def aggregate(df: DataFrame, keys: Iterable[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregates, using each keyword as the output column name."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS `{name}`") for name, sql in agg_exprs.items())
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nulls_last_sort_key(columns: Iterable[str]) -> str:
    """Return a struct expression that sorts by ``columns`` in ascending order with nulls last."""
    return f"struct({', '.join(f'isnull({column}) AS no_{column}, {column}' for column in columns)})"


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate deterministically, keeping each key's first row when sorted by the non-key columns, nulls last."""
    columns = df.columns
    value_columns = [column for column in columns if column not in keys]
    if not value_columns:
        return df.distinct()
    min_rows = aggregate(
        df, keys, least_row=f"min({nulls_last_sort_key(value_columns)})"
    )
    return min_rows.selectExpr(
        *(column if column in keys else f"least_row.{column}" for column in columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Keep each key's first ``limit`` rows, with a 1-based ``rank_no``. ``order_by`` must define a total order.

    Spark applies the limit in every input partition before the shuffle, so each partition contributes at most
    ``limit`` rows for a hot key.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{rank_expr} AS rank_no").filter(f"rank_no <= {limit}")


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``key_hash``. Codes share long prefixes, so sorting is much faster with the hash as the leading key."""
    return df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS key_hash")


def collect_sorted(
    df: DataFrame, keys: Sequence[str], value_expr: str, alias: str
) -> DataFrame:
    """Collect each key's values into a sorted array. Use only when the row count per key has a known bound."""
    grouped = aggregate(
        with_key_hash(df, keys),
        ["key_hash", *keys],
        **{alias: f"sort_array(collect_list({value_expr}))"},
    )
    return grouped.drop("key_hash")


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``table``.

    Spark broadcasts a side if it is small enough. Otherwise adaptive query execution splits a skewed partition across
    tasks, but only if both sides come directly from a shuffle and the next operator doesn't reuse the join's
    partitioning. Grouping by ``keys`` immediately before or after the join would disable that optimisation.
    Adding the key hash to the join keys gives the join a distinct partitioning and a cheap leading sort key.
    """
    return (
        with_key_hash(rows, keys)
        .join(with_key_hash(table, keys), ["key_hash", *keys], how)
        .drop("key_hash")
    )


def lookup_where(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], condition: str
) -> DataFrame:
    """Perform a left :func:`lookup` on ``keys`` with an additional join ``condition``."""
    key_aliases = {key: f"table_{key}" for key in ("key_hash", *keys)}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in key_aliases.items()), f"({condition})"]
    )
    renamed = with_key_hash(table, keys).withColumnsRenamed(key_aliases)
    return (
        with_key_hash(rows, keys)
        .join(renamed, expr(join_condition), "left")
        .drop("key_hash", *key_aliases.values())
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(rows, other.selectExpr(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return lookup(rows, other.selectExpr(*keys), keys, "left_anti")
