"""Ordered scans over groups that are too large for a single task.

A window function processes each group in one task. These operators first split a group into *slices*, contiguous
ranges of its sort order. Windows run within each slice, and one summary row per slice propagates results across them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetbook.operators.relational import aggregate
from streetbook.runtime import materialize_measured

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into roughly equal slices regardless of skew. ``order_by`` must define a total order.

    Adds ``slice_no`` and a unique ``serial_no`` that starts at 1 and increases in sort order, possibly with gaps. The
    result is materialized because the range boundaries are sampled and must be the same for all downstream consumers.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = partitioned.selectExpr(
        "*",
        "spark_partition_id() AS slice_no",
        f"monotonically_increasing_id() % {1 << _ROW_BITS} + 1 AS row_no",
    )
    sliced, metrics = materialize_measured(numbered, longest="coalesce(max(row_no), 0)")
    return sliced.selectExpr(
        "* EXCEPT (row_no)", f"slice_no * {metrics['longest']}L + row_no AS serial_no"
    )


def scan_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the previous and next non-null values of ``value_expr``.

    The values are returned in ``value_before`` and ``value_after``. ``df`` must have non-null keys and a ``slice_no``
    column that is non-decreasing when sorted by ``order_by``.
    """
    partition_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    sort_key = f"IF({value_expr} IS NULL, NULL, struct({order_sql}))"
    summaries = aggregate(
        df,
        [*keys, "slice_no"],
        size="count(*)",
        opening=f"min_by({value_expr}, {sort_key})",
        closing=f"max_by({value_expr}, {sort_key})",
    )
    group_window = f"OVER (PARTITION BY {partition_sql} ORDER BY slice_no)"
    slice_boundaries = summaries.selectExpr(
        *keys,
        "slice_no",
        f"sum(size) {group_window} - size AS rows_before",
        f"lag(closing) IGNORE NULLS {group_window} AS from_earlier",
        f"lead(opening) IGNORE NULLS {group_window} AS from_later",
    )
    slice_window = f"OVER (PARTITION BY {partition_sql}, slice_no ORDER BY {order_sql})"
    return df.join(slice_boundaries, [*keys, "slice_no"]).selectExpr(
        *df.columns,
        f"rows_before + row_number() {slice_window} AS position",
        f"coalesce(lag({value_expr}) IGNORE NULLS {slice_window}, from_earlier) AS value_before",
        f"coalesce(lead({value_expr}) IGNORE NULLS {slice_window}, from_later) AS value_after",
    )
