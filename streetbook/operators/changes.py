"""Change data capture: diff snapshots and apply the changes to tables.

A change record has the table's key columns, an ``action``, and the full ``before`` and ``after`` row images as structs.
Inserts have no before image and deletes have no after image. Keys must be unique and non-null on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetbook.operators.relational import (
    aggregate,
    semi_join,
    anti_join,
    nulls_last_sort_key,
    with_key_hash,
)
from streetbook.schema import Table

_ACTION_EXPR = """CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'
    WHEN before = after THEN 'keep' ELSE 'update' END"""

ACTION_COUNTS = {
    "inserted": "count_if(action = 'insert')",
    "updated": "count_if(action = 'update')",
    "deleted": "count_if(action = 'delete')",
}


@dataclass(frozen=True)
class Patch:
    """Deletes all rows matching the distinct ``touched`` keys and inserts ``rows``, whose keys must be among them."""

    keys: Sequence[str]
    touched: DataFrame
    rows: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        return (
            anti_join(df, self.touched, self.keys)
            .unionByName(self.rows)
            .selectExpr(*df.columns)
        )


def build_upsert_patch(updates: DataFrame, keys: Sequence[str]) -> Patch:
    """Build a patch that upserts ``updates``, which must have unique keys."""
    return Patch(keys, updates.selectExpr(*keys), updates)


def diff(stored: DataFrame, snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored`` into ``snapshot``, using null-safe equality."""
    image_expr = f"struct({', '.join(stored.columns)})"
    before = stored.selectExpr(*keys, f"{image_expr} AS before")
    after = snapshot.selectExpr(*keys, f"{image_expr} AS after")
    changed = before.join(after, list(keys), "full").filter("NOT before <=> after")
    return changed.selectExpr(*keys, f"{_ACTION_EXPR} AS action", "before", "after")


def compute_net_changes(
    changes: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Collapse each key's changes, ordered by ``order_by``, into one. Keys with no net change are dropped."""
    net_changes = aggregate(
        changes,
        keys,
        before=f"min_by(before, {order_by})",
        after=f"max_by(after, {order_by})",
    )
    return net_changes.filter("NOT before <=> after").selectExpr(
        *keys, f"{_ACTION_EXPR} AS action", "before", "after"
    )


def build_diff_patch(
    stored: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> Patch:
    """Build a patch that turns ``stored`` into ``desired``. Keys need not be unique."""
    signed_rows = stored.selectExpr("*", "-1 AS side").unionByName(
        desired.selectExpr("*", "1 AS side")
    )
    changed_keys = get_changed_keys(
        aggregate(signed_rows, stored.columns, surplus="sum(side)").filter(
            "surplus != 0"
        ),
        keys,
    )
    return Patch(keys, changed_keys, semi_join(desired, changed_keys, keys))


def select_row_images(changes: DataFrame, image_column: str) -> DataFrame:
    """Return the ``before`` or ``after`` row images, skipping changes where that image is null."""
    return changes.filter(f"{image_column} IS NOT NULL").selectExpr(f"{image_column}.*")


def get_changed_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct values of ``keys``, which may be a subset of the key columns of ``changes``."""
    return changes.selectExpr(*keys).distinct()


def build_forward_patch(changes: DataFrame, keys: Sequence[str]) -> Patch:
    """Build a patch that applies the changes."""
    return Patch(keys, changes.selectExpr(*keys), select_row_images(changes, "after"))


def build_rollback_patch(changes: DataFrame, keys: Sequence[str]) -> Patch:
    """Build a patch that rolls back the changes."""
    return Patch(keys, changes.selectExpr(*keys), select_row_images(changes, "before"))


def flatten_images(
    changes: DataFrame, table: Table, *leading_columns: str
) -> DataFrame:
    """Flatten both row images into ``old_`` and ``new_`` columns, for consumers that can't read structs."""
    return changes.selectExpr(
        *leading_columns,
        *table.keys,
        "action",
        *(f"before.{column} AS old_{column}" for column in table.payload),
        *(f"after.{column} AS new_{column}" for column in table.payload),
    )


def label_merge_actions(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the merged table's rows plus the deleted rows, each labelled with its merge ``action``."""
    changed = changes.selectExpr(
        "coalesce(after, before) AS image", "action"
    ).selectExpr("image.*", "action")
    return build_upsert_patch(changed, keys).apply(
        merged.selectExpr("*", "'keep' AS action")
    )


def pivot_by_release(df: DataFrame, table: Table, releases: Sequence[int]) -> DataFrame:
    """Pivot to one row per key, with a ``release_<n>`` struct holding its row in each release, or null if absent.

    ``df`` has the table's columns and ``release_no``. Rows with the same key and release are deduplicated by keeping
    the one whose payload sorts first, with nulls last.
    """
    sort_key = nulls_last_sort_key(table.payload)
    aggregations = {
        f"least_{n}": f"min(IF(release_no = {n}, {sort_key}, NULL))" for n in releases
    }

    def build_image_expr(n: int) -> str:
        columns = (
            column if column in table.keys else f"least_{n}.{column}"
            for column in table.columns
        )
        return (
            f"IF(least_{n} IS NULL, NULL, struct({', '.join(columns)})) AS release_{n}"
        )

    release_rows = with_key_hash(
        df.filter(f"release_no IN ({', '.join(map(str, releases))})"), table.keys
    )
    return aggregate(
        release_rows, ["key_hash", *table.keys], **aggregations
    ).selectExpr(*table.keys, *map(build_image_expr, releases))


def compare_releases(df: DataFrame, table: Table, releases: Sequence[int]) -> DataFrame:
    """Compare each of ``releases`` with the previous release, all in a single shuffle.

    See :func:`pivot_by_release` for the schema of ``df``. Returns change records with their ``release_no``.
    Unchanged rows have the action ``keep``.
    """
    required_releases = sorted(
        {release - offset for release in releases for offset in (0, 1)}
    )
    pair_exprs = ", ".join(
        f"struct({n} AS release_no, release_{n - 1} AS before, release_{n} AS after)"
        for n in releases
    )
    return (
        pivot_by_release(df, table, required_releases)
        .selectExpr(*table.keys, f"inline(array({pair_exprs}))")
        .filter("coalesce(before, after) IS NOT NULL")
        .selectExpr(
            "release_no", *table.keys, f"{_ACTION_EXPR} AS action", "before", "after"
        )
    )


def build_version_history(
    df: DataFrame, table: Table, releases: Sequence[int]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key, valid over ``[from_release, until_release)``.

    See :func:`pivot_by_release` for the schema of ``df``. ``releases`` must be in ascending order.
    """

    def build_version_expr(position: int, n: int) -> str:
        previous_image = f"release_{releases[position - 1]}" if position else "NULL"
        until_exprs = "".join(
            f"IF(release_{m} <=> release_{n}, NULL, {m}), "
            for m in releases[position + 1 :]
        )
        image_expr = f"IF(release_{n} <=> {previous_image}, NULL, release_{n})"
        return f"struct({image_expr} AS image, {n} AS from_release, coalesce({until_exprs}int(NULL)) AS until_release)"

    version_exprs = ", ".join(
        build_version_expr(position, n) for position, n in enumerate(releases)
    )
    versions = pivot_by_release(df, table, releases).selectExpr(
        f"inline(array({version_exprs}))"
    )
    return versions.filter("image IS NOT NULL").selectExpr(
        "image.*", "from_release", "until_release"
    )
