"""Full reloads and incremental merges of a store's master tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from streetbook.operators.changes import (
    ACTION_COUNTS,
    compare_releases,
    diff,
    flatten_images,
    build_forward_patch,
)
from streetbook.operators.masters import StagingTable
from streetbook.operators.relational import conform_to_schema
from streetbook.runtime import run_concurrently
from streetbook.schema import ABBREVIATIONS, HOUSE_BLOCKS, Table
from streetbook.sinks.store import Transaction

# Duplicate object keys are normal in the source data. In these tables, conflicting rows for a key are errors.
STRICT_KEY_TABLES = (ABBREVIATIONS, HOUSE_BLOCKS)


@dataclass(frozen=True)
class ChangeCounts:
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


def changes_table_name(table: Table) -> str:
    """Return the name of the table that records a master table's before and after row images."""
    return f"{table.name}_changes"


def rejects_table_name(table: Table) -> str:
    """Return the name of the table that holds a table's rejected rows."""
    return f"{table.name}_rejects"


def record_rejects(txn: Transaction, staging: StagingTable) -> None:
    """Overwrite a master table's rejects table with the rejected rows and their rejection reasons."""
    table = staging.table
    rejects = staging.malformed()
    if table in STRICT_KEY_TABLES:
        rejects = rejects.unionByName(staging.beaten(txn.read(table.name)))
    txn.replace(rejects_table_name(table), rejects)


def reload_master(txn: Transaction, staging: StagingTable) -> None:
    """Overwrite a master table and its rejects table from the staged rows."""
    steps = (
        lambda: txn.replace(staging.table.name, staging.unique()),
        lambda: record_rejects(txn, staging),
    )
    if staging.table in STRICT_KEY_TABLES:
        for step in steps:
            step()
    else:
        run_concurrently(txn.spark, *steps)


def sync_master(txn: Transaction, table: Table, snapshot: DataFrame) -> ChangeCounts:
    """Sync a stored master table with ``snapshot``, which must have unique keys, writing only the changes.

    The changes are also appended to the change table, which is used to update the indexes incrementally.
    """
    diff_df = diff(txn.read(table.name), conform_to_schema(snapshot, table), table.keys)
    versioned_df = diff_df.selectExpr("*", f"{txn.number} AS edition")
    changes, counts = txn.append_measured(
        changes_table_name(table), versioned_df, **ACTION_COUNTS
    )
    if counts.pop("rows"):
        txn.patch(
            table.name,
            build_forward_patch(changes, table.keys),
            evicted=counts["updated"] + counts["deleted"],
        )
    return ChangeCounts(**counts)


def publish_change_feed(
    txn: Transaction, staging: StagingTable, releases: Sequence[int]
) -> DataFrame:
    """Append the changes of each unpublished release in ``releases`` to the change feed and return the full feed.

    ``staging`` must contain the raw rows of each of those releases and of its predecessor.
    """
    table = staging.table
    feed_name = f"{table.name}_feed"
    marker_key = f"{table.name}_feed releases"
    published = txn.marks.get(marker_key, [])
    pending = [release for release in releases if release not in published]
    if pending:
        changes = compare_releases(
            staging.accepted("release_no"), table, pending
        ).filter("action != 'keep'")
        txn.append(feed_name, flatten_images(changes, table, "release_no"))
        txn.marks[marker_key] = published + pending
    return txn.read(feed_name)
