"""Build a store's keyword and house indexes, refresh them incrementally, and purge consumed changes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from streetbook.jobs.masters import changes_table_name, rejects_table_name
from streetbook.operators import houses
from streetbook.operators.branches import CodePrefixFilter
from streetbook.operators.changes import Patch, select_row_images, compute_net_changes
from streetbook.operators.hierarchy import find_codes_with_changed_inheritance
from streetbook.operators.keywords import build_keyword_index, keyword_index_patch
from streetbook.operators.relational import semi_join
from streetbook.runtime import run_concurrently, staged
from streetbook.schema import (
    HOUSE_BLOCKS,
    HOUSE_INDEX,
    KEYWORD_INDEX,
    MASTER_TABLES,
    OBJECTS,
)
from streetbook.sinks.store import BATCH_NO, Transaction

log = logging.getLogger(__name__)

# Codes rebuilt by the last incremental refresh of the house index, each with its cause.
REBUILT_CODES = "house_index_rebuilt"
# Ranges wide enough to be likely data errors. They are still indexed normally.
OVERSIZED_RANGES = "house_index_enormous_ranges"

# The indexes that consume each master table's changes.
_DEPENDENT_INDEXES = {
    OBJECTS: (KEYWORD_INDEX, HOUSE_INDEX),
    HOUSE_BLOCKS: (HOUSE_INDEX,),
}


def rebuild_keyword_index(txn: Transaction, objects: DataFrame) -> None:
    """Rebuild the keyword index. Pending changes are marked as consumed because ``objects`` already includes them."""
    txn.consume(changes_table_name(OBJECTS), KEYWORD_INDEX.name)
    txn.replace(KEYWORD_INDEX.name, build_keyword_index(objects))


def refresh_keyword_index(txn: Transaction) -> None:
    """Incrementally update the keyword index from unconsumed object changes."""
    pending_changes = txn.consume(changes_table_name(OBJECTS), KEYWORD_INDEX.name)
    if pending_changes is not None:
        changes = compute_net_changes(pending_changes, OBJECTS.keys, BATCH_NO)
        txn.patch(
            KEYWORD_INDEX.name,
            keyword_index_patch(changes),
            build_keyword_index(select_row_images(changes, "before")),
        )


def rebuild_house_index(
    txn: Transaction, blocks: DataFrame, objects: DataFrame
) -> None:
    """Rebuild the house index and the overflowing and oversized range tables, and mark pending changes as consumed.

    ``blocks`` is read several times, so it should be materialized.
    """
    for table in (HOUSE_BLOCKS, OBJECTS):
        txn.consume(changes_table_name(table), HOUSE_INDEX.name)

    def report_oversized_ranges() -> None:
        txn.replace(OVERSIZED_RANGES, houses.find_large_ranges(blocks))
        _warn_oversized_ranges(txn)

    run_concurrently(
        txn.spark,
        lambda: txn.replace(
            HOUSE_INDEX.name, houses.build_house_index(blocks, objects)
        ),
        lambda: txn.replace(
            rejects_table_name(HOUSE_INDEX), houses.find_overflowing_ranges(blocks)
        ),
        report_oversized_ranges,
    )


def refresh_house_index(txn: Transaction, cascade: bool = False) -> None:
    """Rebuild the index rows for codes whose blocks changed since the last refresh.

    Houses under other codes keep their previously inherited postcodes. With ``cascade``, codes whose inherited
    postcode changed are also rebuilt. Otherwise object changes stay unconsumed, so a later cascade can apply them.
    """
    blocks = txn.read(HOUSE_BLOCKS.name)
    objects = txn.read(OBJECTS.name)
    block_changes = txn.consume(changes_table_name(HOUSE_BLOCKS), HOUSE_INDEX.name)
    object_changes = (
        txn.consume(changes_table_name(OBJECTS), HOUSE_INDEX.name) if cascade else None
    )
    if block_changes is not None or object_changes is not None:
        cascaded_codes = (
            None
            if object_changes is None
            else find_codes_with_changed_inheritance(
                blocks, objects, object_changes, BATCH_NO
            )
        )
        update_house_index(
            txn,
            txn.replace(
                REBUILT_CODES, houses.get_rebuild_causes(block_changes, cascaded_codes)
            ),
            objects,
        )


def update_house_index(
    txn: Transaction, affected_codes: DataFrame, objects: DataFrame
) -> None:
    """Reindex the stored blocks for the distinct ``affected_codes``, pruning each table scan by code prefix."""
    affected_codes, prefix_filter = affected_codes.selectExpr(
        "code"
    ), CodePrefixFilter.around(affected_codes)

    def read_affected_rows(table_name: str) -> DataFrame:
        return semi_join(
            prefix_filter.within(txn.read(table_name)), affected_codes, ["code"]
        )

    def patch_table(
        table_name: str, new_rows: DataFrame, old_rows: DataFrame | None = None
    ) -> None:
        txn.patch(table_name, Patch(["code"], affected_codes, new_rows), old_rows)

    def report_oversized_ranges() -> None:
        patch_table(OVERSIZED_RANGES, houses.find_large_ranges(blocks))
        _warn_oversized_ranges(txn)

    stale_rows = (
        read_affected_rows(HOUSE_INDEX.name) if HOUSE_INDEX.name in txn else None
    )
    with staged(
        txn.spark,
        read_affected_rows(HOUSE_BLOCKS.name).selectExpr(*HOUSE_BLOCKS.columns),
    ) as blocks:
        postcode_sources = prefix_filter.within_or_above(objects)
        run_concurrently(
            txn.spark,
            lambda: patch_table(
                HOUSE_INDEX.name,
                houses.build_house_index(blocks, postcode_sources),
                stale_rows,
            ),
            lambda: patch_table(
                rejects_table_name(HOUSE_INDEX), houses.find_overflowing_ranges(blocks)
            ),
            report_oversized_ranges,
        )


def purge_consumed_changes(txn: Transaction) -> None:
    """Delete the change records that all dependent indexes have consumed."""
    for table in MASTER_TABLES:
        txn.drain(
            changes_table_name(table),
            [index.name for index in _DEPENDENT_INDEXES.get(table, ())],
        )


def _warn_oversized_ranges(txn: Transaction) -> None:
    if count := txn.count(OVERSIZED_RANGES):
        log.warning(
            "%d ranges have %d houses or more; see %s",
            count,
            houses.LARGE_RANGE_THRESHOLD,
            OVERSIZED_RANGES,
        )
