"""Streaming jobs for classifier traffic: feed polls and user-entered addresses.

Redelivered rows are deduplicated in Spark's state store, which is keyed by row ID and therefore evenly distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetbook.functions.responses import OFFERS_SNAPSHOT
from streetbook.functions.times import utc_date
from streetbook.operators.branches import CodePrefixFilter
from streetbook.operators.changes import Patch, build_upsert_patch
from streetbook.operators.entries import check_entries, normalise_entries
from streetbook.operators.polling import (
    aggregate_daily_health,
    parse_responses,
    get_stored_versions,
)
from streetbook.operators.relational import aggregate, semi_join, lookup
from streetbook.runtime import run_concurrently, materialize
from streetbook.sinks.store import Transaction, Store
from streetbook.streaming.runner import write_stream_to_store

CHECKS = "feed_checks"
FEED_STATES = "feed_states"
FETCH_HEALTH = "fetch_health"
CHECKED_ENTRIES = "checked_entries"
VERDICT_COUNTS = "entry_verdicts"


def _merge_running_totals(
    txn: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    **aggregations: str,
) -> DataFrame:
    """Aggregate a batch's rows together with the stored totals for the same keys."""
    if name in txn:
        rows = rows.unionByName(
            semi_join(txn.read(name), rows.selectExpr(*keys).distinct(), keys), True
        )
    return aggregate(rows, keys, **aggregations)


def stream_feed_states(
    fetches: DataFrame,
    load_log: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated fetches, and track each feed's available version and whether a load is due."""
    stored_versions = materialize(get_stored_versions(load_log))

    def process_batch(txn: Transaction, checks: DataFrame) -> None:
        updates = checks.selectExpr(
            "feed",
            "1L AS checks",
            "fetched_at AS last_checked_at",
            f"IF({OFFERS_SNAPSHOT}, struct(fetched_at, fetch_id, version), NULL) AS offer",
        )
        feed_totals = _merge_running_totals(
            txn,
            FEED_STATES,
            updates,
            ["feed"],
            checks="sum(checks)",
            last_checked_at="max(last_checked_at)",
            offer="max(offer)",
        )
        states = lookup(feed_totals, stored_versions, ["feed"]).selectExpr(
            *feed_totals.columns,
            "offer IS NOT NULL AND NOT offer.version <=> stored_version AS load_due",
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(CHECKS, checks),
            lambda: txn.patch(FEED_STATES, build_upsert_patch(states, ["feed"])),
        )

    return write_stream_to_store(
        parse_responses(fetches).dropDuplicates(["fetch_id"]),
        store,
        FEED_STATES,
        process_batch,
        trigger_interval,
    )


def stream_fetch_health(
    fetches: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain daily check counts per host. Late rows update the counts for their event date."""
    keys = ["fetch_day", "hostname"]

    def process_batch(txn: Transaction, checks: DataFrame) -> None:
        counts = aggregate_daily_health(checks)
        sum_exprs = {
            column: f"sum({column})" for column in counts.columns if column not in keys
        }
        txn.patch(
            FETCH_HEALTH,
            build_upsert_patch(
                _merge_running_totals(txn, FETCH_HEALTH, counts, keys, **sum_exprs),
                keys,
            ),
        )

    return write_stream_to_store(
        parse_responses(fetches).dropDuplicates(["fetch_id"]),
        store,
        FETCH_HEALTH,
        process_batch,
        trigger_interval,
    )


def stream_entry_checks(
    entries: DataFrame,
    load_house_sets: Callable[[], DataFrame],
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Validate and append each address entry, and count the verdicts per day and region.

    ``load_house_sets`` is called per batch and returns a stored table of house sets. Only the code prefixes that the
    batch references are read from it.
    """
    keys = ["entry_day", "region_code", "verdict"]

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        house_sets = semi_join(
            CodePrefixFilter.around(batch_df).within(load_house_sets()),
            batch_df.selectExpr("code").distinct(),
            ["code"],
        )
        checked_entries = txn.append(
            CHECKED_ENTRIES, check_entries(batch_df, house_sets)
        )
        partial_counts = checked_entries.selectExpr(
            f"{utc_date('entered_at')} AS entry_day",
            "region_code",
            "verdict",
            "1L AS entries",
        )
        # The region may be null and null join keys never match, so whole days are re-aggregated and overwritten.
        affected_days = partial_counts.selectExpr("entry_day").distinct()
        if VERDICT_COUNTS in txn:
            partial_counts = partial_counts.unionByName(
                semi_join(txn.read(VERDICT_COUNTS), affected_days, ["entry_day"])
            )
        txn.patch(
            VERDICT_COUNTS,
            Patch(
                ["entry_day"],
                affected_days,
                aggregate(partial_counts, keys, entries="sum(entries)"),
            ),
        )

    deduplicated = normalise_entries(entries.drop("typed_text")).dropDuplicates(
        ["entry_id"]
    )
    return write_stream_to_store(
        deduplicated, store, CHECKED_ENTRIES, process_batch, trigger_interval
    )
