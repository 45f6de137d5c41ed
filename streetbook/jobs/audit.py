"""Maintain the check log and load log for polled feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions.responses import OFFERS_SNAPSHOT
from streetbook.operators.polling import last_loads, parse_responses
from streetbook.operators.relational import aggregate, lookup
from streetbook.operators.scans import scan_in_order, assign_range_slices
from streetbook.sinks.store import Transaction

FEED_CHECKS = "feed_check_log"
FEED_LOADS = "feed_load_log"

_LAST_LOG_ID_KEY = "last feed log id"
_CHECKS_PER_SLICE = 1 << 16


def import_load_log(txn: Transaction, load_log: DataFrame) -> None:
    """Initialize the store's load log from an external one. No-op if it already exists."""
    if FEED_LOADS not in txn:
        historical_loads = load_log.selectExpr(
            "load_id",
            "feed",
            "lm",
            "hostname",
            "bigint(NULL) AS fetch_id",
            "string(NULL) AS previous_version",
            "0L AS check_no",
            "bigint(NULL) AS checks",
        )
        _, metrics = txn.append_measured(
            FEED_LOADS, historical_loads, last_id="coalesce(max(load_id), 0)"
        )
        txn.marks[_LAST_LOG_ID_KEY] = metrics["last_id"]


def record_fetches(txn: Transaction, fetches: DataFrame) -> DataFrame:
    """Log new fetches in chronological order and return the loads that they triggered.

    After a valid response, its version is the loaded version whether or not it triggered a load. A fetch therefore
    triggers a load if and only if its version differs from the previous valid response's, which avoids replaying feeds
    row by row. A load reuses the id of the check that triggered it. Call :func:`import_load_log` first.
    """
    new_fetches = parse_responses(fetches).selectExpr(
        "fetch_id",
        "feed",
        "hostname",
        "fetched_at",
        f"IF({OFFERS_SNAPSHOT}, version, NULL) AS offered",
    )
    feed_state = last_loads(txn.read(FEED_LOADS)).selectExpr(
        "feed", "lm", "check_no AS last_load_check"
    )
    if FEED_CHECKS in txn:
        check_log = txn.read(FEED_CHECKS)
        new_fetches = new_fetches.distinct().join(check_log, "fetch_id", "left_anti")
        feed_state = feed_state.join(
            aggregate(check_log, ["feed"], checks_so_far="max(check_no)"),
            "feed",
            "full",
        )
    else:
        new_fetches = new_fetches.distinct()
        feed_state = feed_state.selectExpr("*", "0L AS checks_so_far")

    order_by = ["fetched_at", "fetch_id"]
    scanned_fetches = scan_in_order(
        assign_range_slices(new_fetches, ["feed", *order_by]),
        ["feed"],
        order_by,
        "offered",
    )
    numbered_checks = lookup(scanned_fetches, feed_state, ["feed"]).selectExpr(
        f"{txn.marks[_LAST_LOG_ID_KEY]}L + serial_no AS check_id",
        *new_fetches.columns,
        "coalesce(checks_so_far, 0) + position AS check_no",
        "coalesce(value_before, lm) AS previous_version",
    )
    checks, metrics = txn.append_measured(
        FEED_CHECKS, numbered_checks, last_id="max(check_id)"
    )
    if metrics["rows"]:
        txn.marks[_LAST_LOG_ID_KEY] = metrics["last_id"]

    version_changes = checks.filter(
        "offered IS NOT NULL AND NOT offered <=> previous_version"
    )
    scanned_changes = scan_in_order(
        version_changes.selectExpr(
            "*", f"check_no div {_CHECKS_PER_SLICE} AS slice_no"
        ),
        ["feed"],
        ["check_no"],
        "check_no",
    )
    loads = lookup(scanned_changes, feed_state, ["feed"]).selectExpr(
        "check_id AS load_id",
        "feed",
        "offered AS lm",
        "hostname",
        "fetch_id",
        "previous_version",
        "check_no",
        "check_no - coalesce(value_before, last_load_check, 0) AS checks",
    )
    return txn.append(FEED_LOADS, loads)
