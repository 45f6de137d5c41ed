"""Tests for the audit logs of polled feeds, checked against a sequential replay of the fetches."""

import itertools
import random

from streetbook.jobs.audit import (
    FEED_CHECKS,
    FEED_LOADS,
    import_load_log,
    record_fetches,
)
from streetbook.operators.scans import scan_in_order
from streetbook.plans.polling import load_audit
from streetbook.runtime import session_setting
from streetbook.sources.tables import InputTables
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows
from tests.made_up import make_dataframe


def compute_expected_loads(data_dir):
    return brute_force.audit_loads(
        read_rows(data_dir, "fetches"), read_rows(data_dir, "load_log")
    )


def test_load_audit_matches_brute_force(spark, data_dir):
    assert_same_rows(
        load_audit(spark, data_dir).drop("load_id"), compute_expected_loads(data_dir)
    )


def test_incremental_logging_is_idempotent_and_matches_single_batch(
    spark, store, awkward_dir
):
    tables = InputTables(spark, awkward_dir)
    fetches = tables.read("fetches")
    # Disable partition coalescing so each feed spans several partitions even at this data size.
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        for batch in (fetches.filter("fetched_at < '2024-05-01'"), fetches, fetches):
            with store.update() as transaction:
                import_load_log(transaction, tables.read("load_log"))
                record_fetches(transaction, batch)

    log = store.read(FEED_LOADS)
    assert_same_rows(
        store.read(FEED_CHECKS).select("fetch_id"),
        fetches.select("fetch_id").distinct(),
    )
    assert_same_rows(
        log.filter("fetch_id IS NULL").select("load_id", "feed", "lm", "hostname"),
        tables.read("load_log"),
    )
    assert log.select("load_id").distinct().count() == log.count()
    max_imported_id = max(row["load_id"] for row in read_rows(awkward_dir, "load_log"))
    new_loads = log.filter(f"load_id > {max_imported_id}").orderBy("feed", "load_id")
    ordered_rows = new_loads.select(
        "fetch_id", "feed", "hostname", "lm", "previous_version", "checks"
    ).collect()
    assert list(map(tuple, ordered_rows)) == sorted(
        compute_expected_loads(awkward_dir), key=lambda load: load[1]
    )


def test_scan_propagates_values_across_all_null_partitions(spark):
    rng = random.Random(6)
    rows = [
        (key, n, n // 7, n if rng.random() < 0.08 else None)
        for key in range(3)
        for n in range(100)
    ]
    expected = []
    for key, group in itertools.groupby(rows, key=lambda row: row[0]):
        values = [row[3] for row in group if row[3] is not None]
        for n in range(100):
            preceding = [value for value in values if value < n]
            following = [value for value in values if value > n]
            expected.append(
                (
                    key,
                    n,
                    n + 1,
                    max(preceding, default=None),
                    min(following, default=None),
                )
            )
    scanned = scan_in_order(
        make_dataframe(spark, "key int, n int, slice_no int, value int", rows),
        ["key"],
        ["n"],
        "value",
    )
    assert_same_rows(scanned.drop("slice_no", "value"), expected)
