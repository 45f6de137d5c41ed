"""Tests that streaming output is unaffected by row order, batching, replays and restarts."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streetbook.jobs import ingest
from streetbook.operators.houses import resolve_sets
from streetbook.plans import streams_sql
from streetbook.runtime import materialize
from streetbook.schema import OBJECTS
from streetbook.sinks.store import Transaction, Store
from streetbook.sources.tables import SCHEMAS, InputTables
from streetbook.streaming import classifier, traffic, watch
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, read_rows, run_sql


@pytest.fixture
def static(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream tables in three batches of randomly ordered rows, injecting one pre-commit and one post-commit failure."""
    original_publish = Transaction.publish

    def fail_before_commit(txn):
        raise OSError("made-up crash")

    def fail_after_commit(txn):
        original_publish(txn)
        raise OSError("made-up crash")

    def run_with_failures(start_query, *table_names):
        sources = InputTables(spark, str(tmp_path))
        for batch, failing_publish in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                row_indices = random.Random(5).sample(range(len(table)), len(table))
                (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(
                    table.take(row_indices[batch::3]),
                    tmp_path / f"{name}.parquet" / f"{batch}.parquet",
                )
            if failing_publish:
                with monkeypatch.context() as patcher, pytest.raises(
                    StreamingQueryException
                ):
                    patcher.setattr(Transaction, "publish", failing_publish)
                    start_query(*map(sources.stream, table_names)).awaitTermination()
            start_query(*map(sources.stream, table_names)).awaitTermination()

    return run_with_failures


def test_stream_archives_matches_reference(deliver, store, awkward_dir):
    deliver(
        lambda files_df: classifier.stream_archives(files_df, store), "archive_files"
    )
    parsed_files = brute_force.parse_dbase_files(
        read_rows(awkward_dir, "archive_files")
    )
    assert store.edition().number == 3
    assert_same_rows(
        ingest.ingest_summary(store.edition()),
        brute_force.summarize_ingest(parsed_files),
    )
    assert_same_rows(
        ingest.raw_records(store.edition()), brute_force.format_records(parsed_files)
    )


def test_stream_objects_matches_reference(deliver, store, static):
    deliver(
        lambda places_df, streets_df: classifier.stream_objects(
            places_df, streets_df, store
        ),
        "raw_places",
        "raw_streets",
    )
    assert_same_rows(
        classifier.read_streamed_objects(store.edition()),
        run_sql(static.folder, streams_sql.STREAM_OBJECTS_SYNC),
    )
    assert_same_rows(
        store.read("objects_rejects"),
        static.every_release().intake(OBJECTS).malformed(),
    )


def test_stream_feed_states_matches_reference(deliver, store, static):
    deliver(
        lambda fetches_df: traffic.stream_feed_states(
            fetches_df, static.read("load_log"), store
        ),
        "fetches",
    )
    states_df = store.read(traffic.FEED_STATES).select(
        "feed", "checks", "last_checked_at", "offer.version", "load_due"
    )
    assert_same_rows(states_df, run_sql(static.folder, streams_sql.STREAM_VERSION_GATE))
    assert_same_rows(
        store.read(traffic.CHECKS).select("fetch_id"),
        static.read("fetches").select("fetch_id").distinct(),
    )


def test_stream_fetch_health_matches_reference(deliver, store, static):
    deliver(
        lambda fetches_df: traffic.stream_fetch_health(fetches_df, store), "fetches"
    )
    assert_same_rows(
        store.read(traffic.FETCH_HEALTH),
        run_sql(static.folder, streams_sql.STREAM_FETCH_HEALTH),
    )


def test_stream_entry_checks_matches_reference(deliver, store, static):
    houses_df = materialize(
        resolve_sets(static.latest().blocks(), static.latest().objects())
    )
    deliver(
        lambda entries_df: traffic.stream_entry_checks(
            entries_df, lambda: houses_df, store
        ),
        "address_entries",
    )
    assert_same_rows(
        store.read(traffic.VERDICT_COUNTS),
        run_sql(static.folder, streams_sql.STREAM_ENTRY_CHECK),
    )
    assert_same_rows(
        store.read(traffic.CHECKED_ENTRIES).select("entry_id"), static.entries()
    )


def test_running_queries_pick_up_new_release(spark, tmp_path):
    def write_release(release, postcode):
        rows_by_table = {
            "raw_places": [
                ("5000000000000", "Северная", "обл", postcode, "", "", "0", release)
            ],
            "raw_streets": [],
            "raw_houses": [("5000000000000000001", "1", "", "", "", release)],
            "address_entries": [
                (
                    release,
                    datetime(2024, 1, 1, tzinfo=UTC),
                    "50",
                    "5000000000000",
                    "1",
                    "",
                    "",
                )
            ],
        }
        for name, rows in rows_by_table.items():
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                made_up.make_arrow_table(SCHEMAS[name], rows), tmp_path / "unfinished"
            )
            (tmp_path / "unfinished").rename(
                tmp_path / f"{name}.parquet" / f"{release}.parquet"
            )

    sources = InputTables(spark, str(tmp_path))
    index_store, checks_store = (
        Store(spark, str(tmp_path / name)) for name in ("index", "checks")
    )
    write_release(3, "140003")
    queries = [
        watch.house_index(sources, index_store, "1 second"),
        watch.entry_checks(sources, checks_store, "1 second"),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        write_release(4, "140004")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_same_rows(index_store.read("house_index").select("idx"), [("140004",)])
    assert_same_rows(
        checks_store.read(traffic.CHECKED_ENTRIES).select("entry_id", "idx"),
        [(3, "140003"), (4, "140004")],
    )
