"""Tests for the versioned store and the jobs that merge into it."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streetbook.jobs import indexes
from streetbook.jobs.masters import (
    ChangeCounts,
    publish_change_feed,
    rejects_table_name,
    reload_master,
    sync_master,
)
from streetbook.operators.changes import Patch
from streetbook.operators.houses import build_house_index
from streetbook.operators.masters import StagingTable
from streetbook.plans import masters_sql
from streetbook.schema import HOUSE_BLOCKS, HOUSE_INDEX, MASTER_TABLES, OBJECTS
from streetbook.sinks.store import ConcurrentUpdateError, Store
from streetbook.sources.tables import InputTables
from tests.helpers import assert_same_rows, run_sql
from tests.made_up import make_dataframe

KEY_VALUE_SCHEMA = "key int, value int"


@pytest.fixture
def tables(spark, awkward_dir):
    return InputTables(spark, awkward_dir)


def test_uncommitted_writes_are_invisible_and_old_versions_stay_readable(spark, store):
    with store.update() as txn:
        txn.replace("pairs", make_dataframe(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    with pytest.raises(ZeroDivisionError), store.update() as txn:
        txn.replace("pairs", make_dataframe(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
        txn.marks["done"] = 1 / 0
    assert_same_rows(store.read("pairs"), [(1, 1)])
    with store.update() as txn:
        txn.replace("pairs", make_dataframe(spark, KEY_VALUE_SCHEMA, [(3, 3)]))
    assert_same_rows(store.read("pairs"), [(3, 3)])
    assert_same_rows(store.edition(1).read("pairs"), [(1, 1)])
    assert [
        len(store.unused_folders(retained_versions)) for retained_versions in (1, 2)
    ] == [2, 1]


def test_second_concurrent_commit_is_rejected(spark, store):
    first_txn = store.draft()
    second_txn = Store(spark, store.root).draft()
    first_txn.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_txn.publish()


def test_finds_latest_version_after_each_commit(spark, store):
    for version in range(1, 20):
        store.draft().publish()
        assert Store(spark, store.root).edition().number == version


def test_accumulated_patches_are_compacted_without_changing_rows(spark, store):
    rng, rows = random.Random(3), [
        (key, value) for key in range(20) for value in range(2)
    ]
    with store.update() as txn:
        txn.replace("pairs", make_dataframe(spark, KEY_VALUE_SCHEMA, rows))
    base_dirs, base_retained = txn.folders(), []
    for step in range(8):
        changed_keys = rng.sample(range(25), 4)
        new_rows = [
            (key, step) for key in changed_keys for _ in range(rng.randrange(3))
        ]
        rows = [row for row in rows if row[0] not in changed_keys] + new_rows
        with store.update() as txn:
            txn.patch(
                "pairs",
                Patch(
                    ["key"],
                    make_dataframe(spark, "key int", zip(changed_keys)),
                    make_dataframe(spark, KEY_VALUE_SCHEMA, new_rows),
                ),
            )
        assert_same_rows(store.read("pairs"), rows)
        assert store.edition().count("pairs") == len(rows)
        base_retained.append(base_dirs <= txn.folders())
    assert base_retained[1] and not base_retained[-1]


def test_appends_evolve_schema_and_reach_each_consumer_exactly_once(spark, store):
    with store.update() as txn:
        txn.append("log", make_dataframe(spark, "key int", [(1,)]))
        assert_same_rows(txn.consume("log", "early"), [(1, 1)])
    with store.update() as txn:
        txn.append("log", make_dataframe(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
        assert_same_rows(txn.consume("log", "early"), [(2, 2, 2)])
        assert txn.consume("log", "early") is None
        assert_same_rows(txn.consume("log", "late"), [(1, None, 1), (2, 2, 2)])
    assert_same_rows(store.read("log"), [(1, None), (2, 2)])


def test_log_compaction_bounds_file_count_and_retains_rows_for_lagging_consumer(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), keep=1)
    file_counts = []
    for batch in range(1, 41):
        with store.update() as txn:
            txn.append("log", make_dataframe(spark, "key int", [(batch,)]))
            txn.consume("log", "prompt")
            if batch == 5:
                txn.consume("log", "late")
        file_counts.append(sum(path.is_file() for path in tmp_path.rglob("*")))
    assert len(txn.folders()) <= 16 and max(file_counts[20:]) <= max(file_counts[:20])
    assert_same_rows(store.read("log"), zip(range(1, 41)))

    with pytest.raises(ZeroDivisionError), store.update() as txn:
        txn.drain("log", ["prompt"])
        txn.marks["done"] = 1 / 0
    with store.update() as txn:
        txn.drain("log", ["prompt", "late"])
    assert store.edition().count("log") == 35
    with store.update() as txn:
        assert_same_rows(txn.consume("log", "late").select("key"), zip(range(6, 41)))
        txn.drain("log", ["prompt", "late"])
    assert store.read("log").isEmpty() and not list((tmp_path / "data").iterdir())


def test_unused_data_from_previous_run_is_listed_but_not_deleted(spark, store):
    reopened_store = Store(spark, store.root, keep=1)
    for writer in (store, reopened_store, reopened_store, reopened_store):
        with writer.update() as txn:
            txn.replace(
                "pairs", make_dataframe(spark, KEY_VALUE_SCHEMA, [(txn.number, 0)])
            )
    assert_same_rows(store.edition(1).read("pairs"), [(1, 0)])
    assert_same_rows(store.read("pairs"), [(4, 0)])
    assert [
        len(store.unused_folders(retained_versions)) for retained_versions in (1, 10)
    ] == [1, 0]


def test_rejected_rows_are_stored_with_reasons(spark, store):
    code = "5000100200000010001"
    raw_rows = [
        (code, "2", "", "", "", 3),
        (code, "1-99999999999", "", "", "", 3),
        (None, "3", "", "", "", 3),
    ]
    with store.update() as txn:
        reload_master(
            txn,
            StagingTable(
                HOUSE_BLOCKS,
                make_dataframe(spark, "raw_houses", raw_rows + raw_rows[:2]),
            ),
        )
        indexes.rebuild_house_index(
            txn, txn.read(HOUSE_BLOCKS.name), make_dataframe(spark, OBJECTS.ddl, [])
        )
    rejects = [
        (row.reason, json.loads(row.record)["house_list"])
        for row in store.read(rejects_table_name(HOUSE_BLOCKS)).collect()
    ]
    assert_same_rows(rejects, [("no_code", "3"), ("conflicting_key", "2")])
    assert_same_rows(
        store.read(rejects_table_name(HOUSE_INDEX)),
        [(code[:15], "0001", "1-99999999999")],
    )


@pytest.mark.parametrize("table", MASTER_TABLES, ids=lambda table: table.name)
def test_sync_master_is_idempotent_and_empty_snapshot_deletes_all_rows(
    store, tables, table
):
    snapshot_df = tables.latest().master(table)
    with store.update() as txn:
        txn.replace(table.name, tables.previous().master(table))
        assert sync_master(txn, table, snapshot_df) != ChangeCounts()
        assert_same_rows(txn.read(table.name), snapshot_df)
        assert sync_master(txn, table, snapshot_df) == ChangeCounts()
        assert sync_master(txn, table, snapshot_df.limit(0)) == ChangeCounts(
            deleted=snapshot_df.count()
        )
    assert store.edition().count(table.name) == store.read(table.name).count() == 0


def test_change_feed_publishes_each_release_exactly_once(store, tables):
    for releases in ([2], [2, 3], [2, 3]):
        with store.update() as txn:
            feed_df = publish_change_feed(
                txn, tables.every_release().intake(OBJECTS), releases
            )
    assert_same_rows(feed_df, run_sql(tables.folder, masters_sql.OBJECT_CHANGE_FEED))


def test_index_refresh_updates_overflowing_and_oversized_range_tables(
    spark, store, caplog
):
    def make_blocks_df(*house_lists):
        return make_dataframe(
            spark,
            HOUSE_BLOCKS.ddl,
            [
                (f"5{n}", "1", house_list, None, None, None)
                for n, house_list in enumerate(house_lists)
            ],
        )

    with store.update() as txn:
        objects_df = txn.replace(OBJECTS.name, make_dataframe(spark, OBJECTS.ddl, []))
        indexes.rebuild_house_index(
            txn,
            txn.replace(HOUSE_BLOCKS.name, make_blocks_df("1-9999999999", "2")),
            objects_df,
        )
        sync_master(txn, HOUSE_BLOCKS, make_blocks_df("1", "2-9999999999,1-100000"))
        indexes.refresh_house_index(txn)
    assert_same_rows(
        store.read(rejects_table_name(HOUSE_INDEX)), [("51", "1", "2-9999999999")]
    )
    assert_same_rows(
        store.read(indexes.OVERSIZED_RANGES), [("51", "1", "1-100000", 100_000)]
    )
    assert_same_rows(
        store.read(HOUSE_INDEX.name).selectExpr("code", "size(houses)"),
        [("50", 1), ("51", 100_000)],
    )
    assert "1 ranges have 100000 houses or more" in caplog.text


def test_deferred_cascade_corrects_stale_inherited_postcode(spark, store):
    def sync_masters(txn, postcode, house_list):
        sync_master(
            txn,
            OBJECTS,
            make_dataframe(
                spark, OBJECTS.ddl, [("50", "00", "", "", postcode, None, None, 0)]
            ),
        )
        sync_master(
            txn,
            HOUSE_BLOCKS,
            make_dataframe(
                spark, HOUSE_BLOCKS.ddl, [("50001", "1", house_list, None, None, None)]
            ),
        )

    with store.update() as txn:
        for table in (OBJECTS, HOUSE_BLOCKS):
            txn.replace(table.name, make_dataframe(spark, table.ddl, []))
        for postcode, house_list, cascade in (
            ("140000", "1", True),
            ("140999", "2", False),
            ("140000", "2", True),
        ):
            sync_masters(txn, postcode, house_list)
            indexes.refresh_house_index(txn, cascade)
            assert_same_rows(
                txn.read(HOUSE_INDEX.name),
                [("50001", postcode, None, None, [house_list])],
            )


@pytest.mark.parametrize(
    "payload",
    ["repeat('1,', 500)", "array_repeat('1234567890', 100)"],
    ids=["text", "list"],
)
def test_compressible_table_is_split_into_files_by_uncompressed_size(
    spark, tmp_path, payload
):
    store = Store(spark, str(tmp_path / "store"), file_bytes=100_000)
    df = spark.range(4000).selectExpr(
        "md5(string(id)) AS code", f"{payload} AS thousand_bytes"
    )
    with store.update() as txn:
        assert_same_rows(txn.replace("blocks", df), df)
    uncompressed_sizes = [
        1000 * pq.read_metadata(path).num_rows
        for path in Path(store.root).glob("data/*/*.parquet")
    ]
    assert max(uncompressed_sizes) <= 2 * store.file_bytes
