"""Tests that small updates skip unrelated files, verified by corrupting their data but not their Parquet footers."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from streetbook.jobs import indexes
from streetbook.jobs.masters import sync_master
from streetbook.operators.branches import CodePrefixFilter
from streetbook.operators.houses import resolve_sets
from streetbook.schema import HOUSE_BLOCKS, HOUSE_INDEX, OBJECTS
from streetbook.sinks.store import Store
from streetbook.sources.tables import InputTables
from streetbook.streaming import classifier, traffic
from tests.helpers import assert_same_rows
from tests.made_up import make_dataframe, write_tables

DISTRICT_CODES = [f"42{district:03d}" for district in range(1, 41)]
STREETS = [
    f"{district}000000{street:04d}"
    for district in DISTRICT_CODES
    for street in range(1, 51)
]
DISTRICT, STREET = "42020", "420200000000007"


def objects(spark, postcode="842000"):
    rows = [
        (
            code,
            "00",
            "Имя",
            "р-н",
            postcode if code == DISTRICT else "842000",
            None,
            None,
            0,
        )
        for code in DISTRICT_CODES
    ]
    return make_dataframe(
        spark,
        OBJECTS.ddl,
        rows + [(code, "00", "Имя", "ул", None, None, None, None) for code in STREETS],
    )


def blocks(spark, house_list="1"):
    rows = [
        (code, "0001", house_list if code == STREET else "1", None, None, None)
        for code in STREETS
    ]
    return make_dataframe(spark, HOUSE_BLOCKS.ddl, rows)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), file_bytes=1500)


@pytest.fixture
def ruin_other_files(store):
    """Provide a function that zeroes the data in files outside ``DISTRICT`` and returns a restore callback."""

    def corrupt_files():
        files = list(Path(store.root).glob("data/00000001-*/*.parquet"))
        backups = {}
        for path in files:
            metadata = pq.read_metadata(path)
            code_stats = (
                metadata.row_group(0).column(0).statistics
                if metadata.num_rows
                else None
            )
            if code_stats and not code_stats.min[:5] <= DISTRICT <= code_stats.max[:5]:
                backups[path] = content = path.read_bytes()
                footer = content[-metadata.serialized_size - 8 :]
                path.with_name(f".{path.name}.crc").unlink()
                path.write_bytes(
                    b"PAR1".ljust(len(content) - len(footer), b"\0") + footer
                )
        assert len(backups) > 0.6 * len(files)
        return lambda: [path.write_bytes(content) for path, content in backups.items()]

    return corrupt_files


def expected_index(houses, postcode="842000"):
    return [
        (
            code,
            postcode if code.startswith(DISTRICT) else "842000",
            None,
            None,
            houses if code == STREET else ["1"],
        )
        for code in STREETS
    ]


def test_cascading_index_refresh_skips_unrelated_files(spark, store, ruin_other_files):
    with store.update() as txn:
        master_dfs = txn.replace(HOUSE_BLOCKS.name, blocks(spark)), txn.replace(
            OBJECTS.name, objects(spark)
        )
        indexes.rebuild_house_index(txn, *master_dfs)
    with store.update() as txn:
        sync_master(txn, HOUSE_BLOCKS, blocks(spark, "2,3"))
        sync_master(txn, OBJECTS, objects(spark, "842999"))
        restore_files = ruin_other_files()
        indexes.refresh_house_index(txn, cascade=True)
        assert txn.count(HOUSE_INDEX.name) == len(STREETS)
    restore_files()
    assert_same_rows(store.read(HOUSE_INDEX.name), expected_index(["2", "3"], "842999"))


def test_house_block_micro_batch_skips_unrelated_files(
    spark, store, ruin_other_files, tmp_path
):
    with store.update() as txn:
        txn.replace(
            HOUSE_BLOCKS.name,
            blocks(spark).selectExpr("*", "1 AS first_release", "1 AS last_release"),
        )
        objects_df = txn.replace(OBJECTS.name, objects(spark))
        indexes.rebuild_house_index(txn, blocks(spark), objects_df)
    sources = InputTables(
        spark,
        write_tables(
            tmp_path, {"raw_houses": [(f"{STREET}0001", "2,3", "", "", "", 2)]}
        ),
    )
    restore_files = ruin_other_files()
    classifier.stream_house_index(
        sources.stream("raw_houses"), lambda: objects_df, store
    ).awaitTermination()
    restore_files()
    assert_same_rows(store.read(HOUSE_INDEX.name), expected_index(["2", "3"]))


def test_address_entry_micro_batch_skips_unrelated_files(
    spark, store, ruin_other_files, tmp_path
):
    with store.update() as txn:
        houses_df = txn.replace("houses", resolve_sets(blocks(spark), objects(spark)))
    entry = (1, datetime(2024, 1, 1, tzinfo=UTC), "42", f"{STREET}00", "1", "", "")
    sources = InputTables(spark, write_tables(tmp_path, {"address_entries": [entry]}))
    ruin_other_files()
    traffic.stream_entry_checks(
        sources.stream("address_entries"), lambda: houses_df, store
    ).awaitTermination()
    assert_same_rows(
        store.read(traffic.CHECKED_ENTRIES).select("verdict", "idx"),
        [("filled", "842000")],
    )


@pytest.mark.parametrize(
    ("codes", "prefixes"),
    [
        ([None], set()),
        ([STREET, "50"], {STREET, "50"}),
        (STREETS[:50], {"4200100000000"}),
        (STREETS, {"42"}),
    ],
    ids=["none", "single codes", "one place", "many places"],
)
def test_prefix_filter_uses_longest_prefixes_within_count_limit(spark, codes, prefixes):
    assert (
        CodePrefixFilter.around(
            make_dataframe(spark, "code string", zip(codes))
        ).prefixes
        == prefixes
    )
