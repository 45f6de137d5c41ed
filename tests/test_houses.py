"""Tests for house range expansion, postcode resolution and indexing."""

import random

from streetbook.operators import houses, postal
from streetbook.schema import HOUSE_BLOCKS, OBJECTS
from tests.helpers import assert_same_rows
from tests.made_up import make_dataframe

STREET_CODE = "500010020000001"


def make_house_blocks_df(spark, *lists_and_postcodes):
    rows = [
        (STREET_CODE, f"{n:04d}", house_list, postcode, None, None)
        for n, (house_list, postcode) in enumerate(lists_and_postcodes)
    ]
    return make_dataframe(spark, HOUSE_BLOCKS.ddl, rows)


def make_objects_df(spark, *rows):
    return make_dataframe(
        spark,
        OBJECTS.ddl,
        [
            (code, status, "", "", postcode, None, None, None)
            for code, status, postcode in rows
        ],
    )


def test_expands_house_list_notation(spark):
    cases = {
        "Н(1-6)": ["1", "3", "5"],
        "н(2-7)": ["3", "5", "7"],
        "Ч(1-6)": ["2", "4", "6"],
        "Ч(3-3)": [],
        "8-11": ["8", "9", "10", "11"],
        "5-3": [],
        "01-02,03": ["1", "2", "03"],
        "7_9": ["7-9"],
        "1_2_3": ["1-2_3"],
        "5а,12/1,влд3": ["5А", "12/1", "ВЛД3"],
        "H(1-3)": ["H(1-3)"],
        "1,, 2-3": ["1", "", " 2-3"],
        "2147483646-2147483647": ["2147483646", "2147483647"],
        "1-2147483648": [],
        "Н": [str(n) for n in range(1, 1000, 2)],
        "ч": [str(n) for n in range(2, 999, 2)],
        None: [],
    }
    listings_df = houses.expand_house_listings(
        make_house_blocks_df(spark, *((house_list, None) for house_list in cases))
    )
    expected = [
        (f"{n:04d}", house)
        for n, house_numbers in enumerate(cases.values())
        for house in house_numbers
    ]
    assert_same_rows(listings_df.select("code_ext", "house"), expected)


def test_resolves_own_base_and_ancestor_postcodes(spark):
    blocks_df = make_house_blocks_df(
        spark, ("1-3", "111"), ("2-3", "222"), ("3,1а,3а,01а", None)
    )
    objects_df = make_objects_df(
        spark,
        ("50", "00", "500"),
        ("50001002", "51", "551"),
        ("50001002", "99", "599"),
        (STREET_CODE, "00", None),
    )
    assert_same_rows(
        houses.resolve_houses(blocks_df, objects_df).select("house", "idx", "origin"),
        [
            ("1", "111", "own"),
            ("2", "222", "own"),
            ("3", "551", "ancestor"),
            ("1А", "111", "base"),
            ("3А", "551", "ancestor"),
            ("01А", "551", "ancestor"),
        ],
    )


def test_large_range_is_expanded_without_partition_skew(spark):
    blocks_df = make_house_blocks_df(spark, ("1-400000", "111"))
    for df in (
        houses.expand_house_listings(blocks_df),
        houses.resolve_houses(blocks_df, make_objects_df(spark)),
    ):
        partition_sizes = [
            row["count"]
            for row in df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 400_000
        assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_ranges_merge_across_pages_and_split_on_postcode_change(spark):
    resolved_df = houses.resolve_sets(
        make_house_blocks_df(spark, ("1-2000", "111"), ("700,5а", "222")),
        make_objects_df(spark),
    )
    assert_same_rows(
        postal.compact_ranges(resolved_df).drop("code"),
        [
            ("1", "1999", "111", "odd", 1000),
            ("2", "698", "111", "even", 349),
            ("700", "700", "222", "even", 1),
            ("702", "2000", "111", "even", 650),
            ("5А", "5А", "222", "other", 1),
        ],
    )


def test_only_page_boundary_ranges_are_merged_and_partition_count_scales(
    spark, monkeypatch
):
    captured_dfs = []
    original_join_runs = postal._join_runs

    def spy_join_runs(runs, *args, **kwargs):
        captured_dfs.append(runs)
        return original_join_runs(runs, *args, **kwargs)

    monkeypatch.setattr(postal, "_join_runs", spy_join_runs)
    monkeypatch.setattr(postal, "_SETS_PER_TASK", 10, raising=False)
    isolated_houses = [str(60 * page + 10) for page in range(100)]
    blocks_df = make_house_blocks_df(
        spark, (",".join([*isolated_houses, "59,61,5а"]), "111")
    )
    assert_same_rows(
        postal.compact_ranges(
            houses.resolve_sets(blocks_df, make_objects_df(spark))
        ).drop("code", "idx"),
        [
            *((house, house, "even", 1) for house in isolated_houses),
            ("59", "61", "odd", 2),
            ("5А", "5А", "other", 1),
        ],
    )
    assert_same_rows(captured_dfs[0].select("low"), [(59,), (61,)])
    assert captured_dfs[0].rdd.getNumPartitions() > 10


def test_ranges_merge_across_segments_of_very_long_street(spark):
    blocks_df = make_house_blocks_df(
        spark, ("1-1000000", "111"), ("245760,491519,Ч(737278-737280),влд3", "222")
    )
    assert_same_rows(
        postal.compact_ranges(
            houses.resolve_sets(blocks_df, make_objects_df(spark))
        ).drop("code"),
        [
            ("1", "491517", "111", "odd", 245_759),
            ("491519", "491519", "222", "odd", 1),
            ("491521", "999999", "111", "odd", 254_240),
            ("2", "245758", "111", "even", 122_879),
            ("245760", "245760", "222", "even", 1),
            ("245762", "737276", "111", "even", 245_758),
            ("737278", "737280", "222", "even", 2),
            ("737282", "1000000", "111", "even", 131_360),
            ("ВЛД3", "ВЛД3", "222", "other", 1),
        ],
    )


def test_coverage_counts_millions_of_houses_without_exploding_ranges(spark):
    blocks_df = make_house_blocks_df(
        spark, ("1-12000000", None), ("Ч(1-6000000)", "111"), ("4а,5а", None)
    )
    coverage_df = postal.compute_postcode_coverage(
        houses.resolve_sets(blocks_df, make_objects_df(spark))
    ).drop("inherited_share")
    assert_same_rows(coverage_df, [("50", 12_000_002, 3_000_000, 1, 0, 9_000_001)])
