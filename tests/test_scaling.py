"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import ExitStack

import pytest
from streetbook.operators.relational import (
    aggregate,
    lookup,
    lookup_where,
    deduplicate_by_key,
    top_n_per_key,
)
from streetbook.plans import steps
from streetbook.runtime import materialize, session_setting
from tests.helpers import get_final_plan
from tests.made_up import make_dataframe


@pytest.fixture
def skewed(spark):
    return spark.range(200_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS key", "md5(string(id)) AS value"
    )


@pytest.fixture
def like_a_large_job(spark):
    """Disable automatic broadcast joins and lower AQE thresholds so the test data triggers skew join handling."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with ExitStack() as stack:
        for key, value in conf_overrides.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.mark.usefixtures("like_a_large_job")
@pytest.mark.parametrize(
    ("join", "argument"),
    [
        *((lookup, how) for how in ("left", "inner", "left_semi", "left_anti")),
        (lookup_where, "size > length(value)"),
    ],
)
def test_skew_join_applies_between_aggregations_on_join_key(skewed, join, argument):
    lookup_df = aggregate(skewed.filter("key % 2 = 0"), ["key"], size="count(*)")
    assert "skew=true" in get_final_plan(
        aggregate(
            join(skewed, lookup_df, ["key"], argument), ["key"], last="max(hash(*))"
        )
    )


@pytest.mark.parametrize(
    ("reduce", "step"),
    [
        (lambda df: deduplicate_by_key(df, ["key"]), "partial_min"),
        (
            lambda df: top_n_per_key(df, ["key"], "value", 5),
            "WindowGroupLimit.*Partial",
        ),
    ],
)
def test_map_side_reduction_runs_before_shuffle(skewed, reduce, step):
    assert re.search(f"Exchange.*\n.*{step}", get_final_plan(reduce(skewed)))


def test_house_index_plan_is_jvm_only_with_equi_joins_and_filter_pushdown(
    spark, small_sample_dir
):
    plan = get_final_plan(steps.unstored_house_index(spark, small_sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert all(
        "EqualTo(release_no,3)" in line
        for line in plan.splitlines()
        if "FileScan" in line
    )


def test_file_discovery_prunes_file_bytes_column(spark, small_sample_dir):
    assert "file_bytes" not in get_final_plan(
        steps.discovered_files(spark, small_sample_dir)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path
