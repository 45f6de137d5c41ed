"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest

from streetbook.operators.sketches import find_frequent_keywords
from streetbook.plans import estimates
from streetbook.plans.shared_sql import build_query
from tests.helpers import to_multiset, run_sql


def test_approx_house_counts_within_tolerance(spark, data_dir):
    sql = "SELECT release_no, left(code, 2), count(DISTINCT (code, house)) FROM all_listings GROUP BY CUBE (1, 2)"
    exact = {
        row[:2]: row[2] for row in to_multiset(run_sql(data_dir, build_query(sql)))
    }
    estimated = {
        row[:2]: row[2]
        for row in to_multiset(estimates.approx_house_counts(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_street_sizes_within_tolerance(spark, data_dir):
    sql = """SELECT left(code, 2), list(size ORDER BY size)
        FROM (SELECT code, count(*) AS size FROM latest_kept WHERE length(code) = 15 GROUP BY code) GROUP BY 1"""
    exact = dict(to_multiset(run_sql(data_dir, build_query(sql))).keys())
    rows = estimates.approx_street_sizes(spark, data_dir).collect()
    assert sorted(row.region_code for row in rows) == sorted(exact)
    for row in rows:
        sizes = exact[row.region_code]
        assert (row.streets, row.largest) == (len(sizes), sizes[-1])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            acceptable_sizes = [
                size
                for n, size in enumerate(sizes, start=1)
                if abs(n - quantile * len(sizes)) <= 0.01 * len(sizes) + 1
            ]
            assert estimate in acceptable_sizes


def test_approx_top_keywords_within_tolerance(spark, data_dir):
    exact = dict(
        to_multiset(
            run_sql(
                data_dir,
                build_query("SELECT keyword, count(*) FROM latest_keywords GROUP BY 1"),
            )
        ).keys()
    )
    assert_frequency_estimates(
        estimates.approx_top_keywords(spark, data_dir).collect(), exact
    )


def test_frequent_keywords_when_cardinality_far_exceeds_sketch_size(spark):
    keyword_expr = """
        CASE WHEN id % 500 = 0 THEN 'edge' WHEN id % 1001 = 1 THEN 'below' WHEN id % 3 = 2 THEN 'hot'
            ELSE string(id) END"""
    index_df = spark.range(300_000, numPartitions=6).selectExpr(
        f"{keyword_expr} AS keyword"
    )
    assert_frequency_estimates(
        find_frequent_keywords(index_df).collect(),
        dict(to_multiset(index_df.groupBy("keyword").count()).keys()),
    )


def assert_frequency_estimates(rows, exact):
    total = sum(exact.values())
    assert {row.keyword for row in rows} >= {
        keyword for keyword, count in exact.items() if count >= 0.002 * total
    }
    for row in rows:
        assert row.index_rows == total
        assert (
            exact[row.keyword] >= 0.001 * total >= abs(row.objects - exact[row.keyword])
        )
