"""Approximate aggregations using fixed-size sketches, built per partition and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from streetbook.functions import codes
from streetbook.functions.pages import HOUSE_COUNT
from streetbook.operators.houses import (
    expand_house_listings,
    merge_sets,
    build_token_sets,
)
from streetbook.operators.relational import aggregate

# 2^14 registers give a standard error of 0.8% at 8 kB per sketch.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def house_summaries(blocks: DataFrame, *group_cols: str) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of distinct houses, grouped by ``group_cols`` and region."""
    listings = expand_house_listings(blocks).selectExpr(
        *group_cols,
        f"{codes.region('code')} AS region_code",
        "xxhash64(code, house) AS house",
    )
    return aggregate(
        listings,
        [*group_cols, "region_code"],
        sketch=f"hll_sketch_agg(house, {_REGISTER_BITS})",
    )


def estimate_houses(sketches: DataFrame) -> DataFrame:
    """Estimate distinct house counts over a cube of the sketch keys; rolled-up keys are null in total rows."""
    keys = [column for column in sketches.columns if column != "sketch"]
    return sketches.cube(*keys).agg(
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS houses")
    )


def estimate_street_size_quantiles(blocks: DataFrame) -> DataFrame:
    """Per region, count streets with houses and compute the maximum and approximate quantiles of houses per street."""
    sizes = aggregate(
        merge_sets(build_token_sets(blocks.filter(codes.IS_STREET))),
        ["code"],
        size=f"sum({HOUSE_COUNT})",
    )
    return aggregate(
        sizes.selectExpr(f"{codes.region('code')} AS region_code", "size"),
        ["region_code"],
        streets="count(*)",
        largest="max(size)",
        quantiles=f"percentile_approx(size, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def find_frequent_keywords(index: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find in one pass all keywords with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. Here that is under a
    quarter of ``min_support``, so filtering at ``0.75 * min_support`` satisfies both guarantees.
    """
    top_k_expr = f"approx_top_k(keyword, {math.ceil(2 / min_support)}, {math.ceil(16 / min_support)})"
    summary = aggregate(index, [], top=top_k_expr, index_rows="count(*)")
    estimates = summary.selectExpr("inline(top) AS (keyword, objects)", "index_rows")
    return estimates.filter(f"objects >= {0.75 * min_support}D * index_rows")
