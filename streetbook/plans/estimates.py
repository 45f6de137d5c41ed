"""Approximate statistics with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators import sketches
from streetbook.operators.keywords import build_keyword_index
from streetbook.schema import HOUSE_BLOCKS
from streetbook.sinks.store import Store
from streetbook.sources.tables import RELEASES, InputTables


def approx_house_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a house sketch per release and region, then estimate all counts and totals from the stored sketches."""
    blocks = (
        InputTables(spark, data_dir)
        .release(*RELEASES)
        .intake(HOUSE_BLOCKS)
        .unique("release_no")
    )
    with Store.scratch(spark).update() as txn:
        house_sketches = txn.replace(
            "house_summaries", sketches.house_summaries(blocks, "release_no")
        )
    return sketches.estimate_houses(house_sketches)


def approx_street_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of houses per street for each region."""
    return sketches.estimate_street_size_quantiles(
        InputTables(spark, data_dir).latest().blocks()
    )


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-frequency keywords that slow down searches, with estimated counts."""
    return sketches.find_frequent_keywords(
        build_keyword_index(InputTables(spark, data_dir).latest().objects())
    )
