"""Directories and summary reports for the latest release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators import hierarchy, names, postal
from streetbook.operators.houses import resolve_sets
from streetbook.sources.tables import InputTables


def _resolve_latest_house_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = InputTables(spark, data_dir).latest()
    return resolve_sets(snapshot.blocks(), snapshot.objects())


def full_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full address of every current place and street, starting with the region."""
    return hierarchy.build_full_addresses(
        InputTables(spark, data_dir).latest().current_objects()
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places, streets, houses and postcodes under every current place."""
    return hierarchy.rollup_by_place(
        InputTables(spark, data_dir).latest().current_objects(),
        _resolve_latest_house_sets(spark, data_dir),
    )


def postcode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the houses in each region with an explicit, inherited or missing postcode."""
    return postal.compute_postcode_coverage(_resolve_latest_house_sets(spark, data_dir))


def postcode_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the addresses each postcode serves and identify the place with the most houses in it."""
    return postal.build_postcode_directory(_resolve_latest_house_sets(spark, data_dir))


def house_range_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the resolved houses into odd and even ranges per postcode for mail sorting."""
    return postal.compact_ranges(_resolve_latest_house_sets(spark, data_dir))


def former_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the former names of places and streets alongside their current names."""
    return names.get_former_names(InputTables(spark, data_dir).latest().objects())


def popular_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most common street names in each region."""
    return names.rank_street_names(
        InputTables(spark, data_dir).latest().current_objects()
    )
