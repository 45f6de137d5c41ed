"""Data quality checks for the address classifier's internal consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators import names, postal
from streetbook.operators.hierarchy import find_orphans
from streetbook.operators.houses import profile_tokens
from streetbook.schema import ABBREVIATIONS, HOUSE_BLOCKS
from streetbook.sources.tables import InputTables


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current objects and house blocks whose parent is missing or retired."""
    snapshot = InputTables(spark, data_dir).latest()
    return find_orphans(snapshot.objects(), snapshot.blocks())


def house_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List houses with conflicting postcodes from overlapping blocks, along with the resolved postcode."""
    return postal.find_postcode_conflicts(
        InputTables(spark, data_dir).latest().blocks()
    )


def suspect_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose postcode is malformed or differs from the one both neighbours share, and suggest that one."""
    return postal.find_suspect_postcodes(InputTables(spark, data_dir).latest().blocks())


def house_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile house list tokens by release and token kind, including the number of houses they expand to."""
    blocks = (
        InputTables(spark, data_dir)
        .every_release()
        .intake(HOUSE_BLOCKS)
        .unique("release_no")
    )
    return profile_tokens(blocks, "release_no")


def same_name_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current places or streets with the same parent, type and name."""
    return names.find_same_name_siblings(
        InputTables(spark, data_dir).latest().current_objects()
    )


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarly named streets in the same place, which are likely duplicates or misspellings."""
    return names.find_similar_street_names(
        InputTables(spark, data_dir).latest().current_objects()
    )


def object_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each type abbreviation by hierarchy depth and flag those missing from the lookup table."""
    snapshot = InputTables(spark, data_dir).latest()
    return names.count_type_usage(snapshot.objects(), snapshot.master(ABBREVIATIONS))
