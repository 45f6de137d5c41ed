"""Keyword search, autocomplete and spelling suggestions for object names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetbook.operators import search
from streetbook.operators.keywords import build_keyword_index
from streetbook.sources.tables import InputTables


def _load_searches_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return tables.searches("scope_code", "phrase"), build_keyword_index(
        tables.latest().objects()
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, count the current objects in scope that match every term and return the best match."""
    return search.search_names(*_load_searches_and_index(spark, data_dir))


def prefix_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete the last term of each search with the five most frequent matching keywords in scope."""
    return search.complete_words(*_load_searches_and_index(spark, data_dir))


def keyword_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an indexed keyword for each search term that is missing from the index."""
    return search.suggest_spellings(*_load_searches_and_index(spark, data_dir))
