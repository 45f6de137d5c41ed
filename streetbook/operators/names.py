"""Reports on address object names and types: former names, duplicates and frequency rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.functions.text import name_key, words
from streetbook.operators.matching import similar_sets
from streetbook.operators.relational import (
    aggregate,
    collect_sorted,
    lookup,
    top_n_per_key,
)
from streetbook.runtime import materialize, repartition_for_explode

# Matches the statuses of rows that record an object's former names.
IS_FORMER_NAME = r"status RLIKE r'\A[0-9]{2}\z' AND status BETWEEN '01' AND '50'"


def get_former_names(objects: DataFrame) -> DataFrame:
    """Return each former name with the object's current name, if any."""
    former = objects.filter(IS_FORMER_NAME).selectExpr(
        "code", "status", "obj_name AS former_name", "abbr AS former_abbr"
    )
    current = objects.filter(codes.IS_CURRENT).selectExpr(
        "code", "struct(obj_name, abbr) AS now"
    )
    return former.join(current, "code", "left").selectExpr(
        *former.columns,
        "now IS NOT NULL AS has_current",
        "now.obj_name AS current_name",
        "now.abbr AS current_abbr",
    )


def count_type_usage(objects: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Count objects per depth and type abbreviation, and look up the full type name for that depth."""
    usage_counts = aggregate(
        objects.selectExpr(f"{codes.depth('code')} AS depth", "abbr", "status"),
        ["depth", "abbr"],
        objects="count(*)",
        current_objects=f"count_if({codes.IS_CURRENT})",
    )
    definitions = aggregate(
        abbreviations.selectExpr(
            "int(lvl div 100) AS depth", "code AS abbr", "lvl", "type_name"
        ),
        ["depth", "abbr"],
        entry="min(struct(lvl, type_name))",
    )
    return usage_counts.join(definitions, ["depth", "abbr"], "left").selectExpr(
        *usage_counts.columns, "entry IS NOT NULL AS known", "entry.type_name"
    )


def find_same_name_siblings(current_objects: DataFrame) -> DataFrame:
    """Find groups of objects with the same parent, type and name. Group size is bounded by the level's code width."""
    keys = ["parent_code", "abbr", "name_key"]
    children = current_objects.filter(
        f"length(code) > {codes.REGION_LENGTH}"
    ).selectExpr(
        "code",
        f"{codes.parent('code')} AS parent_code",
        "abbr",
        f"{name_key('obj_name')} AS name_key",
    )
    groups = collect_sorted(children, keys, "code", "codes").filter(
        "size(codes) > 1 AND name_key != ''"
    )
    return groups.selectExpr(
        *keys, "bigint(size(codes)) AS objects", "array_join(codes, ',') AS codes"
    )


def rank_street_names(current_objects: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most common street names in each region."""
    streets = current_objects.filter(codes.IS_STREET).selectExpr(
        f"{codes.region('code')} AS region_code", f"{name_key('obj_name')} AS name_key"
    )
    # Drop empty names after aggregating, because filtering first would tokenise every name twice.
    name_counts = aggregate(
        streets, ["region_code", "name_key"], streets="count_if(name_key != '')"
    ).filter("streets > 0")
    ranked = top_n_per_key(
        name_counts, ["region_code"], "streets DESC, name_key", limit
    )
    return ranked.selectExpr("region_code", "rank_no", "name_key", "streets")


def find_similar_street_names(
    current_objects: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Find all street pairs in the same place whose names have a trigram similarity of at least ``threshold``.

    Names are deduplicated per place before comparison. Only matching name pairs are exploded into street pairs,
    using batches of codes that differ only in their last two characters.
    """
    streets = current_objects.filter(codes.IS_STREET).selectExpr(
        "code",
        f"{codes.place_prefix('code')} AS place",
        f"array_join({words('obj_name')}, ' ') AS text",
    )
    streets = materialize(
        streets.selectExpr("*", "unhex(md5(place || text)) AS set_id")
    ).filter("length(text) >= 3")
    names = streets.drop("code").distinct()
    trigrams = names.selectExpr(
        "place",
        "set_id",
        "array_distinct(regexp_extract_all(text, '(?=(...))')) AS items",
    )
    duplicate_names = aggregate(streets, ["set_id"], streets="count(*)").filter(
        "streets > 1"
    )
    pairs = similar_sets(trigrams, ["place"], threshold).unionByName(
        duplicate_names.selectExpr(
            "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
        )
    )
    batched = streets.selectExpr(
        "set_id", f"left(code, {codes.STREET_LENGTH - 2}) AS batch", "code"
    )
    batches = collect_sorted(batched, ["set_id", "batch"], "code", "codes")
    for side in ("a", "b"):
        side_batches = batches.selectExpr(
            f"set_id AS set_{side}", f"batch AS batch_{side}", f"codes AS codes_{side}"
        )
        pairs = lookup(pairs, side_batches, [f"set_{side}"], "inner")
    return (
        repartition_for_explode(pairs, "set_a", "set_b", "batch_a", "batch_b")
        .selectExpr("*", "explode(codes_a) AS a")
        .selectExpr("*", "explode(codes_b) AS b")
        .filter("set_a != set_b OR a < b")
        .selectExpr("least(a, b) AS code_a", "greatest(a, b) AS code_b", "similarity")
    )
