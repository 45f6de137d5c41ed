"""Validate code replacement pairs against the address objects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.operators.changes import diff
from streetbook.operators.hierarchy import get_code_states
from streetbook.operators.relational import aggregate, lookup


def _count_replacement_targets(pairs: DataFrame) -> DataFrame:
    return aggregate(
        pairs.filter("old_code != new_code"), ["old_code"], targets="count(*)"
    )


def audit_pairs(pairs: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each distinct replacement pair with a ``verdict`` and count the ``targets`` of its old code."""
    code_states = get_code_states(objects, "old_code").join(
        _count_replacement_targets(pairs), "old_code", "full"
    )
    old_states = code_states.selectExpr(
        "old_code", "is_current AS old_is_current", "targets"
    )
    new_states = code_states.selectExpr(
        "old_code AS new_code", "is_current AS new_is_current", "targets AS onward"
    )
    verdict_expr = """CASE
        WHEN old_code = new_code THEN 'self'
        WHEN old_is_current THEN 'old_still_current'
        WHEN new_is_current THEN 'ok'
        WHEN onward IS NOT NULL THEN 'chained'
        WHEN NOT new_is_current THEN 'target_retired'
        ELSE 'target_missing' END"""
    return lookup(
        lookup(pairs, old_states, ["old_code"]), new_states, ["new_code"]
    ).selectExpr(
        "old_code",
        "new_code",
        f"{verdict_expr} AS verdict",
        "coalesce(targets, 0) AS targets",
    )


def find_unmapped_removals(
    current_before: DataFrame,
    objects_after: DataFrame,
    pairs: DataFrame,
    entries: DataFrame,
) -> DataFrame:
    """Return codes that a release retires without a replacement, with the count of normalised entries using each."""
    retired = (
        current_before.selectExpr("code", "obj_name")
        .join(get_code_states(objects_after), "code", "left")
        .filter("is_current IS NOT TRUE")
        .join(
            _count_replacement_targets(pairs).selectExpr("old_code AS code"),
            "code",
            "left_anti",
        )
    )
    return retired.join(
        aggregate(entries, ["code"], uses="count(*)"), "code", "left"
    ).selectExpr(
        "code",
        "obj_name",
        "is_current IS NOT NULL AS still_listed",
        "coalesce(uses, 0) AS entries",
    )


def infer_recodings(
    current_before: DataFrame, current_after: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Pair retired and new codes that match one-to-one on region, depth, name, type and territory.

    ``published`` indicates whether the match already exists in the replacement ``pairs``.
    """
    inserts_and_deletes = diff(current_before, current_after, ["code"]).filter(
        "action != 'update'"
    )
    candidates = inserts_and_deletes.selectExpr(
        "*", "coalesce(before, after) AS image"
    ).selectExpr(
        f"{codes.region('code')} AS region_code",
        "length(code) AS code_length",
        "image.obj_name",
        "image.abbr",
        "image.ocato",
        "before.code AS old_code",
        "after.code AS new_code",
    )
    match_groups = aggregate(
        candidates.filter("obj_name != '' AND ocato IS NOT NULL"),
        ["region_code", "code_length", "obj_name", "abbr", "ocato"],
        old_code="min(old_code)",
        new_code="min(new_code)",
        unique="count(old_code) = 1 AND count(new_code) = 1",
    )
    recodings = match_groups.filter("unique").join(
        pairs.selectExpr("*", "true AS listed"), ["old_code", "new_code"], "left"
    )
    return recodings.selectExpr(
        "old_code", "new_code", "obj_name", "listed IS NOT NULL AS published"
    )
