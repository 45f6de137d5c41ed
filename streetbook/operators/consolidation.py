"""Consolidate user entries into one master record per house, regardless of how the street was specified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions.text import blank_to_null
from streetbook.operators.entries import (
    houses_for,
    migrate_entries,
    normalise_entries,
    with_listing,
)
from streetbook.operators.hierarchy import find_nearest_postcode
from streetbook.operators.relational import aggregate, lookup, union_all
from streetbook.operators.search import match_streets


def resolve_entry_addresses(
    entries: DataFrame, chains: DataFrame, current_objects: DataFrame
) -> DataFrame:
    """Resolve each distinct entry to its current ``code`` and ``house``, with a ``reason`` if either is missing.

    User-selected codes are migrated along the replacement ``chains``. Only entries without a code are matched by text.
    """
    text_entries = entries.filter("code IS NULL")
    columns = ("entry_id", "entered_at", "house")
    matched = text_entries.selectExpr(*columns).join(
        match_streets(text_entries, current_objects), "entry_id"
    )
    migrated = migrate_entries(
        entries.selectExpr(*columns, "code"), chains, current_objects
    )
    resolved = union_all(
        [
            matched.selectExpr(
                *columns, "matched_code AS found", "'text_not_matched' AS failure"
            ),
            migrated.selectExpr(
                *columns, "new_code AS found", "'code_' || outcome AS failure"
            ),
            entries.filter("length(code) < 2").selectExpr(
                *columns, "'code_malformed' AS failure"
            ),
        ]
    )
    reason_expr = "CASE WHEN found IS NULL THEN failure WHEN coalesce(house, '') = '' THEN 'no_house' END"
    return normalise_entries(resolved).selectExpr(
        "entry_id",
        "entered_at",
        "found AS code",
        f"{blank_to_null('house')} AS house",
        f"{reason_expr} AS reason",
    )


def deduplicate_addresses(resolved: DataFrame) -> DataFrame:
    """Return one row per ``code`` and ``house``, with its earliest entry as ``master_id`` and an ``entries`` count."""
    master_id_expr = "min(struct(entered_at, entry_id)).entry_id"
    return aggregate(
        resolved.filter("reason IS NULL"),
        ["code", "house"],
        master_id=master_id_expr,
        entries="count(*)",
    )


def with_postcodes(
    addresses: DataFrame, blocks: DataFrame, objects: DataFrame
) -> DataFrame:
    """Add each house's postcode as ``idx``, falling back to the code's inherited postcode if none is listed."""
    listings = with_listing(addresses, houses_for(addresses, blocks, objects))
    inherited = find_nearest_postcode(addresses, objects).selectExpr(
        "code", "idx AS inherited_idx"
    )
    postcode_expr = blank_to_null("coalesce(idx, inherited_idx)")
    return lookup(listings, inherited, ["code"]).selectExpr(
        *addresses.columns, f"{postcode_expr} AS idx"
    )
