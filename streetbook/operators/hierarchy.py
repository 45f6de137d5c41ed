"""Traverse the code hierarchy using equi-joins on code prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.functions.pages import HOUSE_COUNT
from streetbook.functions.text import blank_to_null
from streetbook.operators.branches import CodePrefixFilter
from streetbook.operators.changes import build_rollback_patch
from streetbook.operators.relational import aggregate, lookup, union_all
from streetbook.schema import OBJECTS

# The full path from the region down to the object itself.
PATH_EXPR = "concat(ancestors, array(struct(code, abbr, obj_name)))"


def labels(path_expr: str) -> str:
    """Build an expression that labels each path element with its type and name, or null if it has neither."""
    label_expr = blank_to_null(
        f"concat_ws(' ', {blank_to_null('step.abbr')}, {blank_to_null('step.obj_name')})"
    )
    return f"transform({path_expr}, step -> {label_expr})"


def aggregate_along_path(
    df: DataFrame, key: str, tree: DataFrame, **aggregations: str
) -> DataFrame:
    """For each distinct code in the column ``key``, aggregate the ``tree`` rows for that code and its ancestors.

    Codes with no matching rows are omitted.
    """
    prefixes = (
        df.selectExpr(key)
        .distinct()
        .selectExpr(key, f"explode({codes.prefixes(key)}) AS code")
    )
    return aggregate(lookup(prefixes, tree, ["code"], "inner"), [key], **aggregations)


def _get_postcode_sources(objects: DataFrame, alias: str) -> DataFrame:
    """Return the objects that have a postcode, as structs that sort the nearest (deepest) source first."""
    return objects.filter("idx IS NOT NULL").selectExpr(
        "code", f"struct(-length(code), status, code, idx) AS {alias}"
    )


def find_nearest_postcode(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Find the deepest ancestor-or-self with a postcode for each code in ``df``, breaking ties by lowest status.

    Returns ``(code, from_code, from_status, idx)``, omitting codes with no such object.
    """
    nearest = aggregate_along_path(
        df.selectExpr("code AS heir"),
        "heir",
        _get_postcode_sources(objects, "donor"),
        donor="min(donor)",
    )
    return nearest.selectExpr(
        "heir AS code",
        "donor.code AS from_code",
        "donor.status AS from_status",
        "donor.idx",
    )


def find_codes_with_changed_inheritance(
    df: DataFrame, objects: DataFrame, changes: DataFrame, merge_column: str
) -> DataFrame:
    """Return the distinct codes in ``df`` whose postcode from :func:`find_nearest_postcode` was altered by ``changes``.

    ``objects`` is the state after the changes, and ``merge_column`` identifies the merge that made each change. Only
    codes at or below objects whose postcode changed are checked. A code whose path changed in multiple merges is
    always included, as it may have inherited an intermediate postcode.
    """
    postcode_changes = changes.filter("NOT before.idx <=> after.idx")
    prefix_filter = CodePrefixFilter.around(postcode_changes)
    candidates = prefix_filter.within(df).selectExpr("code AS heir")
    affected = aggregate_along_path(
        candidates,
        "heir",
        postcode_changes,
        repeatedly=f"min({merge_column}) < max({merge_column})",
    )
    objects_after = prefix_filter.within_or_above(objects)
    sources = union_all(
        [
            _get_postcode_sources(
                build_rollback_patch(postcode_changes, OBJECTS.keys).apply(
                    objects_after
                ),
                "old",
            ),
            _get_postcode_sources(objects_after, "new"),
        ]
    )
    compared = aggregate_along_path(
        affected.filter("NOT repeatedly"),
        "heir",
        sources,
        same="min(old).idx <=> min(new).idx",
    )
    return union_all(
        [compared.filter("NOT same"), affected.filter("repeatedly")]
    ).selectExpr("heir AS code")


def with_ancestors(current_objects: DataFrame) -> DataFrame:
    """Add ``ancestors``, an array of each ancestor's ``(code, abbr, obj_name)`` ordered from the region down.

    ``current_objects`` has one row per code, so a path contains at most four places. Paths are built once per place
    rather than once per street.
    """
    with_place = current_objects.selectExpr(
        "*", f"{codes.place_prefix('code')} AS place"
    )
    paths = aggregate_along_path(
        with_place,
        "place",
        current_objects.filter(codes.IS_PLACE).selectExpr("code", "abbr", "obj_name"),
        path="sort_array(collect_list(struct(code, abbr, obj_name)))",
    )
    ancestors_expr = f"coalesce(IF({codes.IS_STREET}, path, slice(path, 1, size(path) - 1)), array())"
    return lookup(with_place, paths, ["place"]).selectExpr(
        *current_objects.columns, f"{ancestors_expr} AS ancestors"
    )


def build_full_addresses(current_objects: DataFrame) -> DataFrame:
    """Build each current object's full address, returning ``(code, depth, levels, above_code, address)``."""
    return with_ancestors(current_objects).selectExpr(
        "code",
        f"{codes.depth('code')} AS depth",
        "size(ancestors) + 1 AS levels",
        "try_element_at(ancestors, -1).code AS above_code",
        f"array_join({labels(PATH_EXPR)}, ', ') AS address",
    )


def rollup_by_place(current_objects: DataFrame, resolved_sets: DataFrame) -> DataFrame:
    """Count the places and streets under each current place, along with the houses and postcodes in ``resolved_sets``.

    Counts are pre-aggregated per place, so only the subtotals are exploded to the ancestor levels.
    """
    place_expr = f"{codes.place_prefix('code')} AS place"
    prefixes_expr = (
        f"explode({codes.prefixes('place', codes.LEVEL_LENGTHS[:-1])}) AS code"
    )
    object_counts = aggregate(
        current_objects.selectExpr(place_expr, "code"),
        ["place"],
        places=f"count_if({codes.IS_PLACE})",
        streets=f"count_if({codes.IS_STREET})",
    )
    house_counts = aggregate(
        resolved_sets.selectExpr(place_expr, "idx", "bits"),
        ["place", "idx"],
        houses=f"sum({HOUSE_COUNT})",
    )
    house_rollup = aggregate(
        house_counts.selectExpr(prefixes_expr, "idx", "houses"),
        ["code", "idx"],
        houses="sum(houses)",
    )
    # Every prefix gets a total. Keep only prefixes that are current places, and exclude each place from its own count.
    totals = aggregate(
        union_all([object_counts.selectExpr(prefixes_expr, "*"), house_rollup]),
        ["code"],
        listed="any(code = place AND places > 0)",
        places="sum(places) - 1",
        streets="sum(streets)",
        houses="coalesce(sum(houses), 0)",
        postcodes="count_if(idx != '')",
    )
    return totals.filter("listed").selectExpr(
        "code",
        f"{codes.depth('code')} AS depth",
        "places",
        "streets",
        "houses",
        "postcodes",
    )


def get_code_states(objects: DataFrame, key: str = "code") -> DataFrame:
    """Return one row per code, aliased as ``key``, with an ``is_current`` flag that is false for retired codes."""
    return aggregate(
        objects.selectExpr(f"code AS {key}", "status"),
        [key],
        is_current=f"any({codes.IS_CURRENT})",
    )


def find_orphans(objects: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find current objects and house lists whose direct parent is missing or retired."""
    children = objects.filter(
        f"{codes.IS_CURRENT} AND length(code) > {codes.REGION_LENGTH}"
    )
    parent_refs = union_all(
        [
            children.selectExpr(
                "'object' AS kind", "code", f"{codes.parent('code')} AS parent_code"
            ),
            blocks.selectExpr("code")
            .distinct()
            .selectExpr("'houses' AS kind", "code", "code AS parent_code"),
        ]
    )
    with_parent_state = lookup(
        parent_refs, get_code_states(objects, "parent_code"), ["parent_code"]
    )
    return with_parent_state.filter("is_current IS NOT TRUE").selectExpr(
        "kind",
        "code",
        "parent_code",
        "IF(is_current IS NULL, 'missing', 'retired') AS reason",
    )
