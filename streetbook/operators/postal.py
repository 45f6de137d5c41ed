"""Postcode reports and audits for mail sorting and delivery.

``resolved`` is always a DataFrame of house sets as returned by :func:`streetbook.operators.houses.resolve_sets`.
Houses are counted and compared as bitmasks, and only those that appear in a result are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from streetbook.functions import codes, pages
from streetbook.functions.pages import HOUSE_COUNT, PAGE, PAGE_SIZE, PLAIN_NUMBERS
from streetbook.operators.houses import merge_sets, explode_house_sets, build_token_sets
from streetbook.operators.relational import aggregate, semi_join, lookup, union_all
from streetbook.operators.scans import scan_in_order
from streetbook.runtime import (
    materialize,
    materialize_measured,
    repartition_for_explode,
    get_parallelism,
)

# A street's runs are merged within buckets of this many house numbers. Nine-digit numbers span about 4,000 buckets.
_STRETCH = 4096 * PAGE_SIZE
# Approximate upper bound on the house sets per task during range compaction.
_SETS_PER_TASK = 250_000


def find_postcode_conflicts(blocks: DataFrame) -> DataFrame:
    """Return houses listed with conflicting postcodes, along with the postcode that takes precedence."""
    candidate_codes = aggregate(blocks, ["code"], mixed="min(idx) != max(idx)").filter(
        "mixed"
    )
    token_sets = materialize(
        build_token_sets(
            semi_join(blocks.drop("ifns", "ocato"), candidate_codes, ["code"])
        ).drop("token_no")
    )
    # A house has a conflict if its bit is also set for a postcode that sorts earlier.
    preceding_window = f"PARTITION BY {', '.join(PAGE)} ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    overlaps = merge_sets(token_sets.filter("idx IS NOT NULL"), "idx").selectExpr(
        *PAGE, f"bits & bit_or(bits) OVER ({preceding_window}) AS clash"
    )
    conflict_masks = aggregate(
        overlaps.filter("clash != 0"), PAGE, contested="bit_or(clash)"
    )
    conflict_sets = lookup(token_sets, conflict_masks, PAGE, "inner").selectExpr(
        "* EXCEPT (bits)", "bits & contested AS bits"
    )
    by_postcode = aggregate(
        explode_house_sets(
            repartition_for_explode(
                conflict_sets.filter("bits != 0"), "code", "code_ext", "page"
            )
        ),
        ["code", "house", "idx"],
        listings="count(*)",
        blocks="count(DISTINCT code_ext)",
        named="any(is_literal)",
    )
    return aggregate(
        by_postcode,
        ["code", "house"],
        listings="sum(listings)",
        blocks="sum(blocks)",
        postcodes="array_join(sort_array(collect_list(idx)), ',')",
        kept_idx="max(struct(named, idx)).idx",
    )


def with_neighbour_postcodes(blocks: DataFrame) -> DataFrame:
    """Add ``idx_before`` and ``idx_after``: the previous and next non-null postcodes among blocks of the same code."""
    scanned = scan_in_order(
        blocks.selectExpr("*", "left(code_ext, 2) AS slice_no"),
        ["code"],
        ["code_ext"],
        "idx",
    )
    return scanned.selectExpr(
        *blocks.columns, "value_before AS idx_before", "value_after AS idx_after"
    )


def find_suspect_postcodes(blocks: DataFrame) -> DataFrame:
    """Return blocks whose postcode is ``malformed`` or differs from one shared by both neighbours (``island``)."""
    with_neighbours = with_neighbour_postcodes(
        blocks.filter("idx IS NOT NULL").selectExpr("code", "code_ext", "idx")
    )
    suggestion_expr = f"IF(idx_before = idx_after AND {codes.is_postcode('idx_before')}, idx_before, NULL)"
    reason_expr = f"CASE WHEN NOT {codes.is_postcode('idx')} THEN 'malformed' WHEN idx != {suggestion_expr} THEN 'island' END"
    validated = with_neighbours.selectExpr(
        "code",
        "code_ext",
        "idx",
        f"{reason_expr} AS reason",
        f"{suggestion_expr} AS suggested_idx",
    )
    return validated.filter("reason IS NOT NULL")


def compute_postcode_coverage(resolved: DataFrame) -> DataFrame:
    """Count the houses in each region that have their own postcode, an inherited one or none."""
    origins = {
        "own": "own",
        "from_base": "base",
        "from_ancestor": "ancestor",
        "missing": "none",
    }
    region_counts = aggregate(
        resolved.selectExpr(f"{codes.region('code')} AS region_code", "origin", "bits"),
        ["region_code"],
        houses=f"sum({HOUSE_COUNT})",
        **{
            column: f"sum(IF(origin = '{origin}', {HOUSE_COUNT}, 0))"
            for column, origin in origins.items()
        },
    )
    return region_counts.selectExpr(
        "*", "(from_base + from_ancestor) / houses AS inherited_share"
    )


def build_postcode_directory(resolved: DataFrame) -> DataFrame:
    """Summarise the houses, streets, tax offices and places covered by each postcode.

    House counts are aggregated per street, then per place, to avoid skew from large postcodes.
    """
    streets_and_offices = (
        resolved.filter("idx != ''")
        .groupingSets([["idx", "code"], ["idx", "ifns"]], "idx", "code", "ifns")
        .agg(expr(f"sum({HOUSE_COUNT}) AS houses"))
    )
    place_counts = aggregate(
        streets_and_offices.selectExpr(
            "*", f"{codes.canonicalize_code(codes.place_prefix('code'))} AS place"
        ),
        ["idx", "place"],
        houses="sum(IF(code IS NULL, 0, houses))",
        codes="count(code)",
        offices="count(ifns)",
    )
    return aggregate(
        place_counts,
        ["idx"],
        houses="sum(houses)",
        codes="sum(codes)",
        offices="sum(offices)",
        places="count(place)",
        main_place="min(struct(-houses, place)).place",
        main_houses="max(houses)",
    )


def register(resolved: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return every house under a current object, with its region and full address.

    The output is range-partitioned by code for writing by region, so each task writes few files and large regions
    span multiple tasks. The shuffle happens before the sets are exploded.
    """
    non_blank = resolved.filter(f"NOT {pages.IS_BLANK}").selectExpr(
        "*", f"{codes.region('code')} AS region_code"
    )
    with_address = lookup(
        non_blank, addresses.selectExpr("code", "address"), ["code"], "inner"
    )
    address_expr = "IF(address = '', house, address || ', ' || house)"
    return explode_house_sets(
        with_address.repartitionByRange(
            get_parallelism(resolved.sparkSession), "code", "page"
        )
    ).selectExpr(
        "code",
        "house",
        "region_code",
        "idx",
        "ifns",
        "ocato",
        f"{address_expr} AS address",
    )


def _extract_page_runs(sets: DataFrame) -> DataFrame:
    """Return one row per run of plain numbers in a set, from ``low`` to ``high``, and one per ``other`` house."""
    with_numbers = sets.selectExpr("*", f"{PLAIN_NUMBERS} AS numbers")
    run_starts = with_numbers.selectExpr(
        "*", "bits & ~(numbers & shiftleft(numbers, 2)) AS openers"
    )
    low_expr = f"{PAGE_SIZE}L * page + n"
    return (
        run_starts.selectExpr(
            "*", f"explode({pages.bit_position_range('openers')}) AS n"
        )
        .filter("getbit(openers, n) = 1")
        .selectExpr(
            "code",
            "idx",
            "page",
            f"IF(getbit(numbers, n) = 0, {pages.house('n')}, NULL) AS other",
            "CASE WHEN getbit(numbers, n) = 0 THEN 'other' WHEN n % 2 = 1 THEN 'odd' ELSE 'even' END AS side",
            f"{low_expr} AS low",
            f"{low_expr} + 2 * greatest({pages.run_length('numbers', 'n')} - 1, 0) AS high",
        )
    )


def _join_runs(runs: DataFrame, section: str, num_partitions: int) -> DataFrame:
    """Merge adjacent runs that have the same value of the ``section`` expression."""
    keys = ["meeting", "code", "idx", "side"]
    # Gaps and islands: adjacent runs have the same cumulative gap before them.
    cumulative_span = f"sum(high - low + 2) OVER (PARTITION BY {', '.join(keys)} ORDER BY low ROWS UNBOUNDED PRECEDING)"
    repartitioned = runs.selectExpr(
        "*", f"xxhash64(code, {section}) AS meeting"
    ).repartition(num_partitions, "meeting")
    with_gaps = repartitioned.selectExpr("*", f"high - {cumulative_span} AS gaps")
    return aggregate(with_gaps, [*keys, "gaps"], low="min(low)", high="max(high)").drop(
        "meeting", "gaps"
    )


def compact_ranges(resolved: DataFrame) -> DataFrame:
    """Compact houses into maximal odd and even ranges per street and postcode.

    Runs are extracted from each page's bitmask, and most need no merging. Runs that reach a page boundary are merged
    within buckets of pages, and those that reach a bucket boundary are then merged across buckets. This bounds how
    much of a street one task processes, regardless of street length. The partition count scales with the set count.
    """
    has_numbers = f"{PLAIN_NUMBERS} != 0"
    sets, metrics = materialize_measured(
        resolved.selectExpr(*PAGE, "idx", "bits"), numeric=f"count_if({has_numbers})"
    )
    num_partitions = max(
        get_parallelism(resolved.sparkSession), 1 + metrics["numeric"] // _SETS_PER_TASK
    )
    runs = _extract_page_runs(
        merge_sets(
            sets.filter(has_numbers).repartition(num_partitions, "code", "page"), "idx"
        )
    )
    completed_runs = [_extract_page_runs(sets.filter(f"NOT ({has_numbers})"))]
    for bucket_size, section in (
        (PAGE_SIZE, f"low DIV {_STRETCH}"),
        (_STRETCH, "side"),
    ):
        at_boundary = f"side != 'other' AND greatest(low - 2, 0) DIV {bucket_size} < (high + 2) DIV {bucket_size}"
        completed_runs.append(runs.filter(f"NOT ({at_boundary})"))
        runs = _join_runs(runs.filter(at_boundary), section, num_partitions)
    return union_all([*completed_runs, runs]).selectExpr(
        "code",
        "coalesce(other, string(low)) AS first_house",
        "coalesce(other, string(high)) AS last_house",
        "idx",
        "side",
        "(high - low) div 2 + 1 AS houses",
    )


def diff_postcodes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return houses that were added, removed or changed postcode between two DataFrames of resolved sets."""
    sides = [
        before.selectExpr(*PAGE, "idx", "bits AS old"),
        after.selectExpr(*PAGE, "idx", "bits AS new"),
    ]
    merged = aggregate(
        union_all(sides),
        [*PAGE, "idx"],
        old="coalesce(bit_or(old), 0)",
        new="coalesce(bit_or(new), 0)",
    )
    diff_sets = merged.selectExpr(
        *PAGE,
        "stack(2, old & ~new, idx, NULL, new & ~old, NULL, idx) AS (bits, old_idx, new_idx)",
    )
    changed_houses = explode_house_sets(diff_sets.filter("bits != 0"))
    change_expr = "CASE WHEN old_idx IS NULL THEN 'added' WHEN new_idx IS NULL THEN 'removed' ELSE 'changed' END"
    return aggregate(
        changed_houses,
        ["code", "house"],
        old_idx="max(old_idx)",
        new_idx="max(new_idx)",
    ).selectExpr("code", "house", f"{change_expr} AS change", "old_idx", "new_idx")


def stale_houses(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return houses whose postcode differs between the ``stored`` and ``recomputed`` sets."""
    changed = diff_postcodes(stored, recomputed).filter("change = 'changed'")
    return changed.selectExpr(
        "code", "house", "old_idx AS stored_idx", "new_idx AS fresh_idx"
    )
