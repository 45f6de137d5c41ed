"""Parse house-list blocks, resolve one postcode per house, and build the house index.

A token as short as ``Н`` expands to 500 houses, a range can expand to two billion, and a street can have thousands
of blocks, so the data is shuffled neither per house nor per street. Tokens are encoded as house sets, one bitmask per
page of a street (see :mod:`streetbook.functions.pages`), and sets with the same postal attributes are merged before
the shuffle. Overlaps are then resolved per page with bitwise operations, and sets are exploded into houses last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from streetbook.functions import houses as notation
from streetbook.functions import pages
from streetbook.functions.pages import PAGE, PAGE_SIZE
from streetbook.operators.changes import Patch
from streetbook.operators.hierarchy import find_nearest_postcode
from streetbook.operators.relational import (
    aggregate,
    semi_join,
    lookup,
    union_all,
    with_key_hash,
)
from streetbook.runtime import repartition_for_explode
from streetbook.schema import HOUSE_INDEX

# Tie-breaker for listings of the same kind. The first supplies the house's postcode, tax office and territory.
LISTING_PRIORITY_ORDER = "idx DESC NULLS LAST, ifns NULLS LAST, ocato NULLS LAST"

# Warning threshold for range size: no real street has this many houses.
LARGE_RANGE_THRESHOLD = 100_000

# Generate a range's pages in chunks so that a very large range never puts millions of them in a single row.
_PAGES_PER_CHUNK = 4096

_PAGE_KEYS = ("code", "stem", "page")
_PAGE_WINDOW = f"PARTITION BY key_hash, {', '.join(_PAGE_KEYS)}"


def _columns_except(df: DataFrame, *excluded: str) -> list[str]:
    return [column for column in df.columns if column not in excluded]


def explode_house_lists(blocks: DataFrame) -> DataFrame:
    """Explode ``house_list`` into one row per upper-cased ``token``, with a 1-based ``token_no``."""
    passthrough_columns = _columns_except(blocks, "house_list")
    tokens = blocks.selectExpr(
        *passthrough_columns,
        "posexplode(split(upper(house_list), ',')) AS (position, token)",
    )
    return tokens.selectExpr(*passthrough_columns, "position + 1 AS token_no", "token")


def parse_house_tokens(blocks: DataFrame) -> DataFrame:
    """Parse each house-list token into a ``kind`` and either a ``literal`` house or ``first_no, last_no, step``."""
    return (
        explode_house_lists(blocks)
        .selectExpr("*", f"{notation.token_kind('token')} AS kind")
        .selectExpr(
            "*",
            f"IF({notation.is_single_house('kind')}, {notation.literal_house('token')}, NULL) AS literal",
            f"{notation.range_first('token', 'kind')} AS first_no",
            f"{notation.range_last('token', 'kind')} AS last_no",
            f"{notation.range_step('kind')} AS step",
        )
    )


def build_token_sets(blocks: DataFrame) -> DataFrame:
    """Convert ``house_list`` to one house set per token and page, with ``token_no`` and ``is_literal``.

    A literal house is treated as a single-number range.
    """
    passthrough_columns = [*_columns_except(blocks, "house_list"), "token_no"]
    last_page = f"int(last_no div {PAGE_SIZE})"
    chunk_starts = (
        f"sequence(int(first_no div {PAGE_SIZE}), {last_page}, {_PAGES_PER_CHUNK})"
    )
    return (
        parse_house_tokens(blocks)
        .selectExpr("*", f"{pages.leading_digits('literal')} AS digits")
        .selectExpr(
            "*",
            f"{pages.stem('literal', 'digits')} AS stem",
            f"{pages.number('digits')} AS number",
        )
        .selectExpr(
            *passthrough_columns,
            "literal IS NOT NULL AS is_literal",
            "stem",
            f"coalesce({pages.suffix('literal', 'digits', 'stem')}, '') AS suffix",
            "coalesce(number, first_no) AS first_no",
            "coalesce(number, last_no - pmod(last_no - first_no, step)) AS last_no",
            "step",
        )
        .selectExpr(
            "*", f"explode(IF(first_no <= last_no, {chunk_starts}, NULL)) AS from_page"
        )
        .selectExpr(
            "*",
            f"explode(sequence(from_page, least(from_page + {_PAGES_PER_CHUNK - 1}, {last_page}))) AS page",
        )
        .selectExpr("*", f"{pages.range_bits('first_no', 'last_no', 'step')} AS bits")
        .drop("first_no", "last_no", "step", "from_page")
    )


def merge_sets(sets: DataFrame, *group_columns: str) -> DataFrame:
    """Merge house sets with a bitwise OR, grouped by page and ``group_columns``."""
    return aggregate(sets, [*PAGE, *group_columns], bits="bit_or(bits)")


def explode_house_sets(sets: DataFrame) -> DataFrame:
    """Explode each house set into one row per ``house``."""
    bit_positions = sets.selectExpr(
        "*", f"explode({pages.bit_position_range('bits')}) AS n"
    ).filter("getbit(bits, n) = 1")
    return bit_positions.selectExpr(
        "code", f"{pages.house('n')} AS house", *_columns_except(sets, *PAGE, "bits")
    )


def with_singleton_sets(houses: DataFrame) -> DataFrame:
    """Add the columns that encode each row's ``house`` as a single-element house set."""
    return (
        houses.selectExpr("*", f"{pages.leading_digits('house')} AS digits")
        .selectExpr(
            "*",
            f"{pages.stem('house', 'digits')} AS stem",
            f"{pages.number('digits')} AS number",
        )
        .selectExpr(
            "* EXCEPT (digits, number)",
            f"int(number div {PAGE_SIZE}) AS page",
            f"{pages.suffix('house', 'digits', 'stem')} AS suffix",
            f"shiftleft(1L, int(number % {PAGE_SIZE})) AS bits",
        )
    )


def expand_house_listings(blocks: DataFrame) -> DataFrame:
    """Return one row per block, token and house, with ``token_no``, ``house`` and ``is_literal``.

    Overlapping listings are not deduplicated. Only blocks that may contain a range of a thousand numbers or more are
    repartitioned by page first; the rest are expanded without a shuffle.
    """
    may_be_large = notation.may_have_large_range("house_list")
    repartitioned = repartition_for_explode(
        build_token_sets(blocks.filter(may_be_large)),
        "code",
        "code_ext",
        "token_no",
        "page",
    )
    return explode_house_sets(
        build_token_sets(blocks.filter(f"NOT {may_be_large}"))
    ).unionByName(explode_house_sets(repartitioned))


def _propagate_base_postcodes(sets: DataFrame) -> DataFrame:
    """Split each set of suffixed houses that has no postcode by the postcode of their base houses, ``base_idx``.

    The input sets are disjoint, so the number of base sets collected per page is bounded by the bitmask width.
    """
    is_base_with_postcode = "suffix = '' AND idx IS NOT NULL"
    subsets_expr = """IF(suffix != '' AND idx IS NULL,
        array_append(lenders, struct(~lent AS share, string(NULL) AS base_idx)),
        array(struct(bits AS share, string(NULL) AS base_idx)))"""
    with_base_sets = sets.selectExpr(
        "*",
        f"collect_list(IF({is_base_with_postcode}, struct(bits AS share, idx AS base_idx), NULL)) OVER ({_PAGE_WINDOW}) AS lenders",
        f"bit_or(IF({is_base_with_postcode}, bits, 0)) OVER ({_PAGE_WINDOW}) AS lent",
    )
    subsets = with_base_sets.selectExpr("*", f"inline({subsets_expr})")
    return subsets.selectExpr(
        *_columns_except(sets, "bits"), "bits & share AS bits", "base_idx"
    ).filter("bits != 0")


def deduplicate_listings(blocks: DataFrame, order_by: str) -> DataFrame:
    """Keep each house's first listing by ``order_by``, returning disjoint house sets with a ``key_hash``."""
    merged = merge_sets(
        build_token_sets(blocks),
        *_columns_except(blocks, "code", "code_ext", "house_list"),
        "is_literal",
    )
    repartitioned = repartition_for_explode(
        with_key_hash(merged, _PAGE_KEYS), "key_hash"
    )
    seen_bits = f"""bit_or(bits) OVER ({_PAGE_WINDOW}, suffix ORDER BY {order_by}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return repartitioned.selectExpr(
        "* EXCEPT (bits)", f"bits & ~coalesce({seen_bits}, 0) AS bits"
    ).filter("bits != 0")


def resolve_overlaps(blocks: DataFrame) -> DataFrame:
    """Return disjoint house sets with the attributes of each house's highest-priority listing.

    Literal listings take precedence over ranges, and ``LISTING_PRIORITY_ORDER`` breaks ties. Suffixed houses such as
    ``5А`` that have no postcode inherit their base house's in ``base_idx``. Regardless of how many blocks list a page,
    it is pre-aggregated to one row per suffix and distinct combination of postal attributes.
    """
    return _propagate_base_postcodes(
        deduplicate_listings(blocks, f"is_literal DESC, {LISTING_PRIORITY_ORDER}")
    ).drop("key_hash")


def resolve_sets(blocks: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve one postcode per house, falling back to its base house, then its nearest ancestor, then ``''``.

    Returns house sets with ``is_literal, idx, origin, ifns, ocato``. ``ifns`` and ``ocato`` are never inherited.
    """
    ancestor_postcodes = find_nearest_postcode(
        blocks.filter("idx IS NULL"), objects
    ).selectExpr("code", "idx AS ancestor_idx")
    origin_expr = """CASE WHEN idx IS NOT NULL THEN 'own' WHEN base_idx IS NOT NULL THEN 'base'
        WHEN ancestor_idx IS NOT NULL THEN 'ancestor' ELSE 'none' END"""
    return resolve_overlaps(lookup(blocks, ancestor_postcodes, ["code"])).selectExpr(
        *PAGE,
        "bits",
        "is_literal",
        "coalesce(idx, base_idx, ancestor_idx, '') AS idx",
        f"{origin_expr} AS origin",
        "ifns",
        "ocato",
    )


def resolve_houses(blocks: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the result of :func:`resolve_sets` exploded to one row per house."""
    return explode_house_sets(resolve_sets(blocks, objects))


def collect_houses(sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's disjoint sets into a lexicographically sorted ``houses`` array.

    Sets are expanded only after the shuffle.
    """
    grouped = aggregate(
        with_key_hash(sets, keys),
        ["key_hash", *keys],
        sets="collect_list(struct(stem, page, suffix, bits))",
    )
    return grouped.selectExpr(*keys, f"sort_array({pages.houses('sets')}) AS houses")


def build_house_index(blocks: DataFrame, objects: DataFrame) -> DataFrame:
    """Group each street's houses by postcode, tax office and territory."""
    return collect_houses(resolve_sets(blocks, objects), HOUSE_INDEX.keys)


def house_index_to_sets(index: DataFrame) -> DataFrame:
    """Convert a house index to house sets with ``idx, ifns, ocato``, for operators that expect resolved sets."""
    return merge_sets(
        with_singleton_sets(index.selectExpr("*", "explode(houses) AS house")),
        "idx",
        "ifns",
        "ocato",
    )


def build_house_index_patch(
    affected_codes: DataFrame, blocks: DataFrame, objects: DataFrame
) -> Patch:
    """Rebuild the index rows for the distinct ``affected_codes`` from all their blocks, including unchanged ones."""
    rebuilt = build_house_index(semi_join(blocks, affected_codes, ["code"]), objects)
    return Patch(["code"], affected_codes.selectExpr("code"), rebuilt)


def get_rebuild_causes(
    block_changes: DataFrame | None, ancestor_changes: DataFrame | None
) -> DataFrame:
    """Return the rebuild ``cause`` for each ``code`` in either input; ``blocks`` takes precedence over ``ancestor``."""
    sources = ((block_changes, True), (ancestor_changes, False))
    tagged_dfs = (
        df.selectExpr("code", f"{by_blocks} AS by_blocks")
        for df, by_blocks in sources
        if df is not None
    )
    return aggregate(
        union_all(tagged_dfs),
        ["code"],
        cause="IF(any(by_blocks), 'blocks', 'ancestor')",
    )


def find_large_ranges(blocks: DataFrame) -> DataFrame:
    """Return valid ranges of at least ``LARGE_RANGE_THRESHOLD`` houses as ``(code, code_ext, token, houses)``."""
    tokens = parse_house_tokens(
        blocks.filter(
            f"house_list RLIKE '-[0-9]{{{len(str(LARGE_RANGE_THRESHOLD - 1))}}}'"
        )
    )
    range_sizes = tokens.selectExpr(
        "code", "code_ext", "token", "(last_no - first_no) div step + 1 AS houses"
    )
    return range_sizes.filter(f"houses >= {LARGE_RANGE_THRESHOLD}")


def find_overflowing_ranges(blocks: DataFrame) -> DataFrame:
    """Return ``(code, code_ext, token)`` for ranges that yield no houses because a bound overflows 32 bits."""
    return blocks.selectExpr(
        "code",
        "code_ext",
        f"explode({notation.overflowing_ranges('house_list')}) AS token",
    )


def profile_tokens(blocks: DataFrame, *group_columns: str) -> DataFrame:
    """Count tokens and houses per token kind, computing range sizes without expanding the ranges."""
    size_expr = """CASE WHEN literal IS NOT NULL THEN 1
        WHEN first_no <= last_no THEN (last_no - first_no) div step + 1 ELSE 0 END"""
    token_sizes = parse_house_tokens(blocks).selectExpr(
        *group_columns, "kind", f"{size_expr} AS size"
    )
    return aggregate(
        token_sizes,
        [*group_columns, "kind"],
        tokens="count(*)",
        houses="sum(size)",
        widest="max(size)",
        barren="count_if(size = 0)",
    )
