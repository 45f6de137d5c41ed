"""DuckDB SQL equivalents of the queries in :mod:`streetbook.plans.steps`."""

from streetbook.plans.shared_sql import (
    depth,
    raw_to_canonical_sql,
    parent,
    build_query,
    words,
)

_PAYLOAD_COLUMNS = ("obj_name", "abbr", "idx", "ifns", "ocato", "lvl")


def _object_images_sql(action: str, side: str) -> str:
    image_columns = ", ".join(
        f"{side}_{column} AS {column}" for column in _PAYLOAD_COLUMNS
    )
    return build_query(
        f"SELECT code, status, {image_columns} FROM compared_objects WHERE release_no = 3 AND action = '{action}'"
    )


DISCOVERED_FILES = """
    SELECT file_id, download_id, folder, upper(file_name) AS table_name
    FROM archive_files WHERE file_name ILIKE '%.dbf' AND file_name NOT LIKE '%/%'"""

PLACES_AND_STREETS = build_query("FROM raw_objects")

CODE_STATUSES = build_query("""
    SELECT release_no, code AS raw_code, left(code, -2) AS body, right(code, 2) AS status
    FROM raw_objects WHERE length(code) >= 2""")

CANONICAL_CODES = build_query(
    f"""
    SELECT *, {depth('code')} AS depth, {parent('code')} AS parent_code
    FROM (SELECT release_no, r.code AS raw_code, {raw_to_canonical_sql('r.code')} AS code FROM raw_objects r)"""
)

HOUSE_CODE_PARTS = """
    SELECT release_no, code AS raw_code, code[1:15] AS street_part, code[16:19] AS code_ext FROM raw_houses"""

POSTAL_VALUES = """
    SELECT release_no, code, nullif(postcode, '') AS postcode, nullif(gninmb, '') AS gninmb, nullif(ocatd, '') AS ocatd
    FROM raw_houses"""

CONVERTED_OBJECTS = build_query("FROM object_rows")
STAGED_PLACES = """
    SELECT code, right(code, 2) AS status, obj_name, socr AS abbr, postcode AS idx, gninmb AS ifns, ocatd AS ocato,
        try_cast(centre AS SMALLINT) AS lvl
    FROM raw_places WHERE regexp_full_match(centre, ' *[-+]?[0-9]+ *') AND lvl NOTNULL"""
DISTINCT_REPLACEMENTS = build_query(
    "SELECT DISTINCT old_code, new_code FROM replacement_rows"
)
LEADING_OBJECTS = build_query(
    "FROM latest_objects QUALIFY status = min(status) OVER (PARTITION BY code)"
)
OBJECTS_BY_RELEASE = build_query("FROM all_objects")
ABBREVIATIONS_BY_RELEASE = build_query("FROM all_abbreviations")
BLOCKS_BY_RELEASE = build_query("FROM all_blocks")
REPLACEMENTS_BY_RELEASE = build_query("FROM all_replacements")

REMOVED_OBJECTS = _object_images_sql("delete", "old")
UPDATED_OBJECTS = _object_images_sql("update", "new")
ADDED_OBJECTS = _object_images_sql("insert", "new")

DIFFERING_COLUMNS = build_query(f"""
    SELECT code, status, {', '.join(f'old_{name} IS DISTINCT FROM new_{name} AS {name}_differs' for name in _PAYLOAD_COLUMNS)}
    FROM compared_objects WHERE release_no = 3 AND action = 'update'""")

BLOCK_IMAGES = build_query(
    """
    SELECT 'before' AS side, * FROM (FROM previous_blocks EXCEPT FROM latest_blocks)
    UNION ALL SELECT 'after', * FROM (FROM latest_blocks EXCEPT FROM previous_blocks)""",
    previous_blocks="SELECT * EXCLUDE (release_no) FROM all_blocks WHERE release_no = 2",
)

NET_OBJECT_CHANGES = build_query(
    f"""
    SELECT code, status,
        CASE WHEN o.code IS NULL THEN 'insert' WHEN n.code IS NULL THEN 'delete' ELSE 'update' END AS action,
        {', '.join(f'{side[0]}.{name} AS {side}_{name}' for side in ('old', 'new') for name in _PAYLOAD_COLUMNS)}
    FROM (FROM all_objects WHERE release_no = 1) o FULL JOIN latest_objects n USING (code, status)
    WHERE {' OR '.join(f'o.{name} IS DISTINCT FROM n.{name}' for name in ('code', *_PAYLOAD_COLUMNS))}"""
)

TOUCHED_CODES = build_query("FROM touched_codes")
BLOCKS_TO_REINDEX = build_query("FROM latest_blocks WHERE code IN (FROM touched_codes)")

KEYWORDS_CARRIED_OVER = build_query("""
    SELECT code, status, keyword FROM latest_keywords JOIN compared_objects USING (code, status)
    WHERE release_no = 3 AND action = 'keep'""")

REPLAYED_BLOCKS = build_query("FROM latest_blocks")
REPLAYED_REPLACEMENTS = build_query("FROM latest_replacements")

NAME_WORDS = build_query(f"""
    SELECT code, status, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
    FROM (SELECT *, {words('obj_name')} AS words FROM latest_objects)""")

UNSTORED_KEYWORD_INDEX = build_query("FROM latest_keywords")

HOUSE_TOKENS = build_query("SELECT code, code_ext, token_no, token FROM latest_tokens")

CLASSIFIED_TOKENS = build_query("""
    SELECT code, code_ext, token_no, token, kind,
        bounds[1]::BIGINT + IF(kind <> 'plain_range' AND (bounds[1] % 2 = 1) <> (kind LIKE 'odd%'), 1, 0) AS first_no,
        IF(kind = 'even_side', 998, bounds[2])::BIGINT AS last_no
    FROM latest_tokens""")

NAMED_HOUSES = build_query(
    "SELECT code, code_ext, token_no, token, names[1] AS house FROM latest_tokens WHERE bounds IS NULL"
)

BASE_NUMBERS = build_query("""
    SELECT code, code_ext, token_no, house, coalesce(nullif(regexp_extract(house, '^[0-9]+'), ''), house) AS base
    FROM latest_listings WHERE is_literal""")

RANGE_HOUSES = build_query(
    "SELECT code, code_ext, token_no, house FROM latest_listings WHERE NOT is_literal"
)
BEST_LISTINGS = build_query(
    "SELECT code, house, is_literal, idx, ifns, ocato FROM latest_kept"
)

PREFERRED_LISTINGS = build_query(
    """
    SELECT code, house, idx, ifns, ocato FROM latest_listings
    QUALIFY row_number() OVER (PARTITION BY code, house ORDER BY idx DESC NULLS LAST, ifns, ocato) = 1"""
)

BASE_HOUSE_POSTCODES = build_query("""
    SELECT k.code, k.house, b.idx AS base_idx
    FROM latest_kept k LEFT JOIN latest_kept b ON b.code = k.code AND b.house = regexp_extract(k.house, '^[0-9]+')
    WHERE k.idx IS NULL AND regexp_matches(k.house, '^[0-9]+[^0-9]')""")

INHERITABLE_POSTCODES = build_query(
    "FROM latest_inherited WHERE code IN (SELECT code FROM latest_blocks WHERE idx IS NULL)"
)
FILLED_POSTCODES = build_query(
    "SELECT code, house, idx, origin FROM latest_houses WHERE origin <> 'own'"
)
GROUPED_HOUSES = build_query(
    "SELECT code, idx, ifns, ocato, string_agg(house, ',' ORDER BY house) AS houses FROM latest_kept GROUP BY ALL"
)
UNSTORED_HOUSE_INDEX = build_query("FROM latest_house_index")

OVERWRITTEN_OBJECTS = build_query("FROM latest_objects")
APPENDED_REPLACEMENTS = build_query(
    "FROM all_replacements WHERE release_no BETWEEN 1 AND 3"
)
OBJECTS_THROUGH_DATABASE = build_query("FROM latest_objects")
