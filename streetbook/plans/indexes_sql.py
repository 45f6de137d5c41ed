"""DuckDB reference queries for :mod:`streetbook.plans.indexes`."""

from streetbook.plans.shared_sql import build_query

KEYWORD_INDEX_BUILD = build_query("FROM latest_keywords")

KEYWORD_INDEX_REFRESH = build_query(
    """
    SELECT code, status, keyword, action <> 'keep' AS rebuilt
    FROM latest_keywords JOIN compared_objects USING (code, status) WHERE release_no = 3"""
)

HOUSE_EXPAND = build_query("FROM latest_listings")

ANCESTOR_POSTCODE = build_query("""
    FROM (SELECT code FROM latest_objects UNION SELECT code FROM latest_blocks)
    LEFT JOIN latest_inherited USING (code)""")

HOUSE_POSTCODES = build_query("FROM latest_houses")

HOUSE_INDEX_BUILD = build_query("FROM latest_house_index")

HOUSE_INDEX_REFRESH = build_query("""
    SELECT * EXCLUDE (release_no), release_no = 3 AS rebuilt
    FROM all_house_index WHERE release_no = IF(code IN (FROM touched_codes), 3, 2)""")

HOUSE_INDEX_CASCADE = build_query("""
    SELECT i.*,
        CASE WHEN i.code IN (FROM touched_codes) THEN 'blocks' WHEN o.idx IS DISTINCT FROM n.idx THEN 'ancestor'
            ELSE 'none' END AS cause
    FROM latest_house_index i
    LEFT JOIN all_inherited o ON o.code = i.code AND o.release_no = 2
    LEFT JOIN all_inherited n ON n.code = i.code AND n.release_no = 3""")

CHANGE_LOG_DRAIN = build_query(
    """
    SELECT stage, table_name,
        (SELECT count(*) FROM stored s WHERE s.name = table_name AND release_no IN held_before) AS rows_before,
        (SELECT count(*) FROM stored s WHERE s.name = table_name AND release_no IN held_after) AS rows_after
    FROM (VALUES
        (1, 'object_changes', [2], [2]), (2, 'object_changes', [2, 3], [3]), (3, 'object_changes', [3], []),
        (1, 'block_changes', [2], [2]), (2, 'block_changes', [2, 3], []), (3, 'block_changes', [], []),
        (1, 'keyword_index', [2], [2]), (2, 'keyword_index', [2], [2]), (3, 'keyword_index', [3], [3]),
        (1, 'house_index', [1], [1]), (2, 'house_index', [3], [3]), (3, 'house_index', [3], [3])
    ) AS stages (stage, table_name, held_before, held_after)""",
    stored="""
        SELECT 'object_changes' AS name, release_no FROM compared_objects WHERE action <> 'keep'
        UNION ALL SELECT 'block_changes', release_no FROM compared_blocks WHERE action <> 'keep'
        UNION ALL SELECT 'keyword_index', release_no FROM all_keywords
        UNION ALL SELECT 'house_index', release_no FROM all_house_index""",
)
