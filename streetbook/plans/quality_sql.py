"""DuckDB reference queries for :mod:`streetbook.plans.quality`."""

from streetbook.plans.shared_sql import depth, parent, build_query, words

ORPHAN_CODES = build_query(f"""
    SELECT *, IF(parent_code IN (SELECT code FROM latest_objects), 'retired', 'missing') AS reason
    FROM (
        SELECT 'object' AS kind, code, {parent('code')} AS parent_code FROM in_force WHERE length(code) > 2
        UNION SELECT 'houses', code, code FROM latest_blocks)
    WHERE parent_code NOT IN (SELECT code FROM in_force)""")

HOUSE_CONFLICTS = build_query("""
    SELECT code, house, count(*) AS listings, count(DISTINCT code_ext) AS blocks,
        string_agg(DISTINCT idx, ',' ORDER BY idx) AS postcodes,
        IF(bool_or(is_literal), max(idx) FILTER (is_literal), max(idx)) AS kept_idx
    FROM latest_listings GROUP BY code, house HAVING count(DISTINCT idx) > 1""")

SUSPECT_POSTCODES = build_query("""
    SELECT code, code_ext, idx, IF(regexp_full_match(idx, '[0-9]{6}'), 'island', 'malformed') AS reason,
        IF(earlier = later AND regexp_full_match(later, '[0-9]{6}'), later, NULL) AS suggested_idx
    FROM (
        SELECT *, lag(idx) OVER street AS earlier, lead(idx) OVER street AS later
        FROM latest_blocks WHERE idx NOTNULL WINDOW street AS (PARTITION BY code ORDER BY code_ext))
    WHERE reason = 'malformed' OR idx <> suggested_idx""")

HOUSE_TOKEN_PROFILE = build_query("""
    SELECT release_no, kind, count(*) AS tokens, sum(len(names))::BIGINT AS houses, max(len(names)) AS widest,
        count(*) FILTER (len(names) = 0) AS barren
    FROM all_tokens GROUP BY ALL""")

SAME_NAME_SIBLINGS = build_query(f"""
    SELECT parent_code, abbr, name_key, count(*) AS objects, string_agg(code, ',' ORDER BY code) AS codes
    FROM (
        SELECT *, {parent('code')} AS parent_code,
            array_to_string(list_sort(list_distinct({words('obj_name')})), ' ') AS name_key
        FROM in_force WHERE length(code) > 2)
    WHERE name_key <> '' GROUP BY ALL HAVING count(*) > 1""")

SIMILAR_STREET_NAMES = build_query(
    """
    SELECT a.code AS code_a, b.code AS code_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM trigrams a JOIN trigrams b ON left(a.code, 11) = left(b.code, 11) AND a.trigram = b.trigram AND a.code < b.code
    GROUP BY a.code, b.code, a.size, b.size HAVING similarity >= 0.5""",
    texts=f"SELECT code, array_to_string({words('obj_name')}, ' ') AS text FROM in_force WHERE length(code) = 15",
    trigrams="""
        SELECT *, count(*) OVER (PARTITION BY code) AS size
        FROM (SELECT DISTINCT code, substr(text, unnest(range(1, length(text) - 1)), 3) AS trigram FROM texts)""",
)

OBJECT_TYPES = build_query(f"""
    SELECT u.*, a.lvl NOTNULL AS known, a.type_name
    FROM (
        SELECT {depth('code')} AS depth, abbr, count(*) AS objects, count(*) FILTER (status = '00') AS current_objects
        FROM latest_objects GROUP BY ALL) u
    LEFT JOIN latest_abbreviations a ON a.code = u.abbr AND a.lvl BETWEEN 100 * u.depth AND 100 * u.depth + 99
    QUALIFY row_number() OVER (PARTITION BY u.depth, u.abbr ORDER BY a.lvl) = 1""")
