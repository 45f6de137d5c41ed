"""DuckDB SQL equivalents of the queries in :mod:`streetbook.plans.reports`."""

from streetbook.plans.shared_sql import canonical_code_sql, depth, build_query, words

FULL_ADDRESSES = build_query("FROM spelled_addresses")

HIERARCHY_ROLLUP = build_query(
    f"""
    SELECT p.code, {depth('p.code')} AS depth,
        count(*) FILTER (t.idx IS NULL AND length(t.code) < 15 AND t.code <> p.code) AS places,
        count(*) FILTER (t.idx IS NULL AND length(t.code) = 15) AS streets,
        count(t.idx) AS houses, count(DISTINCT nullif(t.idx, '')) AS postcodes
    FROM things t, unnest([2, 5, 8, 11]) cuts(cut)
    JOIN in_force p ON p.code = left(t.code, cut) AND length(p.code) = cut
    GROUP BY p.code""",
    things="SELECT code, idx FROM latest_houses UNION ALL SELECT code, NULL FROM in_force",
)

POSTCODE_COVERAGE = build_query("""
    SELECT left(code, 2) AS region_code, count(*) AS houses, count(*) FILTER (origin = 'own') AS own,
        count(*) FILTER (origin = 'base') AS from_base, count(*) FILTER (origin = 'ancestor') AS from_ancestor,
        count(*) FILTER (origin = 'none') AS missing,
        count(*) FILTER (origin IN ('base', 'ancestor')) / count(*) AS inherited_share
    FROM latest_houses GROUP BY ALL""")

POSTCODE_DIRECTORY = build_query(
    """
    SELECT idx, count(*) AS houses, count(DISTINCT code) AS codes, count(DISTINCT ifns) AS offices,
        count(DISTINCT place) AS places, first(place ORDER BY in_place DESC, place) AS main_place,
        max(in_place) AS main_houses
    FROM (SELECT *, count(*) OVER (PARTITION BY idx, place) AS in_place FROM placed) GROUP BY idx""",
    placed=f"SELECT *, {canonical_code_sql('left(code, 11)')} AS place FROM latest_houses WHERE idx <> ''",
)

HOUSE_RANGE_COMPACTION = build_query(
    """
    SELECT code, min(n)::VARCHAR AS first_house, max(n)::VARCHAR AS last_house, idx,
        IF(min(n) % 2 = 1, 'odd', 'even') AS side, count(*) AS houses
    FROM (SELECT *, n - 2 * row_number() OVER (PARTITION BY code, idx, n % 2 ORDER BY n) AS run
        FROM numbered WHERE n NOTNULL)
    GROUP BY code, idx, run
    UNION ALL SELECT code, house, house, idx, 'other', 1 FROM numbered WHERE n IS NULL""",
    numbered="""
        SELECT *,
            CASE WHEN regexp_full_match(house, '[1-9][0-9]{0,8}') THEN house::BIGINT END AS n FROM latest_houses""",
)

FORMER_NAMES = build_query("""
    SELECT code, f.status, f.obj_name AS former_name, f.abbr AS former_abbr, c.status NOTNULL AS has_current,
        c.obj_name AS current_name, c.abbr AS current_abbr
    FROM latest_objects f LEFT JOIN in_force c USING (code)
    WHERE f.status IN (SELECT printf('%02d', n) FROM range(1, 51) statuses(n))""")

POPULAR_STREET_NAMES = build_query(f"""
    SELECT region_code,
        row_number() OVER (PARTITION BY region_code ORDER BY count(*) DESC, name_key)::INTEGER AS rank_no,
        name_key, count(*) AS streets
    FROM (
        SELECT left(code, 2) AS region_code,
            array_to_string(list_sort(list_distinct({words('obj_name')})), ' ') AS name_key
        FROM in_force WHERE length(code) = 15)
    WHERE name_key <> '' GROUP BY region_code, name_key QUALIFY rank_no <= 10""")
