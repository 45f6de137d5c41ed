"""DuckDB reference queries for :mod:`streetbook.plans.entries`."""

from streetbook.plans.replacements_sql import ENTRY_CODE_MIGRATION
from streetbook.plans.shared_sql import build_query, words

POSTCODE_LOOKUP = build_query(
    "SELECT entry_id, code, house, verdict, idx, ifns, ocato FROM checked_entries"
)

NEAREST_HOUSE_POSTCODE = build_query(
    """
    SELECT entry_id, house_no, n AS nearest_no, idx
    FROM unlisted e LEFT JOIN numbered h ON h.code = e.code AND n % 2 = house_no % 2
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY abs(n - house_no), n) = 1""",
    unlisted="""
        SELECT entry_id, code, try_cast(regexp_extract(house, '^[0-9]+') AS INTEGER) AS house_no
        FROM checked_entries WHERE verdict = 'unknown_house'
            AND length(regexp_extract(house, '^[0-9]+')) BETWEEN 1 AND 9""",
    numbered="""
        SELECT code, try_cast(house AS INTEGER) AS n, idx
        FROM latest_houses WHERE idx <> '' AND regexp_full_match(house, '[1-9][0-9]{0,8}')""",
)

MISSING_HOUSES = build_query(
    """
    SELECT code, house, count(*) AS entries, first(typed ORDER BY votes DESC, typed) AS typed_idx,
        max(votes) AS agreeing
    FROM (SELECT *, count(typed) OVER (PARTITION BY code, house, typed) AS votes FROM unlisted) GROUP BY code, house""",
    unlisted="""
        SELECT code, house, IF(regexp_full_match(postcode, '[0-9]{6}'), postcode, NULL) AS typed
        FROM checked_entries WHERE verdict = 'unknown_house' AND house <> ''
    """,
)

ENTRIES_AS_OF = build_query(
    """
    SELECT entry_id, code, release_no, t.obj_name AS name_then, t.idx AS idx_then,
        CASE WHEN t.status IS NULL THEN 'unknown_then' WHEN n.status IS NULL THEN 'gone'
            WHEN t.obj_name IS DISTINCT FROM n.obj_name THEN 'renamed'
            WHEN t.idx IS DISTINCT FROM n.idx THEN 'new_postcode' ELSE 'same' END AS fate
    FROM dated LEFT JOIN (FROM all_objects WHERE status = '00') t USING (code, release_no)
    LEFT JOIN in_force n USING (code)""",
    dated="""
        SELECT entry_id, code, CASE WHEN entered_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 1
            WHEN entered_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 2 ELSE 3 END AS release_no
        FROM typed_entries WHERE code NOTNULL""",
)

ADDRESS_TEXT_MATCH = build_query(
    """
    SELECT entry_id, count(code) AS candidates, first(code ORDER BY size DESC, code) AS matched_code
    FROM uncoded LEFT JOIN hits USING (entry_id) GROUP BY entry_id""",
    uncoded="SELECT DISTINCT entry_id, region_code, typed_text FROM address_entries WHERE code IS NULL",
    named=f"""
        SELECT s.code, list_distinct({words('s.obj_name')} || {words('p.obj_name')}) AS wanted
        FROM in_force s JOIN spelled_addresses a ON a.code = s.code JOIN in_force p ON p.code = a.above_code
        WHERE length(s.code) = 15 AND len({words('s.obj_name')}) > 0 AND len({words('p.obj_name')}) > 0""",
    hits=f"""
        SELECT entry_id, code, size
        FROM (SELECT entry_id, region_code, unnest(list_distinct({words('typed_text')})) AS word FROM uncoded)
        JOIN (SELECT code, left(code, 2) AS region_code, len(wanted) AS size, unnest(wanted) AS word FROM named)
            USING (region_code, word)
        GROUP BY ALL HAVING count(*) = size""",
)

ADDRESS_CONSOLIDATION = build_query(
    """
    SELECT entry_id, code, house, master_id, entries, idx FROM located LEFT JOIN master_records USING (code, house)""",
    located=f"""
        SELECT entry_id, entered_at, coalesce(matched_code, new_code) AS code, nullif(house, '') AS house
        FROM typed_entries
        LEFT JOIN ({ADDRESS_TEXT_MATCH}) USING (entry_id) LEFT JOIN ({ENTRY_CODE_MIGRATION}) USING (entry_id)""",
    master_records="""
        SELECT code, house, first(entry_id ORDER BY entered_at, entry_id) AS master_id, count(*) AS entries,
            nullif(any_value(coalesce(h.idx, i.idx)), '') AS idx
        FROM located LEFT JOIN latest_houses h USING (code, house) LEFT JOIN latest_inherited i USING (code)
        WHERE code NOTNULL AND house NOTNULL GROUP BY code, house""",
)
