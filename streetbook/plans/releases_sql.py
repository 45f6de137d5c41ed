"""DuckDB SQL equivalents of the queries in :mod:`streetbook.plans.releases`."""

from streetbook.plans.shared_sql import build_query

HOUSE_POSTCODE_CHANGES = build_query("""
    SELECT code, house,
        CASE WHEN o.idx IS NULL THEN 'added' WHEN n.idx IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.idx AS old_idx, n.idx AS new_idx
    FROM (FROM all_houses WHERE release_no = 2) o FULL JOIN latest_houses n USING (code, house)
    WHERE o.idx IS DISTINCT FROM n.idx""")

STALE_POSTCODES = build_query("""
    SELECT code, house, o.idx AS stored_idx, n.idx AS fresh_idx
    FROM all_houses o JOIN latest_houses n USING (code, house)
    WHERE o.release_no = IF(code IN (FROM touched_codes), 3, 2) AND o.idx <> n.idx""")

UNMAPPED_REMOVALS = build_query("""
    SELECT code, obj_name, code IN (SELECT code FROM latest_objects) AS still_listed,
        (SELECT count(*) FROM typed_entries e WHERE e.code = o.code) AS entries
    FROM all_objects o
    WHERE release_no = 2 AND status = '00' AND code NOT IN (SELECT code FROM in_force)
        AND code NOT IN (SELECT old_code FROM real_replacements)""")

INFERRED_RECODINGS = build_query(
    """
    SELECT o.code AS old_code, n.code AS new_code, o.obj_name,
        EXISTS (FROM latest_replacements r WHERE r.old_code = o.code AND r.new_code = n.code) AS published
    FROM (FROM in_force_before ANTI JOIN in_force USING (code)) o
    JOIN (FROM in_force ANTI JOIN in_force_before USING (code)) n
        ON left(o.code, 2) = left(n.code, 2) AND length(o.code) = length(n.code) AND o.ocato = n.ocato
        AND o.obj_name = nullif(n.obj_name, '') AND o.abbr IS NOT DISTINCT FROM n.abbr
    QUALIFY count(*) OVER (PARTITION BY o.code) = 1 AND count(*) OVER (PARTITION BY n.code) = 1""",
    in_force_before="FROM all_objects WHERE release_no = 2 AND status = '00'",
)
