"""DuckDB SQL equivalents of the queries in :mod:`streetbook.plans.replacements`."""

from streetbook.plans.shared_sql import build_query

REPLACEMENT_AUDIT = build_query("""
    SELECT old_code, new_code,
        CASE WHEN old_code = new_code THEN 'self' WHEN old_code IN (SELECT code FROM in_force) THEN 'old_still_current'
            WHEN new_code IN (SELECT code FROM in_force) THEN 'ok'
            WHEN new_code IN (SELECT old_code FROM real_replacements) THEN 'chained'
            WHEN new_code IN (SELECT code FROM latest_objects) THEN 'target_retired'
                ELSE 'target_missing' END AS verdict,
        (SELECT count(*) FROM real_replacements r WHERE r.old_code = p.old_code) AS targets
    FROM latest_replacements p""")

REPLACEMENT_CHAINS = build_query("FROM followed_chains")

REPLACEMENT_GROUPS = build_query(
    "SELECT code, label AS group_code, count(*) OVER (PARTITION BY label) AS group_size FROM labelled",
    both_ways="""
        SELECT old_code AS a, new_code AS b FROM latest_replacements
        UNION SELECT new_code, old_code FROM latest_replacements""",
    labelled="""
        WITH RECURSIVE flood(code, label) USING KEY (code) AS (
            SELECT DISTINCT a, a FROM both_ways
            UNION ALL
            SELECT b, min(f.label) FROM flood f JOIN both_ways ON a = f.code JOIN recurring.flood seen ON seen.code = b
            WHERE f.label < seen.label GROUP BY b)
        FROM flood""",
)

ENTRY_CODE_MIGRATION = build_query(
    """
    SELECT entry_id, code AS old_code, fate AS outcome,
        CASE fate WHEN 'current' THEN code WHEN 'migrated' THEN final_code END AS new_code
    FROM (
        SELECT *, CASE WHEN code IN (SELECT code FROM in_force) THEN 'current' WHEN outcome = 'split' THEN 'ambiguous'
            WHEN final_code IN (SELECT code FROM in_force) THEN 'migrated' ELSE 'lost' END AS fate
        FROM typed_entries LEFT JOIN followed_chains ON old_code = code WHERE code NOTNULL)"""
)
