"""DuckDB reference queries for :mod:`streetbook.plans.masters`."""

from streetbook.plans.shared_sql import build_query


def _merged(diff_table: str, keys: str, *value_cols: str) -> str:
    value_exprs = "".join(
        f"IF(action = 'delete', old_{column}, new_{column}) AS {column}, "
        for column in value_cols
    )
    return build_query(
        f"SELECT {keys}, {value_exprs}action FROM {diff_table} WHERE release_no = 3"
    )


def _reconciliation_sql(
    table_name: str, raw_rows: str, valid_rows: str, loaded_rows: str
) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, release_no, rows_read, rows_read - usable AS malformed,
            usable - variants AS repeats, variants - loaded AS conflicts, loaded
        FROM (
            SELECT release_no, count(*) AS rows_read,
                (SELECT count(*) FROM {valid_rows} WHERE release_no = r.release_no) AS usable,
                (SELECT count(*) FROM (SELECT DISTINCT * FROM {valid_rows}) WHERE release_no = r.release_no) AS variants,
                (SELECT count(*) FROM {loaded_rows} WHERE release_no = r.release_no) AS loaded
            FROM {raw_rows} r GROUP BY release_no)"""


OBJECTS_RELOAD = build_query("FROM latest_objects")
ABBREVIATIONS_RELOAD = build_query("FROM latest_abbreviations")
REPLACEMENTS_RELOAD = build_query("FROM latest_replacements")
HOUSE_BLOCKS_RELOAD = build_query("FROM latest_blocks")

OBJECTS_SYNC = _merged(
    "compared_objects",
    "code, status",
    "obj_name",
    "abbr",
    "idx",
    "ifns",
    "ocato",
    "lvl",
)
ABBREVIATIONS_SYNC = _merged("compared_abbreviations", "code, lvl", "type_name")
REPLACEMENTS_SYNC = _merged("compared_replacements", "old_code, new_code")
HOUSE_BLOCKS_SYNC = _merged(
    "compared_blocks", "code, code_ext", "house_list", "idx", "ifns", "ocato"
)

OBJECT_CHANGE_FEED = build_query("FROM compared_objects WHERE action <> 'keep'")
BLOCK_CHANGE_FEED = build_query("FROM compared_blocks WHERE action <> 'keep'")

OBJECT_HISTORY = build_query("""
    SELECT code, status, obj_name, abbr, idx, ifns, ocato, lvl,
        min(release_no) AS from_release, nullif(max(release_no), 3) + 1 AS until_release
    FROM (
        SELECT *, release_no - row_number() OVER (
            PARTITION BY code, status, obj_name, abbr, idx, ifns, ocato, lvl ORDER BY release_no) AS run
        FROM all_objects WHERE release_no BETWEEN 1 AND 3)
    GROUP BY code, status, obj_name, abbr, idx, ifns, ocato, lvl, run""")

LOAD_RECONCILIATION = build_query(
    " UNION ALL ".join(
        [
            _reconciliation_sql("objects", "raw_objects", "object_rows", "all_objects"),
            _reconciliation_sql(
                "abbreviations",
                "raw_abbreviations",
                "abbreviation_rows",
                "all_abbreviations",
            ),
            _reconciliation_sql(
                "replacements",
                "raw_replacements",
                "replacement_rows",
                "all_replacements",
            ),
            _reconciliation_sql(
                "house_blocks", "raw_houses", "block_rows", "all_blocks"
            ),
        ]
    )
)

RELEASE_CHURN = build_query("""
    SELECT table_name, release_no, left(code, 2) AS region_code,
        count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action = 'update') AS updated,
        count(*) FILTER (action = 'delete') AS deleted, count(*) FILTER (action = 'keep') AS kept,
        count(*) FILTER (action <> 'keep') / count(*) AS changed_share
    FROM (
        SELECT 'objects' AS table_name, release_no, code, action FROM compared_objects
        UNION ALL SELECT 'house_blocks', release_no, code, action FROM compared_blocks)
    GROUP BY ALL""")
