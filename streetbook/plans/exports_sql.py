"""DuckDB reference queries for :mod:`streetbook.plans.exports`."""

from streetbook.plans.shared_sql import build_query

_CP1251_UPPER_HALF = bytes(range(128, 256)).decode("cp1251", errors="ignore")


def _tab_separated_sql(values: list[str]) -> str:
    return " || chr(9) || ".join(
        rf"coalesce({value}::VARCHAR, '\N')" for value in values
    )


def _export_sql(table_name: str, source: str, columns: str) -> str:
    escaped = [
        rf"replace(replace(replace(replace({column}::VARCHAR, '\', '\\'), chr(9), '\t'), chr(13), '\r'), chr(10), '\n')"
        for column in columns.split()
    ]
    line_expr = rf"regexp_replace({_tab_separated_sql(escaped)}, '[^\x00-\x7f{_CP1251_UPPER_HALF}]', '?', 'g')"
    return f"SELECT '{table_name}' AS table_name, {line_expr} AS line FROM {source}"


BULK_LOAD_EXPORT = build_query(
    f"""
    {_export_sql('objects', 'latest_objects', 'code status obj_name abbr idx ifns ocato lvl')}
    UNION ALL {_export_sql('house_blocks', 'latest_blocks', 'code code_ext house_list idx ifns ocato')}"""
)

ADDRESS_REGISTER = build_query("""
    SELECT code, house, left(code, 2) AS region_code, idx, ifns, ocato,
        concat_ws(', ', nullif(a.address, ''), house) AS address
    FROM latest_houses JOIN spelled_addresses a USING (code) WHERE house <> ''""")

DATABASE_PUBLISH = build_query(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {_tab_separated_sql(columns.split())} AS row_text FROM {source}"
        for name, source, columns in [
            (
                "objects",
                "latest_objects",
                "abbr code idx ifns lvl obj_name ocato status",
            ),
            ("abbreviations", "latest_abbreviations", "code lvl type_name"),
            ("replacements", "latest_replacements", "new_code old_code"),
            (
                "house_blocks",
                "latest_blocks",
                "code code_ext house_list idx ifns ocato",
            ),
            ("keyword_index", "latest_keywords", "code keyword status"),
            ("house_index", "latest_house_index", "code houses idx ifns ocato"),
        ]
    )
)

DATABASE_SYNC = build_query(
    " UNION ALL ".join(
        f"""SELECT '{name}' AS table_name,
            count(*) FILTER (action = 'insert') AS inserted, count(*) FILTER (action = 'update') AS updated,
            count(*) FILTER (action = 'delete') AS deleted, count(*) FILTER (action <> 'delete') AS rows_after
        FROM compared_{name.removeprefix('house_')} WHERE release_no = 3"""
        for name in ("objects", "abbreviations", "replacements", "house_blocks")
    )
)
