"""Shared DuckDB CTEs used to build the queries in the ``*_sql`` modules.

They favor clarity over performance and share no logic with the Spark implementation.
CTEs named ``all_*`` cover every release; those named ``latest_*`` cover only the latest.
"""

from __future__ import annotations

import re


def trim_code_sql(code: str) -> str:
    """Return SQL that strips the trailing all-zero levels from a code."""
    cases = " ".join(
        f"WHEN ends_with({code}, repeat('0', {n})) THEN left({code}, -{n})"
        for n in (13, 10, 7, 4)
    )
    return f"CASE {cases} ELSE {code} END"


def canonical_code_sql(code: str) -> str:
    """Return SQL that pads a code to full width, then strips its trailing all-zero levels."""
    return trim_code_sql(f"rpad({code}, 15, '0')")


def raw_to_canonical_sql(code: str) -> str:
    """Return SQL that converts a raw code to its canonical form."""
    return f"CASE WHEN length({code}) >= 2 THEN {canonical_code_sql(f'left({code}, -2)')} END"


def parent(code: str) -> str:
    """Return SQL for the parent code, skipping unused levels."""
    return canonical_code_sql(
        f"left({code}, CASE length({code}) WHEN 2 THEN NULL WHEN 15 THEN -4 ELSE -3 END)"
    )


def depth(code: str) -> str:
    """Return SQL for a code's hierarchy depth, from 1 (region) to 5 (street)."""
    return f"list_position([2, 5, 8, 11, 15], length({code}))::INTEGER"


def words(text: str) -> str:
    """Return SQL that tokenizes text into lowercase keywords, preserving their order."""
    lowered = f"lower(replace({text}, 'İ', '{'İ'.lower()}'))"
    return f"list_filter(regexp_split_to_array({lowered}, '[^-0-9a-zа-яё]'), lambda word: word <> '')"


def _upper_sql(text: str) -> str:
    """Return SQL that uppercases text, expanding sharp s as Unicode does because DuckDB's mapping is one-to-one."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def _smallint_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[-+]?[0-9]+ *') THEN try_cast({text} AS SMALLINT) END"


def _release_diff_sql(table: str, keys: list[str], payload_columns: list[str]) -> str:
    change_condition = (
        " OR ".join(
            f"o.{column} IS DISTINCT FROM n.{column}" for column in payload_columns
        )
        or "false"
    )
    image_columns = "".join(
        f", {side[0]}.{column} AS {side}_{column}"
        for side in ("old", "new")
        for column in payload_columns
    )
    return f"""
        SELECT release_no, {', '.join(keys)},
            CASE WHEN o.{keys[0]} IS NULL THEN 'insert' WHEN n.{keys[0]} IS NULL THEN 'delete'
                WHEN {change_condition} THEN 'update' ELSE 'keep' END AS action {image_columns}
        FROM (SELECT * REPLACE (release_no + 1 AS release_no) FROM {table} WHERE release_no IN (1, 2)) o
        FULL JOIN (FROM {table} WHERE release_no IN (2, 3)) n USING (release_no, {', '.join(keys)})"""


def build_house_ctes(prefix: str, blocks: str) -> dict[str, str]:
    """Return CTEs, named with ``prefix``, that build a house index from ``blocks``, which must have a ``release_no``."""
    return {
        f"{prefix}_tokens": rf"""
            SELECT *,
                CASE WHEN token = '' THEN 'empty' WHEN token = 'Н' THEN 'odd_side' WHEN token = 'Ч' THEN 'even_side'
                    WHEN regexp_full_match(token, '\d+-\d+') THEN 'plain_range'
                    WHEN regexp_full_match(token, 'Н\(\d+-\d+\)') THEN 'odd_range'
                    WHEN regexp_full_match(token, 'Ч\(\d+-\d+\)') THEN 'even_range' ELSE 'literal' END AS kind,
                CASE WHEN kind LIKE '%side' THEN [1, 999]
                    WHEN kind LIKE '%range' THEN try_cast(regexp_extract_all(token, '\d+') AS INTEGER[]) END AS bounds,
                CASE WHEN bounds IS NULL THEN [regexp_replace(token, '_', '-')]
                    ELSE coalesce(list_filter(generate_series(bounds[1], bounds[2]),
                        lambda n: kind = 'plain_range' OR (n % 2 = 1) = (kind LIKE 'odd%'))::VARCHAR[], []) END AS names
            FROM (
                SELECT *, unnest(string_split({_upper_sql('house_list')}, ',')) AS token,
                    generate_subscripts(string_split(house_list, ','), 1)::INTEGER AS token_no
                FROM {blocks})""",
        f"{prefix}_listings": f"""
            SELECT release_no, code, code_ext, token_no, unnest(names) AS house, bounds IS NULL AS is_literal,
                idx, ifns, ocato
            FROM {prefix}_tokens""",
        f"{prefix}_kept": f"""
            FROM {prefix}_listings
            QUALIFY row_number() OVER (PARTITION BY release_no, code, house
                ORDER BY is_literal DESC, idx DESC NULLS LAST, ifns NULLS LAST, ocato NULLS LAST) = 1""",
        f"{prefix}_houses": rf"""
            SELECT k.release_no, k.code, k.house, k.is_literal, coalesce(k.idx, b.idx, a.idx, '') AS idx,
                CASE WHEN k.idx NOTNULL THEN 'own' WHEN b.idx NOTNULL THEN 'base'
                    WHEN a.idx NOTNULL THEN 'ancestor' ELSE 'none' END AS origin, k.ifns, k.ocato
            FROM {prefix}_kept k
            LEFT JOIN {prefix}_kept b
                ON b.release_no = k.release_no AND b.code = k.code
                    AND b.house = nullif(regexp_extract(k.house, '^\d+'), '')
            LEFT JOIN all_inherited a ON a.release_no = k.release_no AND a.code = k.code""",
        f"{prefix}_house_index": f"""
            SELECT release_no, code, idx, ifns, ocato, string_agg(house, ',' ORDER BY house) AS houses
            FROM {prefix}_houses GROUP BY ALL""",
    }


_POSTAL_COLUMNS_SQL = "nullif(postcode, '') AS idx, nullif(gninmb, '') AS ifns, nullif(ocatd, '') AS ocato"
_LATEST_RELEASE_TABLES = (
    "objects",
    "abbreviations",
    "replacements",
    "blocks",
    "keywords",
    "inherited",
    "tokens",
    "listings",
    "kept",
)

_SHARED_CTES = {
    "raw_objects": """
        SELECT *, true AS is_place FROM raw_places UNION ALL BY NAME SELECT *, false AS is_place FROM raw_streets""",
    "object_rows": f"""
        SELECT release_no, {raw_to_canonical_sql('r.code')} AS code, right(r.code, 2) AS status, obj_name, socr AS abbr, {_POSTAL_COLUMNS_SQL},
            {_smallint_sql('centre')} AS lvl
        FROM raw_objects r WHERE length(r.code) >= 2 AND (NOT is_place OR lvl NOTNULL)""",
    "abbreviation_rows": f"""
        SELECT release_no, scname AS code, {_smallint_sql('kod_t_st')} AS lvl, socrname AS type_name
        FROM raw_abbreviations WHERE code NOTNULL AND lvl NOTNULL""",
    "replacement_rows": f"""
        SELECT release_no, {raw_to_canonical_sql('oldcode')} AS old_code, {raw_to_canonical_sql('newcode')} AS new_code
        FROM raw_replacements WHERE old_code NOTNULL AND new_code NOTNULL""",
    "block_rows": f"""
        SELECT release_no, {trim_code_sql('left(r.code, 15)')} AS code, substr(r.code, 16, 4) AS code_ext,
            house_list, {_POSTAL_COLUMNS_SQL}
        FROM raw_houses r WHERE r.code NOTNULL""",
    "all_objects": """
        FROM object_rows QUALIFY row_number() OVER (
            PARTITION BY release_no, code, status ORDER BY obj_name, abbr, idx, ifns, ocato, lvl) = 1""",
    "all_abbreviations": """
        SELECT release_no, code, lvl, min(type_name) AS type_name FROM abbreviation_rows GROUP BY ALL""",
    "all_replacements": "SELECT DISTINCT * FROM replacement_rows",
    "all_blocks": """
        FROM block_rows QUALIFY row_number() OVER (
            PARTITION BY release_no, code, code_ext ORDER BY house_list, idx, ifns, ocato) = 1""",
    "all_keywords": f"""
        SELECT DISTINCT release_no, code, status, unnest({words('obj_name')}) AS keyword FROM all_objects""",
    "all_inherited": """
        SELECT o.release_no, c.code, o.code AS from_code, o.status AS from_status, o.idx
        FROM (SELECT code FROM object_rows UNION SELECT code FROM block_rows) c, unnest([2, 5, 8, 11, 15]) cuts(cut)
        JOIN all_objects o ON o.code = left(c.code, cut) AND o.idx NOTNULL
        QUALIFY row_number() OVER (PARTITION BY o.release_no, c.code ORDER BY length(o.code) DESC, o.status) = 1""",
    **build_house_ctes("all", "all_blocks"),
    **{
        f"latest_{name}": f"SELECT * EXCLUDE (release_no) FROM all_{name} WHERE release_no = 3"
        for name in _LATEST_RELEASE_TABLES
    },
    "latest_houses": "SELECT * EXCLUDE (release_no) FROM all_houses WHERE release_no = 3",
    "latest_house_index": "SELECT * EXCLUDE (release_no) FROM all_house_index WHERE release_no = 3",
    "in_force": "FROM latest_objects WHERE status = '00'",
    "compared_objects": _release_diff_sql(
        "all_objects",
        ["code", "status"],
        ["obj_name", "abbr", "idx", "ifns", "ocato", "lvl"],
    ),
    "compared_abbreviations": _release_diff_sql(
        "all_abbreviations", ["code", "lvl"], ["type_name"]
    ),
    "compared_replacements": _release_diff_sql(
        "all_replacements", ["old_code", "new_code"], []
    ),
    "compared_blocks": _release_diff_sql(
        "all_blocks", ["code", "code_ext"], ["house_list", "idx", "ifns", "ocato"]
    ),
    "touched_codes": "SELECT DISTINCT code FROM compared_blocks WHERE release_no = 3 AND action <> 'keep'",
    "spelled_addresses": f"""
        SELECT o.code, {depth('o.code')} AS depth, count(*)::INTEGER AS levels,
            max(a.code) FILTER (a.code <> o.code) AS above_code,
            coalesce(string_agg(nullif(concat_ws(' ', nullif(a.abbr, ''), nullif(a.obj_name, '')), ''), ', '
                ORDER BY cut), '') AS address
        FROM in_force o, unnest([2, 5, 8, 11, 15]) cuts(cut)
        JOIN in_force a ON a.code = left(o.code, cut) AND length(a.code) = cut
        GROUP BY o.code""",
    "typed_entries": f"""
        SELECT DISTINCT * REPLACE ({raw_to_canonical_sql('code')} AS code, trim({_upper_sql('house')}, ' ') AS house,
            trim(postcode, ' ') AS postcode)
        FROM address_entries""",
    "checked_entries": """
        SELECT e.*, h.idx, h.ifns, h.ocato,
            CASE WHEN e.code IS NULL THEN 'no_code'
                WHEN e.code NOT IN (SELECT code FROM latest_houses) THEN 'unknown_code'
                WHEN h.idx IS NULL THEN 'unknown_house' WHEN h.idx = '' THEN 'no_postcode'
                WHEN e.postcode IS NULL OR e.postcode = '' THEN 'filled'
                WHEN e.postcode = h.idx THEN 'confirmed' ELSE 'corrected' END AS verdict
        FROM typed_entries e LEFT JOIN latest_houses h ON h.code = e.code AND h.house = nullif(e.house, '')""",
    "read_fetches": r"""
        SELECT DISTINCT fetch_id, feed, hostname, fetched_at,
            [line[10:12] FOR line IN lines
                IF regexp_matches(line, '^HTTP/\d\.\d \d{3}') AND line[10:12] <> '301'][1]::INTEGER
                AS http_status,
            nullif([ltrim(line[15:], ' ') FOR line IN lines IF starts_with(line, 'Last-Modified:')][1], '') AS version,
            coalesce(http_status = 200 AND version NOTNULL, false) AS good
        FROM (SELECT *, [ltrim(line, ' ') FOR line IN string_split(headers, chr(10))] AS lines FROM fetches)""",
    "last_loads": """
        SELECT feed, load_id, lm, hostname, count(*) OVER (PARTITION BY feed) AS loads
        FROM load_log QUALIFY load_id = max(load_id) OVER (PARTITION BY feed)""",
    "real_replacements": "FROM latest_replacements WHERE old_code <> new_code",
    "followed_chains": """
        WITH RECURSIVE walk(old_code, code, hops) USING KEY (old_code, code) AS (
            SELECT old_code, new_code, 1 FROM real_replacements
            UNION ALL
            SELECT w.old_code, r.new_code, w.hops + 1 FROM walk w JOIN real_replacements r ON r.old_code = w.code
            ANTI JOIN recurring.walk seen ON seen.old_code = w.old_code AND seen.code = r.new_code)
        SELECT old_code, first(code ORDER BY hops, code) AS final_code, min(hops) AS hops,
            CASE count(code) WHEN 0 THEN 'cycle' WHEN 1 THEN 'resolved' ELSE 'split' END AS outcome
        FROM (SELECT DISTINCT old_code FROM real_replacements)
        LEFT JOIN (FROM walk WHERE code NOT IN (SELECT old_code FROM real_replacements)) USING (old_code)
        GROUP BY old_code""",
}


def build_query(body: str, **extra_ctes: str) -> str:
    """Build a complete query from ``body``, prepending the shared CTEs and ``extra_ctes`` it depends on."""
    required_ctes, combined_sql = [], body
    for name, sql in reversed((_SHARED_CTES | extra_ctes).items()):
        if re.search(rf"\b{name}\b", combined_sql):
            required_ctes.insert(0, f"{name} AS ({sql})")
            combined_sql += f" {sql}"
    return (
        f"WITH {', '.join(required_ctes)} SELECT * FROM ({body})"
        if required_ctes
        else body
    )
