"""Naive Python reference implementations of the jobs whose results are hard to express in SQL."""

import re
import struct
from collections import defaultdict
from typing import NamedTuple

from tests.made_up import DBASE_FIELDS

KEY_LENGTH = 2
MASTER_TABLES = ("objects", "abbreviations", "replacements", "house_blocks")


class DbaseFile(NamedTuple):
    file_id: int
    download_id: int
    folder: str
    table_name: str
    size: int
    state: str
    fields: list[tuple[str, str, int]] = []
    declared: int | None = None
    records: dict[int, list[str]] = {}

    @property
    def names(self) -> list[str]:
        return [name for name, _, _ in self.fields]


def scrub(text: str) -> str:
    while "\r\n" in text or "\t\n" in text:
        text = text.replace("\r\n", "").replace("\t\n", "")
    return text.replace("\t", "")


def _parse_dbase(content: bytes) -> tuple:
    if len(content) < 32:
        return ("bad_header",)
    version, record_count, header_length, record_length = struct.unpack_from(
        "<B3xIHH", content
    )
    fields, remaining = [], content[32:header_length]
    while len(remaining) >= 32 and remaining[0] != 13:
        fields.append(
            (
                remaining[:11].split(b"\0")[0].decode("cp866"),
                remaining[11:12].decode("cp866"),
                remaining[16],
            )
        )
        remaining = remaining[32:]
    widths = [width for _, _, width in fields]
    if (
        version != 3
        or len(content) < header_length
        or not fields
        or remaining[:1] != b"\r"
        or record_length != 1 + sum(widths)
    ):
        return ("bad_header",)
    if len(content) < header_length + record_count * record_length:
        return "truncated", fields, record_count
    records = {}
    for index in range(record_count):
        record = content[header_length + index * record_length :][
            :record_length
        ].decode("cp866")
        if record[0] != "*":
            values = (
                record[1 + sum(widths[:n]) :][:width] for n, width in enumerate(widths)
            )
            records[index + 1] = [scrub(value.strip(" ")) for value in values]
    return "ok", fields, record_count, records


def parse_dbase_files(archive_files: list[dict]) -> list[DbaseFile]:
    return [
        DbaseFile(
            row["file_id"],
            row["download_id"],
            row["folder"],
            name,
            len(row["file_bytes"]),
            *_parse_dbase(row["file_bytes"]),
        )
        for row in archive_files
        if (name := row["file_name"].upper()).endswith(".DBF") and "/" not in name
    ]


def format_records(files: list[DbaseFile]) -> list[tuple]:
    return [
        (file.file_id, record_no, file.download_id, file.table_name, "\t".join(values))
        for file in files
        for record_no, values in file.records.items()
    ]


def summarize_ingest(files: list[DbaseFile]) -> list[tuple]:
    groups = defaultdict(list)
    for file in files:
        groups[file.download_id, file.table_name].append(file)
    return [
        (
            *key,
            len(group),
            sum(file.state != "ok" for file in group),
            sum(len(file.records) for file in group),
        )
        for key, group in groups.items()
    ]


def build_raw_tables(files: list[DbaseFile]) -> dict[str, list[tuple]]:
    """Return the rows of the five raw tables, omitting any table with no valid file or with missing fields."""
    tables = {}
    for name, required_fields in DBASE_FIELDS.items():
        valid_files = [
            file for file in files if file.table_name == name and file.state == "ok"
        ]
        if valid_files and all(
            set(required_fields) <= set(file.names) for file in valid_files
        ):
            tables[name] = [
                tuple(values[file.names.index(field)] for field in required_fields)
                for file in valid_files
                for values in file.records.values()
            ]
    return tables


def _trim_code(code: str) -> str:
    return next(
        (code[:-zeros] for zeros in (13, 10, 7, 4) if code.endswith("0" * zeros)), code
    )


def canonical(raw_code: str) -> str:
    return _trim_code(raw_code[:-2].ljust(15, "0")[:15])


def _parse_smallint(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(" *[-+]?[0-9]+ *", text) and -32768 <= int(text) <= 32767
        else None
    )


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def convert_raw_rows(
    raw_tables: dict[str, list[tuple]],
) -> dict[str, list[tuple | None]]:
    """Convert raw rows to master table rows without deduplicating by key. Malformed rows become None."""

    def empty_to_none(values):
        return (value or None for value in values)

    def to_address_object(row, rank):
        return (
            (canonical(row[0]), row[0][-2:], *row[1:3], *empty_to_none(row[3:6]), rank)
            if len(row[0]) >= 2
            else None
        )

    raw_tables = defaultdict(list, raw_tables)
    places = [
        None if _parse_smallint(row[6]) is None else to_address_object(row, int(row[6]))
        for row in raw_tables["PLACES.DBF"]
    ]
    return {
        "objects": places
        + [to_address_object(row, None) for row in raw_tables["STREETS.DBF"]],
        "abbreviations": [
            (
                None
                if _parse_smallint(level) is None
                else (short_name, int(level), full_name)
            )
            for short_name, level, full_name in raw_tables["ABBREVIATIONS.DBF"]
        ],
        "replacements": [
            tuple(map(canonical, pair)) if min(map(len, pair)) >= 2 else None
            for pair in raw_tables["REPLACEMENTS.DBF"]
        ],
        "house_blocks": [
            (_trim_code(row[0][:15]), row[0][15:19], row[1], *empty_to_none(row[2:]))
            for row in raw_tables["HOUSES.DBF"]
        ],
    }


def _parse_range(token: str) -> tuple[int, int, str] | None:
    token = {"Н": "Н(1-999)", "Ч": "Ч(2-998)"}.get(token, token)
    if re.fullmatch(r"[0-9]+-[0-9]+|[НЧ]\([0-9]+-[0-9]+\)", token):
        return *map(int, re.findall("[0-9]+", token)), {"Н": "1", "Ч": "0"}.get(
            token[0], "01"
        )
    return None


def validate_download(files: list[DbaseFile]) -> tuple:
    """Return the counts of files, corrupt files, missing tables, bad rows and conflicting keys, and a loadable flag."""
    raw_tables = build_raw_tables(files)
    rows_by_table = convert_raw_rows(raw_tables)
    bad_row_count = sum(table.count(None) for table in rows_by_table.values())
    for block in rows_by_table["house_blocks"]:
        bad_row_count += any(
            max(house_range[:2]) >= 2**31
            for house_range in map(_parse_range, block[2].upper().split(","))
            if house_range
        )
    rows_by_key = defaultdict(set)
    for name in ("house_blocks", "abbreviations"):
        for row in filter(None, rows_by_table[name]):
            rows_by_key[name, row[:KEY_LENGTH]].add(row)
    error_counts = (
        sum(file.state != "ok" for file in files),
        5 - len(raw_tables),
        bad_row_count,
        sum(len(rows) > 1 for rows in rows_by_key.values()),
    )
    return len(files), *error_counts, not any(error_counts)


def house_index(blocks, objects) -> set[tuple]:
    candidates = defaultdict(list)
    for code, _, house_list, idx, ifns, ocato in blocks:
        for token in house_list.upper().split(","):
            house_range = _parse_range(token)
            numbers = house_range and [
                str(n)
                for n in range(house_range[0], house_range[1] + 1)
                if str(n % 2) in house_range[2]
            ]
            for house in numbers if house_range else [token.replace("_", "-", 1)]:
                candidates[code, house].append(
                    (not house_range, idx or "", ifns, ocato)
                )
    deduplicated = {
        key: max(sorted(rows, key=_nulls_last_key), key=lambda row: row[:2])
        for key, rows in candidates.items()
    }
    postcodes = {
        code: idx
        for code, _, _, _, idx, *_ in sorted(objects, key=_nulls_last_key, reverse=True)
        if idx
    }
    groups = defaultdict(list)
    for (code, house), (_, idx, ifns, ocato) in deduplicated.items():
        digits = re.match("[0-9]+", house)
        base_postcode = deduplicated.get((code, digits and digits[0]), ("", ""))[1]
        inherited_postcode = next(
            (
                postcodes[code[:size]]
                for size in (15, 11, 8, 5, 2)
                if code[:size] in postcodes
            ),
            "",
        )
        groups[code, idx or base_postcode or inherited_postcode, ifns, ocato].append(
            house
        )
    return {(*key, ",".join(sorted(houses))) for key, houses in groups.items()}


def load(
    files: list[DbaseFile], existing_tables: dict[str, set] | None = None
) -> dict[str, set[tuple]]:
    """Return the six tables after a load. Given ``existing_tables``, unchanged codes keep their house index rows."""
    tables = {
        name: set(
            {
                row[:KEY_LENGTH]: row
                for row in sorted(rows, key=_nulls_last_key, reverse=True)
            }.values()
        )
        for name, rows in convert_raw_rows(build_raw_tables(files)).items()
    }
    tables["keyword_index"] = {
        (*row[:2], word)
        for row in tables["objects"]
        for word in re.split("[^-0-9a-zа-яё]", row[2].lower())
        if word
    }
    tables["house_index"] = house_index(tables["house_blocks"], tables["objects"])
    if existing_tables:
        changed_codes = {
            row[0] for row in existing_tables["house_blocks"] ^ tables["house_blocks"]
        }
        rebuilt_rows = {row for row in tables["house_index"] if row[0] in changed_codes}
        tables["house_index"] = rebuilt_rows | {
            row for row in existing_tables["house_index"] if row[0] not in changed_codes
        }
    return tables


def serialize_tables(tables: dict[str, set[tuple]]) -> list[tuple[str, str]]:
    columns = {
        "objects": "code status obj_name abbr idx ifns ocato lvl",
        "abbreviations": "code lvl type_name",
        "replacements": "old_code new_code",
        "house_blocks": "code code_ext house_list idx ifns ocato",
        "keyword_index": "code status keyword",
        "house_index": "code idx ifns ocato houses",
    }
    return [
        (
            name,
            "\t".join(
                r"\N" if value is None else str(value)
                for _, value in sorted(zip(columns[name].split(), row))
            ),
        )
        for name, rows in tables.items()
        for row in rows
    ]


def parse_available_version(headers: str | None) -> str | None:
    lines = [line.lstrip(" ") for line in (headers or "").split("\n")]
    statuses = [
        line[9:12]
        for line in lines
        if re.match(r"HTTP/[0-9]\.[0-9] [0-9]{3}", line) and line[9:12] != "301"
    ]
    versions = [
        line.partition(":")[2].lstrip(" ")
        for line in lines
        if line.startswith("Last-Modified:")
    ]
    return versions[0] if statuses[:1] == ["200"] and versions and versions[0] else None


def refresh_all(
    downloads: list[dict], archive_files: list[dict]
) -> tuple[list[tuple], dict[str, set], list[tuple]]:
    """Process all downloads in order and return the report rows, the final tables and the load log."""
    files = parse_dbase_files(archive_files)
    report_rows = []
    load_log = []
    tables = {name: set() for name in (*MASTER_TABLES, "keyword_index", "house_index")}
    for download in sorted(
        downloads, key=lambda row: (row["downloaded_at"], row["download_id"])
    ):
        download_files = [
            file for file in files if file.download_id == download["download_id"]
        ]
        version, previous_tables = parse_available_version(download["headers"]), tables
        if version is None or (load_log and load_log[-1][1] == version):
            outcome = "unchanged" if version else "refused"
        elif not validate_download(download_files)[-1]:
            outcome = "failed"
        else:
            outcome = "loaded"
            tables = load(download_files, previous_tables)
            load_log.append((str(len(load_log) + 1), version, download["hostname"]))
        for name, rows in tables.items():
            old_keys, new_keys = (
                {row[:KEY_LENGTH] for row in diff}
                for diff in (previous_tables[name] - rows, rows - previous_tables[name])
            )
            counts = (
                (
                    len(new_keys - old_keys),
                    len(new_keys & old_keys),
                    len(old_keys - new_keys),
                )
                if name in MASTER_TABLES
                else (None,) * 3
            )
            report_rows.append(
                (download["download_id"], name, outcome, *counts, len(rows))
            )
    return report_rows, tables, load_log


def parse_dump_lines(dumps: list[dict]) -> list[tuple[int, int, str]]:
    return [
        (dump["dump_id"], line_no, line)
        for dump in dumps
        for line_no, line in enumerate(
            scrub(dump["file_bytes"].decode("cp866")).split("\n"), start=1
        )
        if line
    ]


def audit_loads(fetches: list[dict], load_log: list[dict]) -> list[tuple]:
    stored_versions = {
        row["feed"]: row["lm"]
        for row in sorted(load_log, key=lambda row: row["load_id"])
    }
    check_counts, loads = defaultdict(int), []
    for _, fetch in sorted(
        {(row["fetched_at"], row["fetch_id"]): row for row in fetches}.items()
    ):
        feed = fetch["feed"]
        version = parse_available_version(fetch["headers"])
        check_counts[feed] += 1
        if version not in (None, stored_versions.get(feed)):
            loads.append(
                (
                    fetch["fetch_id"],
                    feed,
                    fetch["hostname"],
                    version,
                    stored_versions.get(feed),
                    check_counts.pop(feed),
                )
            )
            stored_versions[feed] = version
    return loads


def _compute_distances(start: str, adjacency: dict[str, set]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for code in queue:
        for neighbour in adjacency.get(code, set()) - distances.keys():
            distances[neighbour] = distances[code] + 1
            queue.append(neighbour)
    return distances


def chains(pairs) -> list[tuple]:
    successors = defaultdict(set)
    for old, new in pairs:
        if old != new:
            successors[old].add(new)
    rows = []
    for code in successors:
        terminals = sorted(
            (hops, terminal)
            for terminal, hops in _compute_distances(code, successors).items()
            if terminal not in successors
        )
        hops, terminal = terminals[0] if terminals else (None, None)
        rows.append(
            (
                code,
                terminal,
                hops,
                ["cycle", "resolved", "split"][min(len(terminals), 2)],
            )
        )
    return rows


def groups(pairs) -> list[tuple]:
    adjacency = defaultdict(set)
    for old, new in pairs:
        adjacency[old].add(new)
        adjacency[new].add(old)
    component_by_code = {}
    for code in adjacency:
        if code not in component_by_code:
            members = _compute_distances(code, adjacency)
            component_by_code |= dict.fromkeys(members, (min(members), len(members)))
    return [(code, *component) for code, component in component_by_code.items()]
