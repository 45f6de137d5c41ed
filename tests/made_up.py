"""Test data builders. All names, hosts, headers and corrupt files are synthetic."""

import random
import struct
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from streetbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

DBASE_FIELDS = {
    "PLACES.DBF": ["CODE", "NAME", "SOCR", "INDEX", "GNINMB", "OCATD", "STATUS"],
    "STREETS.DBF": ["CODE", "NAME", "SOCR", "INDEX", "GNINMB", "OCATD"],
    "HOUSES.DBF": ["CODE", "NAME", "INDEX", "GNINMB", "OCATD"],
    "ABBREVIATIONS.DBF": ["SCNAME", "KOD_T_ST", "SOCRNAME"],
    "REPLACEMENTS.DBF": ["OLDCODE", "NEWCODE"],
}


def make_arrow_table(ddl: str, rows) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, ddl: str, rows):
    """Create a DataFrame from tuples. ``ddl`` is ``name type, ...`` or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(ddl, ddl), rows))


def write_tables(output_dir, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def dbase_file(field_names, records, deleted=(), padding=0, end=b"\x1a") -> bytes:
    """Build a dBASE III file with fields slightly wider than their values. ``deleted`` holds 1-based record numbers."""
    widths = [
        max((len(record[n]) for record in records), default=0) + 2
        for n in range(len(field_names))
    ]
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(field_names) + padding,
        1 + sum(widths),
    )
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode("cp866"), b"C", width)
        for name, width in zip(field_names, widths)
    )
    body = "".join(
        ("*" if number in deleted else " ")
        + "".join(value.ljust(width) for value, width in zip(record, widths))
        for number, record in enumerate(records, start=1)
    )
    return header + descriptors + b"\r" + bytes(padding) + body.encode("cp866") + end


def headers(version: str | None, *statuses: int) -> str:
    status_lines = "".join(
        f"  HTTP/1.1 {status} Status\n" for status in statuses or (200,)
    )
    return status_lines + (
        f"  Last-Modified: {version}\n" if version is not None else ""
    )


def make_initial_snapshot() -> dict[str, list[tuple]]:
    """Build a small address classifier snapshot that covers every postcode resolution path."""
    return {
        "PLACES.DBF": [
            ("5000000000000", "Северная", "обл", "140000", "5000", "46000000000", "0"),
            ("5000100000000", "Озёрный", "р-н", "", "5001", "", "0"),
            ("5000100200000", "Ново-Липки", "г", "141000", "5001", "46201000000", "1"),
            ("6000000000000", "Южная", "обл", "", "", "", "0"),
        ],
        "STREETS.DBF": [
            ("50001002000000100", "8 Марта", "ул", "141005", "5001", "46201000000"),
            ("50001002000000200", "им. А.С. Ёлкина", "ул", "", "5001", "46201000000"),
            ("50001002000000251", "Старая", "ул", "141009", "5001", ""),
            ("50001000000000100", "Лесная", "ул", "", "5001", ""),
            ("60000000000000100", "Мира", "ул", "", "", ""),
        ],
        "HOUSES.DBF": [
            ("5000100200000010001", "Н(1-5),10", "141001", "5001", "46201000000"),
            ("5000100200000010002", "3,5а,7_9", "", "5001", "46201000000"),
            ("5000100200000020001", "Ч(1-4)", "", "5001", ""),
            ("5000100000000010001", "1-2", "", "5001", ""),
            ("6000000000000010001", "влд1", "", "", ""),
        ],
        "ABBREVIATIONS.DBF": [
            ("обл", "101", "Область"),
            ("г", "301", "Город"),
            ("ул", "501", "Улица"),
        ],
        "REPLACEMENTS.DBF": [
            ("5000100300000", "5000100200000"),
            ("5000100300051", "5000100200000"),
        ],
    }


def make_updated_snapshot() -> dict[str, list[tuple]]:
    """Modify the initial snapshot: rename a street, add one, drop a district and a house block, edit two postcodes."""
    snapshot = make_initial_snapshot()
    places, streets, houses = (
        snapshot[name] for name in ("PLACES.DBF", "STREETS.DBF", "HOUSES.DBF")
    )
    places[0] = (
        "5000000000000",
        "Северная",
        "обл",
        "140999",
        "5000",
        "46000000000",
        "0",
    )
    streets[4:] = [
        ("60000000000000100", "Победы", "ул", "", "", ""),
        ("60000000000000200", "Новая", "ул", "", "", ""),
    ]
    houses[4] = ("6000000000000010001", "влд1", "180001", "", "")
    del places[1], houses[2]
    return snapshot


def make_snapshot_files(snapshot: dict[str, list[tuple]]) -> dict[str, bytes]:
    return {
        name: dbase_file(DBASE_FIELDS[name], records)
        for name, records in snapshot.items()
    }


def make_archive_rows(
    files: dict[str, bytes], download_id: int = 1, folder: str = "a"
) -> list[tuple]:
    first_id = 1000 * download_id + 100 * (ord(folder) - ord("a"))
    return [
        (first_id + n, download_id, folder, name, content)
        for n, (name, content) in enumerate(files.items())
    ]


def _make_edge_case_files() -> dict[str, bytes]:
    values = [
        "a\r\nb",
        " \t x ",
        "\r\r\n\n\n",
        "a\t\n\tb",
        "~\\",
        "",
        "*",
        "Ёё№░",
        "\0x\0",
        "\r",
        "a\nb\r",
        "\xa0y\xa0",
    ]
    valid_dbf = dbase_file(
        ["A", "B"],
        [(value, str(n)) for n, value in enumerate(values)],
        deleted={2 * 3},
        padding=5,
    )
    return {
        "odd.dbf": valid_dbf,
        "ODD.Dbf": dbase_file(
            ["B", "a", "A", "A", "", "x y`z", "ИМЯ"],
            [tuple("1234567")] * 2,
            end=b"junk" * 20,
        ),
        "none.dbf": dbase_file(["A"], []),
        "it's [ё]*.dbf": dbase_file(["A"], [("1",)], end=b""),
        "cut.dbf": valid_dbf[:-5],
        "empty.dbf": b"",
        "short.dbf": valid_dbf[:20],
        "headless.dbf": valid_dbf[:70],
        "version.dbf": b"\x83" + valid_dbf[1:],
        "length.dbf": valid_dbf[:10] + b"\x01\x01" + valid_dbf[12:],
        "unended.dbf": valid_dbf[:8] + struct.pack("<H", 96) + valid_dbf[10:],
        "tiny.dbf": valid_dbf[:8] + struct.pack("<H", 3) + valid_dbf[10:],
        "huge.dbf": valid_dbf[:4] + b"\xff" * 4 + valid_dbf[8:],
        "fieldless.dbf": dbase_file([], []),
        "old/odd.dbf": valid_dbf,
        "odd.dbf.txt": b"note",
    }


def _make_edge_case_downloads(start: datetime) -> tuple[list[tuple], list[tuple]]:
    invalid_snapshot = make_initial_snapshot()
    invalid_snapshot["PLACES.DBF"] += [("5", "Коротко", "г", "", "", "", "x")] * 2 + [
        ("5100000000000", "", "", "", "", "", "1.5")
    ]
    invalid_snapshot["STREETS.DBF"] += [
        ("", "Без кода", "ул", "", "", ""),
        ("60000000000000100", "Повтор", "ул", "", "", ""),
    ]
    invalid_snapshot["HOUSES.DBF"] += [
        invalid_snapshot["HOUSES.DBF"][0],
        ("6000000000000010001", "1,н(1-2147483648),99999999999-1", "", "", ""),
        ("6000000000000010002", "99999999999,00000000001-2", "", "", ""),
    ]
    invalid_snapshot["ABBREVIATIONS.DBF"] += [
        ("г", "0301", "город"),
        ("ул", "0501", "Улица"),
        ("п", "", "Посёлок"),
    ]
    invalid_snapshot["REPLACEMENTS.DBF"] += [("1", "2")]
    misnamed_files = {
        "streets.dbf": dbase_file(
            ["Code", *DBASE_FIELDS["STREETS.DBF"][1:]], invalid_snapshot["STREETS.DBF"]
        )
    }
    downloads_by_id = {
        1: (headers("A", 404), {}),
        2: (headers("A"), make_snapshot_files(make_initial_snapshot())),
        3: (headers("A", 301, 200), {}),
        4: (headers("B"), make_snapshot_files(invalid_snapshot)),
        5: (
            headers("B", 302, 200),
            make_snapshot_files(invalid_snapshot)
            | misnamed_files
            | _make_edge_case_files(),
        ),
        6: (headers("B"), make_snapshot_files(make_updated_snapshot())),
        7: (headers(None), {}),
    }
    files = [
        row
        for download_id, (_, files) in downloads_by_id.items()
        for row in make_archive_rows(files, download_id)
    ]
    files += make_archive_rows(
        {
            "houses.dbf": dbase_file(
                DBASE_FIELDS["HOUSES.DBF"][::-1], [("", "", "1", "2", "77")]
            )
        },
        6,
        "b",
    )
    files += make_archive_rows(misnamed_files, download_id=99)
    downloads = [
        (n, start + timedelta(days=n // 2), f"host-{n}", response)
        for n, (response, _) in downloads_by_id.items()
    ]
    return downloads[::-1], files


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables from small pools of problematic values, so collisions and edge cases are frequent."""
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def random_place_code():
        return (
            pick("05", "42", "00")
            + pick("000", "001", "010")
            + pick("000", "100")
            + pick("000", "000", "002")
        )

    def random_street_code():
        return random_place_code() + pick("0001", "0010", "1000", "0002", "0000")

    def maybe_corrupt(code):
        return (
            code
            if rng.random() < 0.9
            else pick(
                None, "", "4", "42", "ab😀", code[:7], code + "07", " " + code, "0" * 13
            )
        )

    def random_status():
        return pick(*["00"] * 7, "01", "50", "51", "99", "1a")

    def random_name():
        vocabulary = [
            "Мира",
            "мира",
            "Ёлкина",
            "Елкина",
            "8",
            "Марта",
            "Km_12",
            "-",
            "Лесная",
            "Леснаяя",
            "İß",
            "ab",
            "ba",
        ]
        if rng.random() < 0.12:
            return pick(
                None,
                "",
                "...",
                "a\tb\\c\r\nd😀",
                "длинное" * 9,
                "длинное" * 9 + "x",
                " Мира ",
                "\\N",
            )
        return pick(" ", ". ", "\xa0").join(
            rng.choices(vocabulary, k=pick(1, 1, 1, 2, 2, 3, 6))
        )

    def random_postal_fields():
        return (
            pick("", "", None, "005000", "842000", "9", " "),
            pick("", None, "4200", "0500"),
            pick("", "1", "2"),
        )

    def random_house():
        return pick(
            "1",
            "2",
            "5",
            "5а",
            "5А/1",
            "05",
            "05а",
            "7_9",
            "1_2_3",
            "влд3",
            "",
            " 2",
            "0",
            "256б",
            "257",
            "ß",
            "1\n",
        )

    def random_house_list():
        ranges = [
            "1-4",
            "Н(2-9)",
            "ч(1-8)",
            "Ч(3-3)",
            "5-3",
            "H(1-3)",
            "250-260",
            "1-2147483648",
            "01-02",
            "0-1",
            "1-2\n",
        ]
        rare_ranges = [
            "Н",
            "ч",
            "2147483645-2147483647",
            "Ч(2147483647-2147483647)",
            "999999997-1000000001",
            "1-1100",
            "٣-٥",
        ]
        tokens = [
            (
                pick(random_house(), random_house(), pick(*ranges))
                if rng.random() < 0.98
                else pick(*rare_ranges)
            )
            for _ in range(pick(1, 2, 5))
        ]
        return ",".join(tokens) if rng.random() < 0.95 else None

    def make_releases(count, make_row):
        rows = [make_row() for _ in range(count)]
        release_rows = []
        for release in (1, 2, 3):
            rows = [
                row if rng.random() < 0.96 else (row[0], *make_row()[1:])
                for row in rows
            ]
            release_rows += [
                (*row, release) for row in rows for _ in range(pick(*[1] * 18, 0, 2))
            ]
        return rng.sample(release_rows, len(release_rows))

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))

    start = datetime(2024, 3, 31, 23, tzinfo=UTC)

    def random_timestamp():
        return start + timedelta(
            days=pick(-100, 0, 0, 91, 130), hours=pick(0, 1, 1, 2, 13)
        )

    def random_type():
        return pick("ул", "ул", "г", "УЛ", "ул ", "", None)

    def random_response():
        edge_cases = [
            None,
            "",
            "HTTP/2 200\nLast-Modified: A",
            "HTTP/1.0 200\r\nLast-Modified: A\r\n",
            "x\rHTTP/1.1 500\nHTTP/1.1 2000",
        ]
        edge_cases += [
            "HTTP/1.1 200\nLast-Modified:  \nLast-Modified: B",
            "\tHTTP/1.1 200\n last-modified: A",
            "HTTP/1.1 301",
        ]
        if rng.random() < 0.25:
            return pick(*edge_cases)
        return headers(
            pick("A", "A", "B", "B ", None), *pick([200], [301, 200], [302, 200])
        )

    def random_abbreviation():
        return (
            random_type(),
            pick("501", "0501", "599", "300", "-150", "x", "", None),
            pick("Улица", "улица", "", None),
        )

    def random_text_dump():
        lines = [
            "1~a~b~c~d~e~",
            "1~a\r\nb~,~~c~d~e~",
            "",
            "a~b",
            "~~~~~",
            "\r\r\n\n",
            '░Ё№\t\n~"~\\~ ~\t~~',
            "1~a~b~c~d~e~\r",
        ]
        return (
            "\n".join(rng.choices(lines, k=pick(0, 1, 5, 40))) + pick("", "\n")
        ).encode("cp866")

    numeric_strings = [
        "0",
        "1",
        "1",
        "2",
        " +3 ",
        "-32768",
        "32768",
        "1.5",
        "",
        None,
        "\t1",
        "٣",
    ]
    downloads, archive_files = _make_edge_case_downloads(start)
    random_streets = make_releases(
        220,
        lambda: (
            maybe_corrupt(random_street_code() + random_status()),
            random_name(),
            random_type(),
            *random_postal_fields(),
        ),
    )
    skewed_streets = make_releases(
        120,
        lambda: (
            f"42001100000{rng.randrange(400):04d}00",
            random_name(),
            random_type(),
            *random_postal_fields(),
        ),
    )
    recoded_streets = [
        (f"05001100000{release}00{n}00", f"Новая {n // 2}", "ул", "", "", "1", release)
        for release in (2, 3)
        for n in range(3)
    ]
    return {
        "raw_places": make_releases(
            90,
            lambda: (
                maybe_corrupt(random_place_code() + random_status()),
                random_name(),
                random_type(),
                *random_postal_fields(),
                pick(*numeric_strings),
            ),
        ),
        "raw_streets": random_streets + skewed_streets + recoded_streets,
        "raw_houses": make_releases(
            420,
            lambda: (
                maybe_corrupt(
                    random_street_code()
                    + pick("0001", "0002", "0003", "0100", "9999", "x")
                ),
                random_house_list(),
                *random_postal_fields(),
            ),
        ),
        "raw_abbreviations": make_releases(30, random_abbreviation),
        "raw_replacements": make_releases(
            150,
            lambda: (
                maybe_corrupt(random_street_code() + random_status()),
                maybe_corrupt(random_street_code() + random_status()),
            ),
        ),
        "downloads": downloads,
        "archive_files": archive_files,
        "text_dumps": [(n, random_text_dump()) for n in range(12)]
        + [
            (12, bytes(range(256))),
            (13, b""),
            (14, "Ё?р?░?".encode("cp866")),
        ],
        "fetches": shuffle_with_duplicates(
            [
                (
                    n,
                    pick("a", "a", "A", "b", ""),
                    pick("h1", "h2"),
                    random_timestamp(),
                    random_response(),
                )
                for n in range(150)
            ]
        ),
        "load_log": [
            (5, "a", "B", "h1"),
            (9, "a", "A", "h2"),
            (7, "b", "B ", "h1"),
            (-1, "idle", "", "h1"),
        ],
        "address_entries": shuffle_with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    pick("05", "42", "00", "", None),
                    pick(
                        None,
                        maybe_corrupt(random_street_code() + random_status()),
                        maybe_corrupt(random_street_code() + random_status()),
                        random_place_code() + "00",
                    ),
                    pick(
                        random_house(),
                        random_house(),
                        None,
                        " 5а ",
                        "3б",
                        "6",
                        "300",
                        "1200",
                        "0000000001",
                        "999999999",
                    ),
                    pick(None, "", " 842000 ", "005000", "9"),
                    pick(
                        None,
                        *[
                            f"г {random_name()}, ул. {random_name()} {random_name()}, д. {random_house()}"
                        ]
                        * 9,
                    ),
                )
                for n in range(500)
            ]
        ),
        "name_searches": shuffle_with_duplicates(
            [
                (
                    n,
                    random_timestamp(),
                    pick(
                        None,
                        None,
                        random_street_code()[: pick(0, 1, 2, 2, 3, 5, 8, 11, 15)],
                        random_street_code() + "0",
                    ),
                    pick(
                        random_name(),
                        random_name(),
                        (random_name() or "")[:3],
                        "мриа",
                        "лкина",
                        "b",
                        "длинное" * 4 + "лдинное" + "длинное" * 4,
                    ),
                )
                for n in range(250)
            ]
        ),
    }
