"""Tests for the JDBC sink and file exports."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from streetbook.runtime import session_setting
from streetbook.schema import ABBREVIATIONS
from streetbook.sinks.database import JDBC_CONFIG_PREFIX, Database, configured_database
from streetbook.sinks.exports import read_bulk_text, write_bulk_text, write_partitioned
from tests.helpers import assert_same_rows
from tests.made_up import make_dataframe

ABBREVIATION_ROWS = [
    ("ул", 501, "Улица"),
    ("ул ", 501, " с пробелами "),
    ("", 1, ""),
    ("007", -1, None),
]


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


def types(spark, rows):
    return {ABBREVIATIONS: make_dataframe(spark, ABBREVIATIONS.ddl, rows)}


def query(database, sql):
    return database.spark.read.jdbc(database.url, f"({sql}) t")


def test_has_table_is_false_for_missing_table_and_raises_on_other_errors(
    spark, database
):
    assert not database.has_table("abbreviations")
    with pytest.raises(Py4JJavaError):
        Database(spark, f"{database.url}-unknown").has_table("abbreviations")


def test_database_uses_session_config_and_omits_password_from_repr(spark):
    # The URL and password are dummy values; no connection is opened.
    with (
        session_setting(
            spark, JDBC_CONFIG_PREFIX + "url", "jdbc:postgresql://db.example/addresses"
        ),
        session_setting(spark, JDBC_CONFIG_PREFIX + "password", "made-up"),
        configured_database(spark) as database,
    ):
        assert (database.url, database.properties) == (
            "jdbc:postgresql://db.example/addresses",
            {"password": "made-up"},
        )
        assert "made-up" not in repr(database)


def test_bulk_text_writes_exact_bytes_and_overwrites_previous_export(spark, store):
    for rows in (ABBREVIATION_ROWS, [("Ё\\N\t\r\n😀№", None, "")]):
        with store.update() as txn:
            write_bulk_text(
                txn, "types", make_dataframe(spark, ABBREVIATIONS.ddl, rows)
            )
    export_dir = Path(store.edition().exports()["types"])
    expected_line = "Ё\\\\N\\t\\r\\n?№\t\\N\t"
    assert b"".join(
        part.read_bytes() for part in export_dir.glob("part-*")
    ) == f"{expected_line}\n".encode("cp1251")
    assert_same_rows(read_bulk_text(store.edition(), "types"), [(expected_line,)])


def test_partitioned_export_leaves_no_stale_partitions(spark, store):
    for row in (("42", "1"), ("05", "2")):
        with store.update() as txn:
            houses_df = make_dataframe(spark, "region_code string, house string", [row])
            exported_df = write_partitioned(txn, "register", houses_df, "region_code")
    assert_same_rows(exported_df, [("05", "2")])
    export_dir = Path(store.edition().exports()["register"])
    assert [path.name for path in export_dir.glob("region_code=*")] == [
        "region_code=05"
    ]
