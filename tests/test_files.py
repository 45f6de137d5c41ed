"""Tests for dBASE file and text dump ingestion against pure-Python reference parsers."""

import hashlib
from collections import defaultdict

import pytest

from streetbook.jobs import ingest
from streetbook.plans import files, steps, streams
from streetbook.sources import delimited
from streetbook.sources.tables import InputTables
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, read_rows


@pytest.fixture
def delivered(data_dir):
    return brute_force.parse_dbase_files(read_rows(data_dir, "archive_files"))


def test_dbf_catalog(spark, data_dir, delivered):
    expected = [
        (*file[:6], len(file.fields) or None, file.declared) for file in delivered
    ]
    assert {file.state for file in delivered} == {"ok", "truncated", "bad_header"}
    assert_same_rows(files.dbf_catalog(spark, data_dir), expected)


def test_dbf_schema(spark, data_dir, delivered):
    expected = [
        (file.file_id, n, file.table_name, *field)
        for file in delivered
        for n, field in enumerate(file.fields, 1)
    ]
    assert_same_rows(files.dbf_schema(spark, data_dir), expected)


def test_dbf_schema_drift(spark, data_dir, delivered):
    latest_schemas, expected = {}, []
    for download in sorted(
        read_rows(data_dir, "downloads"),
        key=lambda row: (row["downloaded_at"], row["download_id"]),
    ):
        download_id, schemas = download["download_id"], defaultdict(set)
        for file in delivered:
            if file.download_id == download_id and file.state == "ok":
                schemas[file.folder, file.table_name].update(file.names)
        for table_key, fields in schemas.items():
            prev_id, prev_fields = latest_schemas.get(table_key, (None, fields))
            expected += [
                (
                    download_id,
                    *table_key,
                    name,
                    "added" if name in fields else "removed",
                    prev_id,
                )
                for name in fields ^ prev_fields
            ]
            latest_schemas[table_key] = download_id, fields
    assert expected
    assert_same_rows(files.dbf_schema_drift(spark, data_dir), expected)


def test_archive_ingest(spark, data_dir, delivered):
    assert_same_rows(
        files.archive_ingest(spark, data_dir), brute_force.format_records(delivered)
    )


def test_stream_archive_ingest(spark, data_dir, delivered):
    assert_same_rows(
        streams.stream_archive_ingest(spark, data_dir),
        brute_force.summarize_ingest(delivered),
    )


@pytest.mark.parametrize("slice_bytes", [1, 100])
def test_archive_ingest_is_independent_of_slice_size(
    spark, awkward_dir, store, slice_bytes
):
    with store.update() as txn:
        ingest.ingest_archives(
            txn, InputTables(spark, awkward_dir).read("archive_files"), slice_bytes
        )
    parsed_files = brute_force.parse_dbase_files(
        read_rows(awkward_dir, "archive_files")
    )
    assert_same_rows(
        ingest.raw_records(store.edition()), brute_force.format_records(parsed_files)
    )
    columns = ingest.raw_tables(store.edition())["ODD.DBF"].columns
    assert columns == [
        *ingest.LINEAGE_COLUMNS.values(),
        "A",
        "B",
        "A#3",
        "A#4",
        "_",
        "X_Y_Z",
        "ИМЯ",
    ]


def test_delimited_load(spark, data_dir):
    lines = brute_force.parse_dump_lines(read_rows(data_dir, "text_dumps"))
    parsed_rows = [
        (dump_id, n, *line.removesuffix("~").replace("~,", ",").split("~"))
        for dump_id, n, line in lines
    ]
    assert_same_rows(steps.rejoined_lines(spark, data_dir), lines)
    assert_same_rows(
        files.delimited_load(spark, data_dir),
        [row for row in parsed_rows if len(row) == 8],
    )


@pytest.mark.parametrize("piece_bytes", [2, 7, 64])
def test_dump_load_is_independent_of_chunk_size(spark, awkward_dir, store, piece_bytes):
    dumps_df = InputTables(spark, awkward_dir).read("text_dumps")
    lines = brute_force.parse_dump_lines(read_rows(awkward_dir, "text_dumps"))
    assert_same_rows(delimited.read_lines(dumps_df, piece_bytes), lines)
    with store.update() as txn:
        ingest.load_dumps(txn, dumps_df, piece_bytes)
    assert (
        txn.count(ingest.DUMP_REJECTS) == len(lines) - txn.count(ingest.DUMP_ROWS) > 0
    )


def test_read_lines_rejoins_dump_with_nested_breaks_on_every_line(spark):
    dumps_df = made_up.make_dataframe(
        spark, "text_dumps", [(1, b"a\r\t\n\n" * 300_000)]
    )
    assert_same_rows(delimited.read_lines(dumps_df), [(1, 1, "a" * 300_000)])


def expected_checksums(texts):
    return [
        (
            dump_id,
            len(text),
            len(text) - len(text.encode("cp1251", "ignore")),
            hashlib.sha256(text.encode("cp1251", "replace")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for dump_id, text in texts.items()
    ]


def test_transcoding(spark, data_dir):
    texts = {
        row["dump_id"]: row["file_bytes"].decode("cp866")
        for row in read_rows(data_dir, "text_dumps")
    }
    assert_same_rows(files.transcode_dumps(spark, data_dir), expected_checksums(texts))
    assert_same_rows(steps.decoded_dumps(spark, data_dir), texts.items())


def test_large_dumps_are_transcoded_in_chunks(spark):
    contents = {
        size: (bytes(range(256)) * 4)[:size] for size in (0, 99, 100, 101, 200, 1024)
    }
    transcoded_df = delimited.transcode(
        made_up.make_dataframe(spark, "text_dumps", list(contents.items())),
        piece_bytes=100,
    )
    assert_same_rows(
        transcoded_df.filter("dump_id <= 200").selectExpr(
            "dump_id", "piece_no", "pieces", "length(cp1251_bytes)"
        ),
        [(0, 0, 1, 0), (99, 0, 1, 99), (100, 0, 1, 100)]
        + [(101, 0, 2, 100), (101, 1, 2, 1), (200, 0, 2, 100), (200, 1, 2, 100)],
    )
    texts = {dump_id: content.decode("cp866") for dump_id, content in contents.items()}
    assert_same_rows(
        delimited.compute_checksums(transcoded_df), expected_checksums(texts)
    )
