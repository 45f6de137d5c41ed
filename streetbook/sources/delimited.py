"""Readers for tilde-delimited CP866 dumps with the columns ``dump_id, file_bytes``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from streetbook.functions.codepages import (
    DOS_ENCODING,
    WINDOWS_ENCODING,
    code_pages,
    decode,
    encode,
    count_question_marks,
)
from streetbook.functions.text import scrub_text
from streetbook.runtime import repartition_for_explode

CHUNK_BYTES = 1 << 20
# Maximum number of bytes to scan for a chunk boundary. If none is found, the two chunks stay merged.
_BOUNDARY_SEARCH_BYTES = 16 << 10

_CHECKSUM_SCHEMA = "dump_id bigint, characters bigint, lost bigint, cp1251_sha256 string, utf8_sha256 string"

STREET_FIELDS = ("code", "obj_name", "socr", "postcode", "gninmb", "ocatd")


def _split_into_chunks(dumps: DataFrame, piece_bytes: int) -> DataFrame:
    """Split dumps into chunks of about ``piece_bytes``, only at line breaks that ``scrub_text`` never removes."""
    search_window = f"decode(substring(dump, start, {min(piece_bytes, _BOUNDARY_SEARCH_BYTES)}), 'ISO-8859-1')"
    line_end = rf"start + nullif(regexp_instr({search_window}, r'[^\r\t\n]\n'), 0)"
    start_offsets = (
        f"filter(sequence(0, length(dump), {piece_bytes}), start -> start > 0)"
    )
    boundaries = f"concat(array(0), array_compact(transform({start_offsets}, start -> {line_end})), array(length(dump) + 1))"
    slices_expr = "transform(sequence(1, size(cuts) - 1), n -> substring(dump, cuts[n - 1] + 1, cuts[n] - cuts[n - 1] - 1))"
    # Single-element arrays bind the dump and its boundaries to lambda variables, so neither is recomputed per chunk.
    chunks_expr = f"flatten(transform(array(file_bytes), dump -> flatten(transform(array({boundaries}), cuts -> {slices_expr}))))"
    chunks = dumps.selectExpr(
        "dump_id", f"posexplode({chunks_expr}) AS (piece_no, piece)"
    )
    with code_pages(dumps.sparkSession):
        decoded = repartition_for_explode(chunks, "dump_id", "piece_no").selectExpr(
            "dump_id", "piece_no", f"{decode('piece', DOS_ENCODING)} AS text"
        )
    return decoded.selectExpr(
        "dump_id", "piece_no", rf"split({scrub_text('text')}, '\n') AS lines"
    )


def read_lines(dumps: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rejoin broken lines and return the non-empty lines of each dump as ``dump_id, line_no, line``.

    Large dumps are read in parallel chunks. Only the per-chunk line counts are combined to compute line numbers.
    """
    large_dump_chunks = _split_into_chunks(
        dumps.filter(f"length(file_bytes) >= {piece_bytes}"), piece_bytes
    )
    offsets = large_dump_chunks.selectExpr(
        "dump_id", "piece_no", "size(lines) AS line_count"
    ).selectExpr(
        "dump_id",
        "piece_no + 1 AS piece_no",
        "sum(line_count) OVER (PARTITION BY dump_id ORDER BY piece_no) AS lines_before",
    )
    lines = _split_into_chunks(dumps, piece_bytes).join(
        offsets, ["dump_id", "piece_no"], "left"
    )
    return (
        lines.selectExpr(
            "dump_id", "lines_before", "posexplode_outer(lines) AS (position, line)"
        )
        .filter("line != ''")
        .selectExpr(
            "dump_id", "coalesce(lines_before, 0) + position + 1 AS line_no", "line"
        )
    )


def split_fields(
    lines: DataFrame, columns: Sequence[str] = STREET_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Parse lines into ``columns`` and return the valid rows and the rejected lines.

    Lines with the wrong field count are rejected unchanged, with a reason. Every field is terminated by a tilde; a
    tilde before a comma is spurious and is removed.
    """
    parsed = lines.selectExpr(
        "*",
        r"split(replace(regexp_replace(line, r'~\z', ''), '~,', ','), '~') AS fields",
    )
    is_valid = f"size(fields) = {len(columns)}"
    valid_rows = parsed.filter(is_valid).selectExpr(
        "dump_id",
        "line_no",
        *(f"fields[{position}] AS {column}" for position, column in enumerate(columns)),
    )
    rejects = parsed.filter(f"NOT {is_valid}").selectExpr(
        "dump_id",
        "line_no",
        "line",
        f"size(fields) || ' fields instead of {len(columns)}' AS reason",
    )
    return valid_rows, rejects


def transcode(dumps: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Transcode dumps to ``cp1251_bytes`` and ``utf8_bytes``, counting the characters ``lost`` in CP1251.

    Returns one row per chunk: ``piece_no`` orders the chunks of a ``dump_id`` and ``pieces`` is their count. CP866 is a
    single-byte encoding, so large dumps can be split at any offset and converted in parallel. A small dump stays in
    one row and is not shuffled.
    """
    is_large = f"length(file_bytes) > {piece_bytes}"
    start_offsets = f"sequence(1, greatest(length(dump), 1), {piece_bytes})"
    chunks_expr = f"transform(array(file_bytes), dump -> transform({start_offsets}, at -> substring(dump, at, {piece_bytes})))[0]"
    large_dump_chunks = (
        dumps.filter(is_large)
        .selectExpr("dump_id", f"{chunks_expr} AS parts")
        .selectExpr("dump_id", "size(parts) AS pieces", "parts")
        .selectExpr("dump_id", "pieces", "posexplode_outer(parts) AS (piece_no, piece)")
    )
    small_dumps = dumps.filter(f"({is_large}) IS NOT TRUE")
    small_dump_chunks = small_dumps.selectExpr(
        "dump_id", "1 AS pieces", "0 AS piece_no", "file_bytes AS piece"
    )
    with code_pages(dumps.sparkSession):
        decoded = small_dump_chunks.unionByName(
            repartition_for_explode(large_dump_chunks, "dump_id", "piece_no")
        ).selectExpr("*", f"{decode('piece', DOS_ENCODING)} AS text")
        transcoded = decoded.selectExpr(
            "*", f"{encode('text', WINDOWS_ENCODING)} AS cp1251_bytes"
        )
    lost_count_expr = f"{count_question_marks('cp1251_bytes')} - {count_question_marks('piece')} AS lost"
    return transcoded.selectExpr(
        "dump_id",
        "piece_no",
        "pieces",
        "cp1251_bytes",
        "binary(text) AS utf8_bytes",
        lost_count_expr,
    )


def compute_checksums(transcoded: DataFrame) -> DataFrame:
    """Compute each dump's ``characters`` and ``lost`` counts and the SHA-256 of both encodings.

    Expects the stored output of :func:`transcode`. Hashing is sequential, so a single task streams the chunks of a
    large dump without holding them all in memory.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for dump_id, chunks in groupby(rows, itemgetter("dump_id")):
            char_count, lost_count, hashers = (
                0,
                0,
                {"cp1251": hashlib.sha256(), "utf8": hashlib.sha256()},
            )
            for chunk in chunks:
                char_count = char_count + len(chunk["cp1251_bytes"])
                lost_count = lost_count + chunk["lost"]
                for encoding, hasher in hashers.items():
                    hasher.update(chunk[f"{encoding}_bytes"])
            checksums = {
                f"{encoding}_sha256": [hasher.hexdigest()]
                for encoding, hasher in hashers.items()
            }
            yield pa.record_batch(
                {
                    "dump_id": [dump_id],
                    "characters": [char_count],
                    "lost": [lost_count],
                    **checksums,
                }
            )

    single_chunk_checksums = transcoded.filter("pieces = 1").selectExpr(
        "dump_id",
        "bigint(length(cp1251_bytes)) AS characters",
        "lost",
        "sha2(cp1251_bytes, 256) AS cp1251_sha256",
        "sha2(utf8_bytes, 256) AS utf8_sha256",
    )
    sorted_chunks = (
        transcoded.filter("pieces > 1")
        .repartition("dump_id")
        .sortWithinPartitions("dump_id", "piece_no")
    )
    return single_chunk_checksums.unionByName(
        sorted_chunks.mapInArrow(hash_partition, _CHECKSUM_SCHEMA)
    )
