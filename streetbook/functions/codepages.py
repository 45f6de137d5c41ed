"""Encode and decode single-byte code pages in the JVM."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from streetbook.runtime import session_setting

DOS_ENCODING = "cp866"
WINDOWS_ENCODING = "cp1251"


@contextmanager
def code_pages(spark: SparkSession) -> Iterator[None]:
    """Enable this module's expressions for DataFrames built inside the block. They can be evaluated after it exits.

    The setting only allows additional charset names, so it doesn't affect query results in other threads.
    """
    with session_setting(spark, "spark.sql.legacy.javaCharsets", "true"):
        yield


def decode(binary: str, code_page: str) -> str:
    """Decode bytes to text using the given code page."""
    return f"decode({binary}, '{code_page}')"


def encode(text: str, code_page: str) -> str:
    """Encode text to bytes, replacing characters that the code page doesn't support with ``?``."""
    non_ascii_chars = bytes(range(0x80, 0x100)).decode(code_page, errors="ignore")
    return rf"encode(regexp_replace({text}, r'[^\x00-\x7F{non_ascii_chars}]', '?'), '{code_page}')"


def count_question_marks(binary: str) -> str:
    """Count the ``?`` bytes. The byte value is the same in all supported code pages."""
    return f"bigint(length({binary}) - octet_length(replace(string({binary}), '?')))"
