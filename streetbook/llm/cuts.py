"""Remove word spans from texts, leaving the rest of each text unchanged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from streetbook.llm.arrays import find_true_runs

_REMOVAL_SCHEMA = "struct<text: string, removed_words: bigint, spans: array<struct<start: bigint, end: bigint>>>"


def remove_word_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the remaining ``text``, ``removed_words`` and merged ``spans``, all null for a null text."""
    return arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(text, spans)


def _remove_spans_batch(texts, spans):
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    result_type = pa.struct(
        {"text": pa.string(), "removed_words": pa.int64(), "spans": pa.list_(span_type)}
    )
    return pa.array(
        (
            _remove_spans(text.as_py(), row_spans.as_py()) if text.is_valid else {}
            for text, row_spans in zip(texts, spans)
        ),
        result_type,
    )


def _remove_spans(text: str, spans: list[dict]) -> dict:
    """Remove each word span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    merged: list[list[int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    content = text.encode()
    codes = np.frombuffer(content, np.uint8)
    word_offsets = np.append(
        find_true_runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))[:, 0],
        len(content),
    )
    bounds = [0, *word_offsets[merged].ravel().tolist(), len(content)]
    remaining = b"".join(
        content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return {
        "text": (
            remaining.rstrip() if bounds[-2] == len(content) else remaining
        ).decode(),
        "removed_words": sum(end - start for start, end in merged),
        "spans": [tuple(span) for span in merged],
    }
