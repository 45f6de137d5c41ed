"""BPE encoding by tree concatenation, and decoding.

A long text is halved again and again, wherever the middle falls, and its leaves are encoded by different tasks.
Going back up the tree, a window around each join is encoded anew and doubled until it agrees with both halves.
A token sequence is the BPE encoding of its text exactly if every two neighbours are the encoding of theirs, so once
the window shares a token with each half, nothing beyond those two tokens can change.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    parse_json,
    transform,
    unhex,
    xxhash64,
)

from streetbook.llm.arrays import binary_array, flatten_lists, list_array
from streetbook.llm.execution import TEXT, map_texts
from streetbook.llm.vocabulary import Encoder, Vocabulary, byte_alphabet

LEAF_CHARS = 16_384

# The narrowest window on each side of a join. It covers the few characters that a split pattern looks at.
_INITIAL_WINDOW_CHARS = 32


class EncodedText(NamedTuple):
    """A stretch of text and the ids that it has on its own."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    as_bytes: bool = False,
) -> DataFrame:
    """Encode each row of ``doc_id, text`` exactly as the tokenizer would in one go. Gives ``doc_id, ids``.

    ``ids`` is an array, or with ``as_bytes`` little-endian 32-bit numbers. Texts of up to ``leaf_chars`` bytes are
    a single leaf and are not shuffled. A null or empty text has no ids. Every row gives one row, also where ids
    are null or rows repeat. Other columns are ignored.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf must hold at least one character")
    schema = f"doc_id bigint, ids {'binary' if as_bytes else 'array<int>'}"

    def formatted(ids: pa.ListArray) -> pa.Array:
        values, offsets = flatten_lists(ids)
        return (
            binary_array(values.to_numpy().astype("<u4"), offsets) if as_bytes else ids
        )

    def encode_whole(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": formatted(vocabulary.encoder().encode(batch["text"])),
        }

    def encode_leaves(batch: pa.RecordBatch) -> dict:
        return {
            **dict(zip(batch.schema.names, batch.columns)),
            "ids": vocabulary.encoder().encode(batch["text"]),
        }

    def join_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf_no")
        parts = [
            EncodedText(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["ids"])
        ]
        ids = merge_encodings(parts, vocabulary.encoder()).ids
        row = pa.table(
            {
                "doc_id": leaves["doc_id"][:1],
                "ids": formatted(list_array(ids, [0, len(ids)])),
            }
        )
        return row.take([0] * leaves["count"][0].as_py())

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    is_long = octet_length("text") > leaf_chars
    leaf_schema = "doc_id bigint, digest bigint, leaf_no bigint, text string"
    long_texts = texts.filter(is_long).withColumn("digest", xxhash64("text"))
    leaves = map_texts(
        long_texts,
        partial(_split_batch_into_leaves, leaf_chars=leaf_chars),
        leaf_schema,
    )
    # Counting repeated rows' leaves is also the shuffle that deals one text's leaves out to many tasks.
    dealt = leaves.groupBy(*leaves.columns).count()
    encoded = map_texts(
        dealt, encode_leaves, f"{leaf_schema}, count bigint, ids array<int>"
    )
    joined = encoded.groupBy("doc_id", "digest").applyInArrow(join_leaves, schema)
    return map_texts(texts.filter(~is_long), encode_whole, schema).unionByName(joined)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of ids, special tokens included, as a built-in expression.

    Without a decoder in the tokenizer, tokens are joined by spaces. With a byte-level one, their bytes are joined and
    broken UTF-8 is replaced. Null and unknown ids are skipped, and a null array gives an empty text.
    """
    kind = vocabulary.decoder_type()
    tokens = vocabulary.tokens()
    if kind not in (None, "ByteLevel"):
        raise ValueError(f"decoders of type {kind} are not supported")
    spellings = [
        token or None for token in (_tokens_to_hex(tokens) if kind else tokens)
    ]
    # The table is passed as one string, which Catalyst folds into a constant array.
    table = parse_json(lit(json.dumps(spellings))).cast("array<string>")
    spelled = transform(ids, lambda number: get(table, number))
    return (
        make_valid_utf8(unhex(concat_ws("", spelled)).cast("string"))
        if kind
        else concat_ws(" ", spelled)
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """The leaves of a text, in order."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_encodings(parts: Sequence[EncodedText], encoder: Encoder) -> EncodedText:
    """Join consecutive parts, half by half, into the encoding of their whole text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = merge_encodings(parts[:middle], encoder)
    right = merge_encodings(parts[middle:], encoder)
    width = max(
        [_INITIAL_WINDOW_CHARS, *(2 * len(token) for token in encoder.specials)]
    )
    while (ids := _merge_at_boundary(left, right, width, encoder)) is None:
        width *= 2
    return EncodedText(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedText, right: EncodedText, width: int, encoder: Encoder
) -> np.ndarray | None:
    """The ids of both texts together, if ``width`` characters on each side of the join are enough to tell."""
    before = left.text[-width:]
    after = right.text[:width]
    window = encoder.encode_one(before + after)
    head = tail = window[:0]
    if len(left.text) > width:
        if not _has_base_character(before) or not (
            found := _align_with_window(left.ids, encoder.encode_one(before), window)
        ):
            return None
        head, window = found
    if len(right.text) > width:
        mirrored = (ids[::-1] for ids in (right.ids, encoder.encode_one(after), window))
        if not _has_base_character(after) or not (
            found := _align_with_window(*mirrored)
        ):
            return None
        tail, window = (ids[::-1] for ids in found)
    return np.concatenate([head, window, tail])


def _align_with_window(
    half: np.ndarray, edge: np.ndarray, window: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    """The half up to the last token that it shares with the window, and the window after that token.

    ``edge`` encodes the text that the two have in common, and so tells which of their tokens stand in one place.
    """
    shared = min(len(edge), len(window))
    differing = np.flatnonzero(edge[:shared] != window[:shared])
    unchanged = differing[0] if len(differing) else shared
    if unchanged == 0 or not np.array_equal(
        half[unchanged - 1 - len(edge) :], edge[unchanged - 1 :]
    ):
        return None
    return half[: len(half) - len(edge) + unchanged], window[unchanged:]


def _has_base_character(text: str) -> bool:
    """Normalisation reaches across any number of accents or spaces, so a window has to see past them."""
    return any(
        not character.isspace() and unicodedata.category(character)[0] != "M"
        for character in text
    )


def _split_batch_into_leaves(batch: pa.RecordBatch, leaf_chars: int) -> dict:
    leaves = [split_into_leaves(text, leaf_chars) for text in batch["text"].to_pylist()]
    rows = np.repeat(np.arange(len(leaves)), [len(own) for own in leaves])
    return {
        "doc_id": batch["doc_id"].take(rows),
        "digest": batch["digest"].take(rows),
        "leaf_no": np.concatenate([np.arange(len(own)) for own in leaves]),
        "text": [leaf for own in leaves for leaf in own],
    }


def _tokens_to_hex(tokens: list[str]) -> list[str]:
    """The bytes of byte-level tokens. An added token with other characters stands for itself."""
    byte_of = {character: byte for byte, character in enumerate(byte_alphabet())}
    return [
        (bytes(map(byte_of.get, t)) if byte_of.keys() >= set(t) else t.encode()).hex()
        for t in tokens
    ]
