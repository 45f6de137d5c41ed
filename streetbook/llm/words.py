"""Word tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streetbook.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROLLING_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. ``codes`` index ``vocabulary``, so each word is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. A null text yields no words."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[offsets],
    )


def rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` tokens."""
    hashes = np.zeros(max(len(tokens) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= _ROLLING_FACTOR
        hashes += tokens[offset : offset + len(hashes)]
    return splitmix64(hashes)


def shingle_hashes(
    tokens: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array's per-row rolling hashes and their offsets. Rows shorter than ``width`` yield none."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return rolling_hashes(tokens, width)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def is_similar(left: np.ndarray, right: np.ndarray, threshold_percent: int) -> bool:
    """Return whether two sorted, non-empty sets have a Jaccard similarity of at least ``threshold_percent``."""
    intersection_size = int(isin_sorted(left, right).sum())
    return 100 * intersection_size >= threshold_percent * (
        len(left) + len(right) - intersection_size
    )


def isin_sorted(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values present in a sorted, non-empty set."""
    return sorted_set.take(sorted_set.searchsorted(values), mode="clip") == values
