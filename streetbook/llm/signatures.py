"""Shingle sets and MinHash signatures computed with one-permutation hashing.

A single hash per shingle determines both its bin and its rank within that bin, so a signature of any length takes one
pass. Each empty bin copies the first non-empty bin in its own random probe sequence, which is the same for all
documents (optimal densification; Shrivastava, 2017).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streetbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
)
from streetbook.llm.words import shingle_hashes, split_words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each ASCII-lowercased text, and their offsets.

    A text with fewer than ``width`` words produces a single shingle of all its words. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    )
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    hashes, offsets = shingle_hashes(padded, padded_offsets, width)
    for row_hashes in np.split(hashes, offsets[1:-1]):
        row_hashes.sort()
    is_distinct = np.append(hashes != np.roll(hashes, 1), True)
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], lengths_to_offsets(is_distinct[:-1])[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a row of ``num_bins`` min-hashes for each sorted set. An empty set produces a row of zeros."""
    # The high bits select the bin, so in a sorted set the first hash in each bin is its minimum.
    bin_ids = ((hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)).astype(
        np.int64
    )
    flat_indices = offsets_to_row_indices(offsets) * num_bins + bin_ids
    min_indices = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    signatures = np.zeros((len(offsets) - 1, num_bins), np.uint64)
    is_filled = np.zeros((len(offsets) - 1, num_bins), bool)
    (
        signatures.flat[flat_indices[min_indices]],
        is_filled.flat[flat_indices[min_indices]],
    ) = (hashes[min_indices], True)
    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe_bins in _densification_order(num_bins):
        if not len(rows):
            break
        found = is_filled[rows, probe_bins[empty_bins]]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probe_bins[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each signature. Different bands never share a bucket."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for block in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = splitmix64(keys ^ block)
    return keys.view(np.int64)


@lru_cache
def _densification_order(num_bins: int) -> np.ndarray:
    """Return the probe order: row ``n`` holds the bin that each bin probes on its ``n``-th attempt."""
    return (
        splitmix64(np.arange(num_bins * num_bins, dtype=np.uint64))
        .reshape(num_bins, num_bins)
        .argsort(axis=0)
    )
