"""Vectorized BPE merges over batches of short sequences."""

from __future__ import annotations

import numpy as np
import pandas as pd

_NO_MERGE = np.iinfo(np.int64).max
_POSITION_BITS = 32


class MergeTable:
    """The ranked merges of a BPE model, stored as token id pairs."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._pairs = pd.Index(np.array(list(ranks), np.int64))
        self._ranks = np.array([*ranks.values(), 0], np.int64)
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each row of a ragged array. A merged id replaces its first symbol; the others become -1.

        Each pass applies the best merge in every unfinished row, so the longest row's length bounds the pass count.
        """
        symbols = np.append(symbols.astype(np.int64), -1)
        sentinel = len(symbols) - 1
        positions = np.arange(len(symbols))
        next_pos = np.minimum(positions + 1, sentinel)
        prev_pos = positions - 1
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
        merge_keys = self._offers(positions, symbols, next_pos)
        row_bounds = np.column_stack([offsets[:-1], offsets[1:]])
        while len(row_bounds):
            best_keys = np.minimum.reduceat(merge_keys, row_bounds.ravel())[::2]
            row_bounds = row_bounds[best_keys != _NO_MERGE]
            best_keys = best_keys[best_keys != _NO_MERGE]
            left = best_keys & (2**_POSITION_BITS - 1)
            right = next_pos[left]
            symbols[left], symbols[right], merge_keys[right] = (
                self._merged[best_keys >> _POSITION_BITS],
                -1,
                _NO_MERGE,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            changed = np.concatenate([left, prev_pos[left]])
            merge_keys[changed] = self._offers(changed, symbols, next_pos)
        return symbols[:-1]

    def _offers(
        self, positions: np.ndarray, symbols: np.ndarray, next_pos: np.ndarray
    ) -> np.ndarray:
        """Return the priority key for merging each position with the next symbol, or ``_NO_MERGE``.

        The key packs the merge rank in the high bits and the position in the low bits. The lowest key merges first.
        """
        pair_indices = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_pos[positions]]
        )
        return np.where(
            pair_indices < 0,
            _NO_MERGE,
            self._ranks[pair_indices] << _POSITION_BITS | positions,
        )
