"""Ragged arrays: one flat array of values, and offsets such that row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the half-open ``start, end`` bounds of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def interval_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    start_counts, end_counts = (
        np.bincount(np.minimum(bounds, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row as raw bytes, which Spark transfers without per-element processing."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array. A null list becomes an empty row."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of an Arrow string array, which must not contain nulls."""
    joined = flatten_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def text_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``slice_bytes`` and at most a few thousand rows. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (
        lengths_to_offsets(np.maximum(sizes, slice_bytes // _SLICE_ROWS))[:-1]
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser. Each seed defines a different bijection."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
