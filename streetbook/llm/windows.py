"""Compact windows over token sequences, their interval join, and similar-span search between two excerpts.

The Cartesian tree of a sequence of hashes has the minimum hash at its root and the spans on either side as its
subtrees. All subsequences that lie within a node's span and contain its token have that token's hash as their
min-hash, so one *compact window* represents them all (Peng, Wang and Deng, 2023). A sequence of ``n`` tokens has only
about ``2n / width`` nodes whose span is at least ``width`` tokens long.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from streetbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
    find_true_runs,
)
from streetbook.llm.words import isin_sorted

# Break ties between equal hashes with an invertible hash of the position, keeping the tree shallow for repetitive text.
_TIE_BREAK_FACTOR = 0x9E3779B1
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Windows(NamedTuple):
    """Compact windows: in ``row``, subsequences starting in ``[first, last]`` have their min-hash at ``centre``."""

    row: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray) -> Windows:
        """Select windows by index array or boolean mask."""
        return Windows(*(column[indexer] for column in self))


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, hashes: int
) -> tuple[np.ndarray, Windows]:
    """Return the min-hashes and windows of all ``width``-token subsequences, for each of ``hashes`` hash functions.

    The lowest byte of a min-hash holds the index of its hash function.
    """
    tie_breakers = (
        np.arange(len(tokens)) - offsets[offsets_to_row_indices(offsets)]
    ).astype(np.uint64) * np.uint64(_TIE_BREAK_FACTOR) & _LOW_32_BITS_MASK
    results = []
    ranks = np.zeros(len(tokens) + 1, np.uint64)
    for hash_index, multiplier in enumerate(
        splitmix64(np.arange(hashes, dtype=np.uint64)) | np.uint64(1)
    ):
        np.multiply(tokens, multiplier, out=ranks[:-1])
        ranks &= ~_LOW_32_BITS_MASK
        ranks[:-1] |= tie_breakers
        for row, left, centre, right in _cartesian_levels(ranks, offsets, width):
            positions = (
                centre,
                np.maximum(left, centre - width + 1),
                np.minimum(centre, right - width),
            )
            minhashes = (tokens[centre] * multiplier).view(
                np.int64
            ) & ~0xFF | hash_index
            results.append(
                [minhashes, row, *(position - offsets[row] for position in positions)]
            )
    keys, *columns = (
        np.concatenate(results, axis=1) if results else np.zeros((5, 0), np.int64)
    )
    return keys, Windows(*columns)


def _cartesian_levels(
    ranks: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Traverse the Cartesian trees of all rows, level by level.

    Yields ``row, left, centre, right`` of the nodes that span at least ``width`` tokens. ``right`` is exclusive.
    """
    row = np.arange(len(offsets) - 1)
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    while (is_wide := spans[:, 1] - spans[:, 0] >= width).any():
        row, spans = row[is_wide], spans[is_wide]
        min_ranks = np.minimum.reduceat(ranks, spans.ravel())[::2]
        centre = offsets[row] + (
            min_ranks * np.uint64(pow(_TIE_BREAK_FACTOR, -1, 2**32)) & _LOW_32_BITS_MASK
        ).astype(np.int64)
        left, right = spans.T
        yield row, left, centre, right
        row = row.repeat(2)
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)


def intersections(windows: Windows) -> tuple[Windows, np.ndarray]:
    """Intersect windows that have different centres.

    Returns the overlaps as windows at the earlier centres, along with the later centres. Each overlap starts where
    one of its windows starts, so there is less than one overlap per window and hash function.
    """
    row, centre, first, last = windows.take(np.lexsort((windows.first, windows.row)))
    next_indices = np.arange(1, len(row) + 1)
    counts = (row << 32 | first).searchsorted(row << 32 | last, "right") - next_indices
    pairs = np.array(
        [(next_indices - 1).repeat(counts), concat_ranges(next_indices, counts)]
    )
    pairs = pairs[:, centre[pairs[0]] != centre[pairs[1]]]
    earlier, later = np.sort(centre[pairs], axis=0)
    return (
        Windows(row[pairs[0]], earlier, first[pairs[1]], last[pairs].min(axis=0)),
        later,
    )


def join_intervals(
    windows: Windows,
    source: np.ndarray,
    source_centre: np.ndarray,
    width: int,
    min_collisions: int,
) -> dict[str, np.ndarray]:
    """Find the spans in which some subsequence has at least ``min_collisions`` min-hash collisions with one source.

    Windows from the same hash function never overlap, so the overlap depth is the number of colliding functions.
    Returns ``row`` in ascending order, ``source_id``, and the token ranges ``start, end`` and
    ``source_start, source_end``.
    """
    order = np.lexsort((windows.first, source, windows.row))
    row, centre, first, last, source, source_centre = (
        column[order] for column in (*windows, source, source_centre)
    )
    is_group_start = np.ones(len(row), bool)
    is_group_start[1:] = (
        (row[1:] != row[:-1])
        | (source[1:] != source[:-1])
        | (np.diff(first) > 3 * width)
    )
    group_starts = np.flatnonzero(is_group_start)
    group_key = np.cumsum(is_group_start) << 32
    depth = np.arange(1, len(row) + 1) - np.sort(group_key + last).searchsorted(
        group_key + first
    )
    spans = {"row": row[group_starts], "source_id": source[group_starts]}
    for prefix, centres in (("", centre), ("source_", source_centre)):
        spans[f"{prefix}start"] = np.maximum(
            np.minimum.reduceat(centres, group_starts) - 2 * width, 0
        )
        spans[f"{prefix}end"] = np.maximum.reduceat(centres, group_starts) + 2 * width
    is_candidate = np.maximum.reduceat(depth, group_starts) >= min_collisions
    return {name: column[is_candidate] for name, column in spans.items()}


def similar_stretches(
    query: np.ndarray, source: np.ndarray, width: int, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield ``start, end`` of the ``query`` spans with at least ``percent`` Jaccard similarity to a ``source`` slice.

    A span has at least ``width`` tokens, and its first and last tokens occur in the matching slice. At least
    ``percent`` of its tokens occur in the source, even when counting duplicates. Spans may overlap, but none is
    contained in another.
    """
    if len(query) < width or not len(source):
        return
    if np.array_equal(query, source):
        yield 0, len(query)
        return
    is_shared = isin_sorted(query, np.sort(source))
    positions = np.flatnonzero(is_shared)
    if 100 * len(positions) < percent * width or not len(
        find_candidate_spans(positions, width, percent)
    ):
        return
    distinct, token_ids = np.unique(
        np.concatenate([query, source]), return_inverse=True
    )
    query, source = token_ids[: len(query)], token_ids[len(query) :]
    if (
        len(distinct) == len(token_ids) - len(positions)
        and np.bincount(query).max() == 1
    ):
        source_positions = np.flatnonzero(
            np.bincount(query, minlength=len(query) + len(source))[source]
        )
        # Fast path: with no repeated or reordered tokens, a span's best slice is the one between its endpoints.
        if np.array_equal(query[positions], source[source_positions]):
            scores = (100 + percent) * np.arange(len(positions)) - percent * (
                positions + source_positions
            )
            yield from map(
                tuple, find_longest_spans(positions, scores, width, percent).tolist()
            )
            return
    gains = 100 * is_shared - percent
    prefix_sums = lengths_to_offsets(gains)
    ends = np.flatnonzero(_divergence_mask(query, source)) + 1
    query_previous = _previous_occurrences(query)
    source_previous = _previous_occurrences(source)
    min_source_only, max_source_only = _count_source_only_before(
        query, source, source_previous
    )
    for start in np.flatnonzero(_divergence_mask(query[::-1], source[::-1])[::-1]):
        candidates = ends[
            (ends >= start + width) & (prefix_sums[ends] >= prefix_sums[start])
        ]
        if len(candidates):
            # Distinct shared tokens must offset a span's unmatched tokens and source-only tokens between its endpoints.
            distinct_scores = (
                gains[start : candidates[-1]]
                * (query_previous[start : candidates[-1]] < start)
            ).cumsum()
            source_only_between = np.maximum(
                min_source_only[candidates - 1] - max_source_only[start],
                min_source_only[start] - max_source_only[candidates - 1],
            )
            candidates = candidates[
                distinct_scores[candidates - start - 1]
                >= percent * np.maximum(source_only_between, 0)
            ]
        while len(candidates):
            end, candidates = candidates[-1], candidates[:-1]
            is_similar, shortfall = _search_slices(
                query[start:end], source, source_previous, percent
            )
            if is_similar:
                yield int(start), int(end)
                ends = ends[ends > end]
                break
            # Each distinct token dropped from the span reduces the shortfall by at most `percent`.
            distinct_counts = lengths_to_offsets(query_previous[start:end] < start)
            candidates = candidates[
                percent * (distinct_counts[-1] - distinct_counts[candidates - start])
                >= shortfall
            ]
        if not len(ends):
            return


def similar_spans_by_row(
    query: np.ndarray,
    query_offsets: np.ndarray,
    source: np.ndarray,
    source_offsets: np.ndarray,
    width: int,
    percent: int,
) -> np.ndarray:
    """Compute :func:`similar_stretches` for a batch of sequence pairs, returning ``row, start, end``.

    Pairs with no repeated or reordered tokens, which covers most near-duplicates, are compared in one vectorized sweep.
    """
    rows = np.concatenate(
        [offsets_to_row_indices(query_offsets), offsets_to_row_indices(source_offsets)]
    )
    needs_search = np.zeros(len(query_offsets) - 1, bool)
    tokens = (
        np.concatenate([query, source])
        + splitmix64(np.arange(len(needs_search), dtype=np.uint64))[rows]
    )
    order = _argsort_hashes(tokens)
    duplicates = np.flatnonzero(np.diff(tokens[order]) == 0)
    earlier = np.minimum(order[duplicates], order[duplicates + 1])
    later = np.maximum(order[duplicates], order[duplicates + 1])
    needs_search[
        rows[
            earlier[
                (earlier >= len(query))
                | (later < len(query))
                | (np.diff(duplicates, prepend=-2) == 1)
            ]
        ]
    ] = True
    source_positions = np.zeros(len(tokens), np.int64)
    source_positions[earlier] = later
    positions = np.flatnonzero((source_positions > 0) & ~needs_search[rows])
    needs_search[rows[positions[1:][np.diff(source_positions[positions]) < 0]]] = True
    positions = positions[~needs_search[rows[positions]]]
    # The penalty between rows exceeds the maximum total gain, so no span can cross a row boundary.
    match_scores = np.arange(len(positions)) - len(tokens) * rows[positions].astype(
        np.int64
    )
    spans = find_longest_spans(
        positions,
        (100 + percent) * match_scores
        - percent * (positions + source_positions[positions]),
        width,
        percent,
    )
    span_rows = rows[spans[:, 0]]
    search_results = [
        (row, *span)
        for row in np.flatnonzero(needs_search)
        for span in similar_stretches(
            query[slice(*query_offsets[row : row + 2])],
            source[slice(*source_offsets[row : row + 2])],
            width,
            percent,
        )
    ]
    sweep_results = np.column_stack([span_rows, spans - query_offsets[span_rows, None]])
    return np.concatenate(
        [sweep_results, np.array(search_results, np.int64).reshape(-1, 3)]
    )


def find_candidate_spans(positions: np.ndarray, width: int, percent: int) -> np.ndarray:
    """Return ``start, end`` of the longest spans that could be similar, given the sorted positions of shared tokens."""
    return find_longest_spans(
        positions, 100 * np.arange(len(positions)) - percent * positions, width, percent
    )


def find_longest_spans(
    positions: np.ndarray, scores: np.ndarray, width: int, percent: int
) -> np.ndarray:
    """Return the longest spans between shared tokens over which the running score drops by at most one token's gain."""
    suffix_max = np.maximum.accumulate(scores[::-1])
    ends = positions[::-1][suffix_max.searchsorted(scores - (100 - percent))] + 1
    is_maximal = ends - positions >= width
    is_maximal[1:] &= ends[1:] > np.maximum.accumulate(ends)[:-1]
    return np.column_stack([positions[is_maximal], ends[is_maximal]])


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``hashes``.

    Presorting with positions packed into the low bits is much faster than a direct argsort, and leaves few hashes out
    of order.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return approx_order[hashes[approx_order].argsort(kind="stable")]


def _divergence_mask(query: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Flag the ``query`` tokens that occur somewhere in ``source`` with a different successor. Token ids start at 0.

    Only these are candidate span ends: after any other token, both span and slice can grow without losing similarity.
    """
    next_tokens = np.append(source[1:], -1)
    successors = np.full(len(query) + len(source), -2)
    successors[source] = next_tokens
    successors[source[successors[source] != next_tokens]] = -1
    return (successors[query] != -2) & (successors[query] != np.append(query[1:], -2))


def _previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the position of each token's previous occurrence, or -1 if there is none."""
    order = tokens.argsort(kind="stable")
    previous = np.full(len(tokens), -1)
    is_repeat = tokens[order[1:]] == tokens[order[:-1]]
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


def _count_source_only_before(
    query: np.ndarray, source: np.ndarray, source_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct source-only tokens before each query token's first and last occurrence in ``source``."""
    in_query, min_counts, max_counts = np.zeros((3, len(query) + len(source)), np.int64)
    in_query[query], is_first = 1, source_previous < 0
    source_only_counts = np.cumsum(is_first & (in_query[source] == 0))
    min_counts[source[is_first]] = source_only_counts[is_first]
    np.maximum.at(max_counts, source, source_only_counts)
    return min_counts[query], max_counts[query]


def _search_slices(
    span: np.ndarray, source: np.ndarray, source_previous: np.ndarray, percent: int
) -> tuple[bool, int]:
    """Search for a source slice of any length that is similar to ``span`` and contains its first and last tokens.

    Returns whether one exists, and the minimum shortfall (``percent * union - 100 * intersection``) over all slices.
    A single pass bounds the shortfall for all slices, exactly if the source has no repeated tokens. Exact set sizes
    are computed only for the start positions that the bound cannot prune.
    """
    in_span = np.zeros(max(span.max(), source.max()) + 1, bool)
    in_span[span] = True
    is_shared = in_span[source]
    min_score = percent * np.count_nonzero(in_span)
    gains = np.where(is_shared, 100, -percent)
    prefix_sums = lengths_to_offsets(gains * (is_shared | (source_previous < 0)))
    starts = find_true_runs(is_shared)[:, 0]
    upper_bounds = (
        np.maximum.accumulate(prefix_sums[::-1])[::-1][starts] - prefix_sums[starts]
    )
    for i in np.flatnonzero(upper_bounds >= min_score):
        start = starts[i]
        scores = np.cumsum(gains[start:] * (source_previous[start:] < start))
        upper_bounds[i] = scores.max()
        if upper_bounds[i] >= min_score:
            longest_slice = source[
                start : start + np.flatnonzero(scores >= min_score)[-1] + 1
            ]
            if span[0] in longest_slice and span[-1] in longest_slice:
                return True, 0
    return False, min_score - upper_bounds.max()
