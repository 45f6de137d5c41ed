"""Compare one token sequence against many, using the boundaries of matching runs instead of individual tokens."""

from __future__ import annotations

import numpy as np

from streetbook.llm.arrays import (
    interval_coverage,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from streetbook.llm.windows import find_longest_spans, similar_spans_by_row
from streetbook.llm.words import isin_sorted

_POSITION_MASK = 2**32 - 1
_TOKENS_PER_BATCH = 1 << 19


class RunIndex:
    """An index of token sequences, sorted by (token, predecessor) and by (token, successor).

    A matching run ends where a token has different neighbours in the query and the source, so all sequences in which
    the run continues can be skipped as one range. Only the first occurrence of a token in each sequence is matched,
    which keeps the runs disjoint.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._tokens = tokens
        self._offsets = offsets
        self._rows = offsets_to_row_indices(offsets)
        self._vocabulary, token_ids = np.unique(tokens, return_inverse=True)
        is_repeat = np.ones(len(tokens), bool)
        is_repeat[np.unique(self._rows << 32 | token_ids, return_index=True)[1]] = False
        self._repeats = lengths_to_offsets(is_repeat)
        token_ids = np.where(is_repeat, 0, token_ids + 1)
        self._sides = {}
        for step in (-1, 1):
            keys = token_ids << 32 | _shift(token_ids, step) * (
                _shift(self._rows, step) == self._rows
            )
            order = keys.argsort()
            self._sides[step] = keys[order], order

    def similar_stretches(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        query_bounds: np.ndarray,
        source_bounds: np.ndarray,
        width: int,
        percent: int,
    ) -> np.ndarray:
        """Return ``row, start, end`` of the spans of ``query`` that are similar to the indexed ``rows``.

        ``query_bounds`` and ``source_bounds`` select the ranges to compare. Each holds an array of starts and an array
        of ends, which may exceed the sequence length. Each pair of ranges produces the same spans as
        :func:`streetbook.llm.windows.similar_stretches`, with positions relative to ``query``.
        """
        query_bounds = np.minimum(query_bounds, len(query))
        source_bounds = np.minimum(
            source_bounds + self._offsets[rows], self._offsets[rows + 1]
        )
        covered = np.flatnonzero(interval_coverage(*query_bounds, len(query)))
        token_counts = np.zeros(len(query), np.int64)
        _, first_indices, counts = np.unique(
            query[covered], return_index=True, return_counts=True
        )
        token_counts[covered[first_indices]] = counts
        start_keys, end_keys, source_starts = self._shared_runs(
            query, covered[first_indices]
        )
        prefix_sums = lengths_to_offsets(token_counts)
        match_counts = np.bincount(
            start_keys >> 32,
            prefix_sums[(end_keys & _POSITION_MASK) + 1]
            - prefix_sums[start_keys & _POSITION_MASK],
            len(self._offsets),
        )
        is_candidate = 100 * match_counts[rows] >= percent * width
        rows = rows[is_candidate]
        query_bounds = query_bounds[:, is_candidate]
        source_bounds = source_bounds[:, is_candidate]
        runs = _clip_runs(
            start_keys, end_keys, source_starts, rows, query_bounds, source_bounds
        )
        pair, first, _, shift = runs
        (needs_search,) = (
            np.diff(
                lengths_to_offsets(token_counts == 0)[query_bounds]
                + self._repeats[source_bounds],
                axis=0,
            )
            > 0
        )
        needs_search[pair[1:][(np.diff(pair) == 0) & (np.diff(first + shift) < 0)]] = (
            True
        )
        results = [
            _sweep_similar_spans(
                runs[:, ~needs_search[pair]],
                len(query) + len(self._tokens),
                width,
                percent,
            )
        ]
        if len(search_pairs := np.flatnonzero(needs_search)):
            num_batches = (
                1
                + np.diff((query_bounds + source_bounds)[:, search_pairs], axis=0).sum()
                // _TOKENS_PER_BATCH
            )
            for batch in filter(len, np.array_split(search_pairs, num_batches)):
                sequences = *_slice_tokens(
                    query, query_bounds[:, batch]
                ), *_slice_tokens(self._tokens, source_bounds[:, batch])
                batch_rows, *bounds = similar_spans_by_row(*sequences, width, percent).T
                results.append(
                    np.column_stack(
                        [
                            batch[batch_rows],
                            *(bounds + query_bounds[0, batch[batch_rows]]),
                        ]
                    )
                )
        spans = np.concatenate(results)
        return np.column_stack([rows[spans[:, 0]], spans[:, 1:]])

    def _shared_runs(
        self, query: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted start keys, end keys and source starts of the runs matching ``query`` at ``positions``."""
        positions, token_ids = positions[
            isin_sorted(query[positions], self._vocabulary)
        ], np.zeros(len(query), np.int64)
        token_ids[positions] = self._vocabulary.searchsorted(query[positions]) + 1
        (start_keys, source_starts), (end_keys, _) = (
            self._run_ends(token_ids, positions, step) for step in (-1, 1)
        )
        order = start_keys.argsort()
        return start_keys[order], np.sort(end_keys), source_starts[order]

    def _run_ends(
        self, token_ids: np.ndarray, positions: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return run boundaries in direction ``step``, as packed (row, query position) keys and source positions."""
        keys, order = self._sides[step]
        token = token_ids[positions] << 32
        neighbour = _shift(token_ids, step)[positions]
        continuation_key = token | np.where(neighbour, neighbour, _POSITION_MASK)
        bounds = np.column_stack(
            [token, continuation_key, continuation_key + 1, token + _POSITION_MASK + 1]
        )
        low, high = keys.searchsorted(bounds).reshape(-1, 2).T
        source_positions = order[concat_ranges(low, high - low)]
        return (
            self._rows[source_positions] << 32 | positions.repeat(2).repeat(high - low),
            source_positions,
        )


def _clip_runs(
    start_keys: np.ndarray,
    end_keys: np.ndarray,
    source_starts: np.ndarray,
    rows: np.ndarray,
    query_bounds: np.ndarray,
    source_bounds: np.ndarray,
) -> np.ndarray:
    """Clip runs to each pair's query and source bounds, returning ``pair, first, last, shift``."""
    low = end_keys.searchsorted(rows << 32 | query_bounds[0])
    counts = start_keys.searchsorted(rows << 32 | query_bounds[1]) - low
    pair = np.arange(len(rows)).repeat(counts)
    runs = concat_ranges(low, counts)
    first = start_keys[runs] & _POSITION_MASK
    last = end_keys[runs] & _POSITION_MASK
    shift = source_starts[runs] - first
    first = np.maximum(
        first, np.maximum(query_bounds[0][pair], source_bounds[0][pair] - shift)
    )
    last = np.minimum(
        last, np.minimum(query_bounds[1][pair], source_bounds[1][pair] - shift) - 1
    )
    return np.array([pair, first, last, shift])[:, first <= last]


def _sweep_similar_spans(
    runs: np.ndarray, total_tokens: int, width: int, percent: int
) -> np.ndarray:
    """Return ``pair, start, end`` of the similar spans, given runs that have the same order in query and source.

    ``total_tokens`` is the combined length of all sequences. The score never decreases within a run, so only the
    run's endpoints are scored.
    """
    pair, first, last, shift = runs
    positions = np.array([first, last])
    match_offsets = lengths_to_offsets(last - first + 1)
    # The penalty between pairs exceeds the maximum total gain, so no span can cross a pair boundary.
    match_scores = (
        np.array([match_offsets[:-1], match_offsets[1:] - 1]) - 4 * total_tokens * pair
    )
    scores = (100 + percent) * match_scores - percent * (2 * positions + shift)
    spans = find_longest_spans(
        (pair << 32 | positions).T.ravel(), scores.T.ravel(), width, percent
    )
    return np.column_stack([spans[:, 0] >> 32, spans & _POSITION_MASK])


def _slice_tokens(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = bounds
    return tokens[concat_ranges(starts, ends - starts)], lengths_to_offsets(
        ends - starts
    )


def _shift(values: np.ndarray, step: int) -> np.ndarray:
    """Return each element's previous (``step=-1``) or next (``step=1``) value, padding with 0."""
    return np.concatenate([[0], values, [0]])[1 + step :][: len(values)]
