"""Substring deduplication: remove passages that are exact or near duplicates of a passage in an earlier document.

The tokens are word shingles. Each compact window is joined with the earliest window of the same min-hash, so a passage
in a million documents produces only a million join rows. Where the windows of enough hash functions overlap and match
the same source document, the two excerpts are compared. This resolves most duplicates, but in a large corpus a shingle
often occurs first in an unrelated document. Two more stages handle the remainder: each pair of overlapping windows is
compared with the earlier documents containing both its shingles until it is removed or all have been checked, and text
that is shared under every hash function is deduplicated by exact match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from streetbook.llm.arrays import (
    binary_array,
    interval_coverage,
    flatten_bytes,
    flatten_lists,
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    find_true_runs,
)
from streetbook.llm.cuts import remove_word_spans
from streetbook.llm.execution import (
    TEXT,
    Workspace,
    prefer_hash_joins,
    map_batches,
    map_texts,
    split_batches,
    unique_column_name,
    with_text,
)
from streetbook.llm.run_index import RunIndex
from streetbook.llm.windows import (
    Windows,
    compact_windows,
    intersections,
    join_intervals,
    find_candidate_spans,
    similar_spans_by_row,
)
from streetbook.llm.words import rolling_hashes, shingle_hashes, split_words
from streetbook.operators.relational import aggregate, semi_join, lookup, union_all
from streetbook.runtime import repartition_for_explode

# Growth factor, per pass, of the number of source documents checked for each window pair.
_STRIDE = 32
# A pair's source documents are split into tiles of about this size to spread the join across tasks.
_HOLDERS_PER_TILE = 256
# Approximate block size on each side of the comparison for documents with many candidate sources.
_BLOCK_BYTES, _BLOCK_DOCUMENTS = 2 << 20, 512
_LINKS_AT_ONCE = 1 << 18

_WORD_BYTES = 4
_WINDOWS = "minhash bigint, doc_id bigint, place bigint"
_CANDIDATE = (
    "source_id bigint, start bigint, end bigint, source_start bigint, source_end bigint"
)
_SUSPECTS = (
    "doc_id bigint, digest bigint, words binary, places array<bigint>, shared array<struct<start bigint, end bigint>>, "
    f"candidates array<struct<{_CANDIDATE}>>"
)
_SPANS = "doc_id bigint, digest bigint, start bigint, end bigint, source_id bigint"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    With the defaults, a minimum-length passage at the similarity threshold matches under enough hash functions 95% of
    the time.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 4
    enough_hashes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.width < 2**12:
            raise ValueError(
                "the shortest passage must have between 1 and 4,095 shingles"
            )
        if not 1 <= self.enough_hashes <= self.hashes <= 2**8:
            raise ValueError(
                "there can be at most 256 hash functions, and between one and all of them must agree"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame, settings: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Find and remove the passages in each ``doc_id, text`` row that also occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``removed_words``, the removed ``spans`` (zero-based word positions, end
    exclusive) and the ``source_ids`` that contain them. Words are compared after ASCII lowercasing. No run of
    ``min_words`` input words remains intact in two documents. Duplicates within a single document are kept.

    Null, empty and short texts and rows without an id are returned unchanged. Rows that share an id are treated as one
    document, and all of them are returned. Other columns are ignored.
    """
    result_df, result_col = _with_removal_result(
        docs.select("doc_id", "text"), settings
    )
    return result_df.selectExpr(
        "doc_id",
        f"coalesce({result_col}.cut.text, text) AS text",
        f"coalesce({result_col}.cut.removed_words, 0) AS removed_words",
        f"coalesce({result_col}.cut.spans, array()) AS spans",
        f"coalesce({result_col}.source_ids, array()) AS source_ids",
    )


def remove_duplicate_passages(
    docs: DataFrame, settings: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_duplicate_passages`, keeping all columns.

    Rows whose words were all removed are dropped.
    """
    result_df, result_col = _with_removal_result(docs, settings)
    # A generator evaluates the removal once; a plain column would be recomputed for the filter.
    remaining_text = expr(
        f"explode(IF({result_col}.cut.text = '', array(), array({result_col}.cut.text)))"
    )
    return with_text(
        result_df.withColumn(result_col, remaining_text), coalesce(result_col, "text")
    ).drop(result_col)


def _with_removal_result(
    docs: DataFrame, settings: PassageDedupConfig
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added struct column of ``cut`` and ``source_ids``, along with that column's name."""
    col_name = unique_column_name(docs, "repeats")
    # The spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    duplicates = (
        _find_duplicate_spans(docs, settings)
        .select(struct("*").alias(col_name))
        .hint("shuffle_hash")
    )
    joined = docs.join(
        duplicates,
        expr(f"doc_id = {col_name}.doc_id AND xxhash64({TEXT}) = {col_name}.digest"),
        "left",
    )
    removal = remove_word_spans(
        expr(f"IF({col_name} IS NULL, NULL, {TEXT})"), col(f"{col_name}.spans")
    )
    source_ids = expr(f"sort_array(array_distinct({col_name}.spans.source_id))")
    return (
        joined.withColumn(
            col_name, struct(removal.alias("cut"), source_ids.alias("source_ids"))
        ),
        col_name,
    )


def _find_duplicate_spans(docs: DataFrame, settings: PassageDedupConfig) -> DataFrame:
    """Return ``doc_id, digest, spans`` for the texts that contain duplicate passages. Spans may overlap."""
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text"
    )
    with Workspace(docs.sparkSession) as workspace:
        initial_spans, candidate_docs = _first_pass_spans(texts, settings, workspace)
        extra_spans = [
            stage(candidate_docs, settings, workspace)
            for stage in (_paired_spans, _exact_spans)
        ]
        return workspace.keep(
            _aggregate_spans(union_all([initial_spans, *extra_spans]))
        )


def _first_pass_spans(
    texts: DataFrame, settings: PassageDedupConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Find spans that are similar to a passage in the earliest document sharing their min-hashes.

    Returns the spans, and the candidate documents with those ``spans`` attached.
    """
    with Workspace(texts.sparkSession) as scratch:
        windows = map_texts(
            texts, partial(_compute_windows, settings=settings), _WINDOWS
        )
        matched = texts.join(
            _shared_windows(windows, settings.enough_hashes, scratch), "doc_id"
        )
        find_docs = partial(_find_candidate_docs, settings=settings)
        candidate_docs = scratch.save(
            map_texts(
                matched.withColumn("digest", xxhash64("text")), find_docs, _SUSPECTS
            )
        )
        candidates = candidate_docs.selectExpr(
            "doc_id", "digest", "words", "inline(candidates)"
        )
        spans = workspace.save(_verified_spans(candidates, candidate_docs, settings))
        docs_with_spans = candidate_docs.drop("candidates").join(
            _aggregate_spans(spans), ["doc_id", "digest"], "left"
        )
        return spans, workspace.save(docs_with_spans)


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return aggregate(
        spans, ["doc_id", "digest"], spans="collect_set(struct(start, end, source_id))"
    )


def _shared_windows(windows: DataFrame, enough: int, workspace: Workspace) -> DataFrame:
    """Collect each document's ``windows`` whose min-hash occurs in another document, with its first occurrence."""
    with Workspace(windows.sparkSession) as scratch, prefer_hash_joins(
        windows.sparkSession
    ):
        windows = scratch.save(windows)
        minhash_stats = aggregate(
            windows,
            ["minhash"],
            origin="min(struct(doc_id, place))",
            latest="max(doc_id)",
        )
        sources = minhash_stats.filter("origin.doc_id < latest").selectExpr(
            "minhash",
            "origin.doc_id AS source_id",
            "shiftright(origin.place, 32) AS source_centre",
        )
        shared = lookup(windows, sources, ["minhash"], "inner")
        windows_by_doc = aggregate(
            shared,
            ["doc_id"],
            windows="collect_set(struct(place, source_id, source_centre))",
        )
        return workspace.save(windows_by_doc.filter(f"size(windows) >= {enough}"))


def _verified_spans(
    candidates: DataFrame, sources: DataFrame, settings: PassageDedupConfig
) -> DataFrame:
    """Compare each candidate excerpt with its source excerpt and return the similar regions as word spans."""
    tail_words = settings.shingle_words - 1

    def excerpt_sql(side: str) -> str:
        return f"substring(words, {side}start * {_WORD_BYTES} + 1, ({side}end - {side}start + {tail_words}) * {_WORD_BYTES})"

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "own"):
            candidate, source = (
                _excerpt_shingles(batch[side], settings) for side in ("own", "source")
            )
            rows, starts, ends = similar_spans_by_row(
                *candidate, *source, settings.width, settings.percent
            ).T
            matches = batch.select(["doc_id", "digest", "source_id"]).take(rows)
            shift = batch["start"].to_numpy()[rows]
            columns = [
                matches["doc_id"],
                matches["digest"],
                starts + shift,
                ends + tail_words + shift,
                matches["source_id"],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "digest", "start", "end", "source_id"]
            )

    excerpts = candidates.selectExpr("* EXCEPT (words)", f"{excerpt_sql('')} AS own")
    joined = lookup(
        excerpts,
        sources.selectExpr("doc_id AS source_id", "words"),
        ["source_id"],
        "inner",
    )
    return map_batches(
        joined.selectExpr("* EXCEPT (words)", f"{excerpt_sql('source_')} AS source"),
        verify_candidates,
        _SPANS,
    )


def _paired_spans(
    candidate_docs: DataFrame, settings: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Find spans that are similar to a passage in any earlier document sharing a pair of overlapping windows.

    Pairs with both windows already removed are skipped. Each pass checks more source documents for the unresolved
    pairs, and the last checks all of them. This resolves heavily duplicated passages without an all-pairs comparison.
    Only the first pass produces a row for each source that it checks.
    """
    pairs = _shared_pairs(candidate_docs, settings, workspace)
    in_span = "exists(spans, span -> span.start <= shiftright(place, 32) AND beyond <= span.end)"
    eligible_pairs = (
        pairs.filter("uncut AND turn > 0")
        .join(_candidate_spans(pairs, candidate_docs, settings), "doc_id")
        .filter(in_span)
    )
    with prefer_hash_joins(candidate_docs.sparkSession):
        unresolved, num_unresolved = workspace.save_counted(
            eligible_pairs.drop("spans", "turn", "earliest")
        )
    span_dfs = [candidate_docs.sparkSession.createDataFrame([], _SPANS).limit(0)]
    max_rank = 1
    while num_unresolved:
        max_rank *= _STRIDE
        if max_rank == _STRIDE:
            spans = _spans_by_holder(
                unresolved, pairs, candidate_docs, max_rank, settings
            )
        else:
            candidate_docs = workspace.save(
                _docs_with_unresolved_pairs(unresolved, pairs, candidate_docs, max_rank)
            )
            spans = _spans_by_block(
                unresolved, candidate_docs, max_rank, settings, workspace
            )
        span_dfs.append(
            workspace.save(
                aggregate(
                    spans,
                    ["doc_id", "digest", "start", "end"],
                    source_id="min(source_id)",
                )
            )
        )
        pairs_with_spans = unresolved.filter(f"holders > {max_rank}").join(
            _aggregate_spans(span_dfs[-1]), ["doc_id", "digest"], "left"
        )
        unresolved, num_unresolved = workspace.save_counted(
            pairs_with_spans.filter(f"{in_span} IS NOT TRUE").drop("spans")
        )
    return union_all(span_dfs)


def _spans_by_holder(
    unresolved: DataFrame,
    pairs: DataFrame,
    candidate_docs: DataFrame,
    turns: int,
    settings: PassageDedupConfig,
) -> DataFrame:
    """Compare the excerpts around ``unresolved`` pairs with those in earlier documents ranked up to ``turns``."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _find_candidates(batch, settings.width, enough=1)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(columns.pop("row")), **columns}
            )

    sources = pairs.selectExpr(
        "minhash",
        "doc_id AS source_id",
        "shiftright(place, 32) AS source_centre",
        "turn",
    )
    joined = repartition_for_explode(
        _earlier_holders(unresolved, sources, turns), "doc_id", "source_id"
    )
    matched = aggregate(
        joined,
        ["doc_id", "source_id"],
        windows="collect_set(struct(place, source_id, source_centre))",
    )
    candidates = map_batches(
        matched, generate_candidates, f"doc_id bigint, {_CANDIDATE}"
    )
    candidates_with_words = lookup(
        candidates,
        candidate_docs.select("doc_id", "digest", "words"),
        ["doc_id"],
        "inner",
    )
    return _verified_spans(candidates_with_words, candidate_docs, settings)


def _docs_with_unresolved_pairs(
    unresolved: DataFrame, pairs: DataFrame, candidate_docs: DataFrame, turns: int
) -> DataFrame:
    """Return the documents containing an unresolved pair, with the ``pairs`` for which their rank is at most ``turns``.

    ``family`` is the earliest document containing any of their unresolved pairs, so related documents usually share it.
    """
    occurrences = semi_join(pairs, unresolved.select("minhash").distinct(), ["minhash"])
    eligible_pairs_sql = (
        f"collect_set(IF(turn <= {turns}, struct(minhash, place, turn), NULL))"
    )
    pairs_by_doc = aggregate(
        occurrences, ["doc_id"], pairs=eligible_pairs_sql, family="min(earliest)"
    )
    return lookup(
        candidate_docs.select("doc_id", "digest", "words"),
        pairs_by_doc,
        ["doc_id"],
        "inner",
    )


def _spans_by_block(
    unresolved: DataFrame,
    docs: DataFrame,
    turns: int,
    settings: PassageDedupConfig,
    workspace: Workspace,
) -> DataFrame:
    """Like :func:`_spans_by_holder`, but for frequent pairs. Each span is returned with its earliest source per block.

    Each source document is assigned to one block of its ``family``, and each probe document is shuffled once to every
    block containing one of its pairs. A block's probe documents are salted into buckets (``lot``), so task memory is
    independent of family size. Near duplicates just below the threshold must still all be compared, but only at the
    endpoints of their shared runs.
    """
    num_buckets_sql = f"1 + sum(greatest(length(words), {_BLOCK_BYTES // _BLOCK_DOCUMENTS})) DIV {_BLOCK_BYTES}"
    eligible_docs = docs.filter("size(pairs) > 0")
    source_docs = lookup(
        eligible_docs,
        aggregate(eligible_docs, ["family"], blocks=num_buckets_sql),
        ["family"],
        "inner",
    ).selectExpr(
        "doc_id",
        "words",
        "pairs",
        "xxhash64(family, pmod(xxhash64(doc_id, family), blocks)) AS block",
    )
    source_docs = workspace.save(source_docs)
    source_pairs = source_docs.selectExpr("doc_id", "block", "inline(pairs)")
    blocks = aggregate(
        source_pairs, ["minhash", "block"], source_id="min(doc_id)", turn="min(turn)"
    )
    joined = _earlier_holders(unresolved, blocks, turns)
    probe_pairs = aggregate(
        joined, ["doc_id", "block"], pairs="collect_set(struct(minhash, place))"
    )
    probe_docs = workspace.save(
        lookup(
            probe_pairs, docs.select("doc_id", "digest", "words"), ["doc_id"], "inner"
        )
    )
    bucket_counts = aggregate(probe_docs, ["block"], lots=num_buckets_sql)

    def group_by_salted_block(df: DataFrame, salt_sql: str) -> GroupedData:
        salted = lookup(df, bucket_counts, ["block"], "inner").selectExpr(
            "* EXCEPT (lots)", f"{salt_sql} AS lot"
        )
        return repartition_for_explode(salted, "block", "lot").groupBy("block", "lot")

    def compare_block(probes: pa.Table, block: pa.Table) -> pa.Table:
        return _block_spans(probes, block.sort_by("doc_id"), settings)

    probe_groups = group_by_salted_block(
        probe_docs, "pmod(xxhash64(doc_id, block), lots)"
    )
    return probe_groups.cogroup(
        group_by_salted_block(source_docs, "explode(sequence(0, lots - 1))")
    ).applyInArrow(compare_block, _SPANS)


def _block_spans(
    probes: pa.Table, block: pa.Table, settings: PassageDedupConfig
) -> pa.Table:
    """Find each probe document's spans that match an earlier document in ``block``, which must be sorted by id."""
    index = RunIndex(*_excerpt_shingles(block["words"].combine_chunks(), settings))
    shingles, offsets = _excerpt_shingles(probes["words"].combine_chunks(), settings)
    spans = [np.zeros((4, 0), np.int64)]
    for probe_row, candidates in _block_candidates(probes, block, settings.width):
        probe_shingles = shingles[offsets[probe_row] : offsets[probe_row + 1]]
        bounds = (
            np.array([candidates[f"{side}start"], candidates[f"{side}end"]])
            for side in ("", "source_")
        )
        matches = index.similar_stretches(
            probe_shingles,
            candidates["source_id"],
            *bounds,
            settings.width,
            settings.percent,
        )
        sources, starts, ends = matches[matches[:, 0].argsort()].T
        _, earliest = np.unique(starts << 32 | ends, return_index=True)
        spans.append(
            np.array([np.full(len(starts), probe_row), starts, ends, sources])[
                :, earliest
            ]
        )
    rows, starts, ends, sources = np.concatenate(spans, axis=1)
    columns = {
        "start": starts,
        "end": ends + settings.shingle_words - 1,
        "source_id": block["doc_id"].take(sources),
    }
    return pa.table(
        {name: probes[name].take(rows) for name in ("doc_id", "digest")} | columns
    )


def _block_candidates(
    probes: pa.Table, block: pa.Table, width: int
) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """Yield a probe's row index and the candidate spans around the pairs it shares with earlier rows of ``block``."""
    (probe_pairs, probe_offsets), (source_pairs, source_offsets) = (
        flatten_lists(side["pairs"].combine_chunks()) for side in (probes, block)
    )
    minhashes = np.concatenate(
        [side.field("minhash").to_numpy() for side in (probe_pairs, source_pairs)]
    )
    probe_keys, source_keys = np.split(
        np.unique(minhashes, return_inverse=True)[1] << 32, [len(probe_pairs)]
    )
    windows = _unpack_windows(probe_pairs.field("place"), probe_offsets)
    sources = _unpack_windows(source_pairs.field("place"), source_offsets)
    order = np.lexsort((sources.centre, source_keys | sources.row))
    source_keys = (source_keys | sources.row)[order]
    sources = sources.take(order)
    # When a pair repeats within a source document, only its first and last occurrences determine the excerpt.
    is_boundary = (np.diff(source_keys, prepend=-1) != 0) | (
        np.diff(source_keys, append=-1) != 0
    )
    source_keys = source_keys[is_boundary]
    sources = sources.take(is_boundary)
    for probe_row, num_earlier in enumerate(
        block["doc_id"].to_numpy().searchsorted(probes["doc_id"].to_numpy())
    ):
        pair_idx = np.arange(*probe_offsets[probe_row : probe_row + 2])
        for start, end in pairwise(
            [*range(0, num_earlier, 1 + _LINKS_AT_ONCE // len(pair_idx)), num_earlier]
        ):
            low = source_keys.searchsorted(probe_keys[pair_idx] | start)
            high = source_keys.searchsorted(probe_keys[pair_idx] | end)
            matches = sources.take(concat_ranges(low, high - low))
            if len(matches.row):
                yield probe_row, join_intervals(
                    windows.take(pair_idx.repeat(high - low)),
                    matches.row,
                    matches.centre,
                    width,
                    1,
                )


def _earlier_holders(pairs: DataFrame, holders: DataFrame, turns: int) -> DataFrame:
    """Join each pair to its earlier sources ranked up to ``turns``, salting the join key by tile to avoid skew."""
    tiles_sql = (
        f"explode(sequence(0, least(holders, {turns}) DIV {_HOLDERS_PER_TILE})) AS tile"
    )
    probes = repartition_for_explode(
        pairs.selectExpr("minhash", "doc_id", "place", tiles_sql), "minhash", "tile"
    )
    sources = holders.filter(f"turn <= {turns}").selectExpr(
        "*", f"turn DIV {_HOLDERS_PER_TILE} AS tile"
    )
    joined = probes.join(sources.hint("merge"), ["minhash", "tile"]).filter(
        "source_id < doc_id"
    )
    return joined.drop("tile", "turn")


def _shared_pairs(
    candidate_docs: DataFrame, settings: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Find ``uncut`` pairs of overlapping windows seen in earlier documents, plus those occurrences, removed or not.

    ``turn`` is an approximate rank: 0 for the ``earliest`` document, and otherwise hashed uniformly between 1 and the
    occurrence count (``holders``). An exact ranking would shuffle all occurrences of a frequent pair into one task.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            words, offsets = _word_hashes(batch["words"])
            overlaps, later_centres = intersections(
                _unpack_windows(*flatten_lists(batch["places"]))
            )
            centres = (
                np.column_stack([overlaps.centre, later_centres])
                + offsets[overlaps.row, None]
            )
            shingles = rolling_hashes(words, settings.shingle_words)[centres.ravel()]
            columns = {
                "minhash": rolling_hashes(shingles, 2)[::2].view(np.int64),
                "doc_id": batch["doc_id"].take(overlaps.row),
                "place": _pack_windows(overlaps),
                "beyond": later_centres + settings.shingle_words,
                "uncut": ~_span_mask(
                    batch["spans"], offsets, settings.shingle_words - 1
                )[centres].all(axis=1),
            }
            yield pa.record_batch(columns)

    with Workspace(candidate_docs.sparkSession) as scratch, prefer_hash_joins(
        candidate_docs.sparkSession
    ):
        pairs = scratch.save(
            map_batches(
                candidate_docs.drop("shared"),
                generate_pairs,
                f"{_WINDOWS}, beyond bigint, uncut boolean",
            )
        )
        pair_stats = aggregate(
            pairs,
            ["minhash"],
            holders="count(*)",
            earliest="min(doc_id)",
            latest="max(IF(uncut, doc_id, NULL))",
        )
        shared = lookup(
            pairs,
            scratch.save(pair_stats.filter("earliest < latest")),
            ["minhash"],
            "inner",
        )
        rank_sql = f"IF(doc_id = earliest, 0, 1 + pmod(xxhash64(doc_id), {2**24}) * holders DIV {2**24}) AS turn"
        return workspace.save(
            shared.filter("doc_id <= latest").selectExpr("* EXCEPT (latest)", rank_sql)
        )


def _candidate_spans(
    pairs: DataFrame, candidate_docs: DataFrame, settings: PassageDedupConfig
) -> DataFrame:
    """Return ``doc_id, digest, spans`` for regions near the pairs with enough shingles seen in any earlier documents.

    Outside these regions no single source can reach the threshold, so documents that only share a line too short to
    remove are never compared. Documents with no ``uncut`` pair in common with an earlier one are used only as sources.
    """
    # Excerpts extend two widths beyond their windows, and the source of an abridged copy needs more.
    margin = 3 * settings.width

    def extract_nearby_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            shingles, offsets = shingle_hashes(
                *_word_hashes(batch["words"]), settings.shingle_words
            )
            centres, centre_offsets = flatten_lists(batch["centres"])
            doc_starts, doc_ends = (
                bounds[offsets_to_row_indices(centre_offsets)]
                for bounds in (offsets[:-1], offsets[1:])
            )
            starts, ends = (
                np.clip(doc_starts + centres.to_numpy() + delta, doc_starts, doc_ends)
                for delta in (-margin, margin)
            )
            positions = np.flatnonzero(interval_coverage(starts, ends, len(shingles)))
            rows = offsets.searchsorted(positions, "right") - 1
            occurrences = {
                "doc_id": batch["doc_id"].take(rows),
                "start": positions - offsets[rows],
            }
            yield pa.record_batch(
                {"shingle": shingles[positions].view(np.int64), **occurrences}
            )

    def compute_span_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            flat_starts, offsets = flatten_lists(batch["starts"])
            starts_by_row = np.split(flat_starts.to_numpy(), offsets[1:-1])
            spans_by_row = [
                find_candidate_spans(
                    np.unique(starts), settings.width, settings.percent
                )
                for starts in starts_by_row
            ]
            starts, ends = np.concatenate(spans_by_row).T
            rows = np.arange(len(batch)).repeat(list(map(len, spans_by_row)))
            spans = _struct_lists(
                len(batch),
                row=rows,
                start=starts,
                end=ends + settings.shingle_words - 1,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans}).take(
                np.unique(rows)
            )

    centres_by_doc = aggregate(
        pairs,
        ["doc_id"],
        centres="collect_set(shiftright(place, 32))",
        asks="any(uncut AND turn > 0)",
    )
    docs_with_centres = lookup(
        candidate_docs.select("doc_id", "words"), centres_by_doc, ["doc_id"], "inner"
    )
    shingles, probe_shingles = (
        map_batches(
            docs, extract_nearby_shingles, "shingle bigint, doc_id bigint, start bigint"
        )
        for docs in (docs_with_centres, docs_with_centres.filter("asks"))
    )
    sources = aggregate(
        shingles, ["shingle"], earliest="min(doc_id)", latest="max(doc_id)"
    ).filter("earliest < latest")
    duplicates = lookup(probe_shingles, sources, ["shingle"], "inner").filter(
        "earliest < doc_id"
    )
    starts_by_doc = aggregate(duplicates, ["doc_id"], starts="collect_list(start)")
    eligible_docs = starts_by_doc.filter(
        f"100L * size(starts) >= {settings.percent * settings.width}"
    )
    candidate_spans = map_batches(
        eligible_docs,
        compute_span_bounds,
        "doc_id bigint, spans array<struct<start bigint, end bigint>>",
    )
    return candidate_spans.join(candidate_docs.select("doc_id", "digest"), "doc_id")


def _exact_spans(
    candidate_docs: DataFrame, settings: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Find runs of ``min_words`` words that ``spans`` leave intact in multiple documents, excluding the earliest."""
    runs = _remaining_runs(candidate_docs, settings, workspace)
    sources = aggregate(
        runs, ["run"], source_id="min(doc_id)", latest="max(doc_id)"
    ).filter("source_id < latest")
    duplicates = lookup(runs, sources, ["run"], "inner").filter("source_id < doc_id")
    return duplicates.selectExpr(
        "doc_id", "digest", "start", f"start + {settings.min_words} AS end", "source_id"
    )


def _remaining_runs(
    candidate_docs: DataFrame, settings: PassageDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id, digest, start, run`` for intact runs sharing an anchor with an intact run in another document.

    A run's anchor is the minimum hash of its half-length substrings. Identical runs have the same anchor, as do most
    adjacent runs, which are shuffled as a single row. An original whose duplicates have all been removed is therefore
    never exploded into one row per word.
    """
    half_length = settings.min_words // 2

    def group_runs_by_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            words, offsets = _word_hashes(batch["words"])
            is_removed = _span_mask(batch["spans"], offsets, settings.min_words - 1)
            starts = np.flatnonzero(_span_mask(batch["shared"], offsets) & ~is_removed)
            rows = offsets.searchsorted(starts, "right") - 1
            half_hashes = rolling_hashes(words, settings.min_words - half_length)
            hashes = rolling_hashes(
                half_hashes[np.column_stack([starts, starts + half_length]).ravel()], 2
            )[::2].astype(np.int64)
            anchors = reduce(
                np.minimum,
                (half_hashes[step:][starts] for step in range(half_length + 1)),
            ).view(np.int64)
            group_starts = np.flatnonzero(
                (np.diff(starts + rows, prepend=-2) > 1)
                | (np.diff(anchors, prepend=0) != 0)
            )
            columns = {
                **{
                    name: batch[name].take(rows[group_starts])
                    for name in ("doc_id", "digest")
                },
                "first": starts[group_starts] - offsets[rows[group_starts]],
                "anchor": anchors[group_starts],
                "runs": list_array(hashes, np.append(group_starts, len(starts))),
            }
            yield pa.record_batch(columns)

    fully_removed = f"exists(spans, span -> (span.end - span.start) * {_WORD_BYTES} = length(words))"
    eligible_docs = candidate_docs.filter(
        f"size(shared) > 0 AND {fully_removed} IS NOT TRUE"
    ).drop("places")
    schema = (
        "doc_id bigint, digest bigint, first bigint, anchor bigint, runs array<bigint>"
    )
    with Workspace(candidate_docs.sparkSession) as scratch:
        run_groups = scratch.save(
            map_batches(eligible_docs, group_runs_by_anchor, schema)
        )
        shared_anchors = aggregate(
            run_groups, ["anchor"], several="min(doc_id) < max(doc_id)"
        ).filter("several")
        runs = semi_join(run_groups, shared_anchors, ["anchor"]).selectExpr(
            "*", "posexplode(runs) AS (step, run)"
        )
        return workspace.save(
            runs.selectExpr("doc_id", "digest", "first + step AS start", "run")
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words.hashes().astype("<u4"), words.offsets


def _word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_bytes(packed)
    return content.view("<u4"), offsets // _WORD_BYTES


def _excerpt_shingles(
    excerpts: pa.Array, settings: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*_word_hashes(excerpts), settings.shingle_words)


def _compute_windows(batch: pa.RecordBatch, settings: PassageDedupConfig) -> dict:
    shingles, offsets = shingle_hashes(
        *_tokenize(batch["text"]), settings.shingle_words
    )
    minhashes, windows = compact_windows(
        shingles, offsets, settings.width, settings.hashes
    )
    packed_windows = _pack_windows(windows, function=minhashes & 0xFF)
    return {
        "minhash": minhashes,
        "doc_id": batch["doc_id"].take(windows.row),
        "place": packed_windows,
    }


def _pack_windows(windows: Windows, function: np.ndarray | int = 0) -> np.ndarray:
    """Bit-pack each window into one integer to reduce shuffle size, as windows are by far the most numerous rows.

    The value encodes the centre, the window's backward offsets and the hash function index. The index is included
    because identical windows from two hash functions count twice.
    """
    _, centre, first, last = windows
    return centre << 32 | (centre - first) << 20 | (centre - last) << 8 | function


def _unpack_windows(places: pa.Array, offsets: np.ndarray) -> Windows:
    packed = places.to_numpy()
    centre = packed >> 32
    return Windows(
        offsets_to_row_indices(offsets),
        centre,
        centre - (packed >> 20 & 0xFFF),
        centre - (packed >> 8 & 0xFFF),
    )


def _find_candidates(
    batch: pa.RecordBatch, width: int, enough: int
) -> dict[str, np.ndarray]:
    """Find spans where at least ``enough`` of a document's ``windows`` overlap and match the same earlier document."""
    flat_windows, offsets = flatten_lists(batch["windows"])
    windows = _unpack_windows(flat_windows.field("place"), offsets)
    source_ids, source_centres = (
        flat_windows.field(name).to_numpy() for name in ("source_id", "source_centre")
    )
    is_later = source_ids < batch["doc_id"].to_numpy()[windows.row]
    return join_intervals(
        windows.take(is_later),
        source_ids[is_later],
        source_centres[is_later],
        width,
        enough,
    )


def _find_candidate_docs(batch: pa.RecordBatch, settings: PassageDedupConfig) -> dict:
    """Select the texts in which enough shared windows overlap.

    Returns their words, windows and candidates, and the start positions ``shared`` under every hash function.
    """
    words, offsets = _tokenize(batch["text"])
    flat_windows, window_offsets = flatten_lists(batch["windows"])
    windows = _unpack_windows(flat_windows.field("place"), window_offsets)
    # Windows can be out of bounds only when multiple texts share an id.
    windows = windows.take(
        windows.last + settings.min_words <= np.diff(offsets)[windows.row]
    )
    coverage = interval_coverage(
        offsets[windows.row] + windows.first,
        offsets[windows.row] + windows.last + 1,
        len(words),
    )
    starts, ends = find_true_runs(coverage >= settings.hashes).T
    rows = offsets.searchsorted(starts, "right") - 1
    columns = {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "words": binary_array(words, offsets),
        "places": list_array(
            _pack_windows(windows), windows.row.searchsorted(np.arange(len(batch) + 1))
        ),
        "shared": _struct_lists(
            len(batch), row=rows, start=starts - offsets[rows], end=ends - offsets[rows]
        ),
        "candidates": _struct_lists(
            len(batch),
            **_find_candidates(batch, settings.width, settings.enough_hashes),
        ),
    }
    candidate_rows = np.unique(
        offsets.searchsorted(
            find_true_runs(coverage >= settings.enough_hashes)[:, 0], "right"
        )
        - 1
    )
    return {name: column.take(candidate_rows) for name, column in columns.items()}


def _struct_lists(num_rows: int, row: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(structs, row.searchsorted(np.arange(num_rows + 1)))


def _span_mask(
    spans: pa.ListArray, offsets: np.ndarray, trim_end: int = 0
) -> np.ndarray:
    """Return a boolean mask of the words in a batch that fall within one of their text's spans."""
    flat_spans, span_offsets = flatten_lists(spans)
    shift = offsets[offsets_to_row_indices(span_offsets)]
    starts, ends = (
        pc.struct_field(flat_spans, name).to_numpy() + shift
        for name in ("start", "end")
    )
    return interval_coverage(starts, ends - trim_end, offsets[-1]) > 0
