"""Tests for cost-balanced sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetbook.llm import queries
from streetbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    place_pieces,
    pack_documents,
)
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, tokenizer_path


def encode_with_eos(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encoded]


def sum_contiguous_spans(spans):
    """Sum ``(key, start, length)`` span lengths by key, asserting each key's spans are contiguous from zero."""
    totals = Counter()
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


def test_assigns_piece_to_lowest_cost_sequence_rather_than_shortest():
    placements = place_pieces(
        [4, 10, 4, 4, 1], PackingConfig(capacity=16, attention_parity=1)
    )
    actual = [(p.piece, p.sequence, p.offset) for p in placements]
    assert actual == [(1, 0, 0), (0, 1, 0), (2, 1, 4), (3, 1, 8), (4, 1, 12)]


@settings(deadline=None, derandomize=True, database=None)
@given(lengths=st.lists(st.integers(1, 16), min_size=1))
def test_places_every_token_once_in_minimum_number_of_sequences(lengths):
    placements = list(place_pieces(lengths, PackingConfig(capacity=16)))
    assert sum_contiguous_spans(
        (p.piece, p.skipped, p.length) for p in placements
    ) == dict(enumerate(lengths))
    sequence_lengths = sum_contiguous_spans(
        (p.sequence, p.offset, p.length) for p in placements
    )
    assert max(sequence_lengths.values()) <= 16 and len(sequence_lengths) == -(
        -sum(lengths) // 16
    )


def test_sequence_costs_are_balanced():
    rng = random.Random(1)
    config = PackingConfig(attention_parity=1024)
    costs = defaultdict(float)
    for placement in place_pieces([rng.randint(1, 1500) for _ in range(2000)], config):
        costs[placement.sequence] += config.cost(placement.length)
    assert np.std(list(costs.values())) < 0.02 * np.mean(list(costs.values()))


def test_packed_pieces_cover_sample_documents_with_minimal_padding(
    spark, small_sample_dir
):
    docs = read_rows(small_sample_dir, "documents")
    pieces = queries.packed_pieces(spark, small_sample_dir).collect()
    ids_by_doc = dict(
        zip(
            (row["doc_id"] for row in docs),
            encode_with_eos(row["text"] for row in docs),
        )
    )
    assert sum_contiguous_spans((p.doc_id, p.start, p.length) for p in pieces) == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for p in pieces:
        assert (p.ids_crc32, p.doc_tokens) == (
            zlib.crc32(ids_by_doc[p.doc_id][p.start :][: p.length]),
            len(ids_by_doc[p.doc_id]),
        )
    sequence_lengths = sum_contiguous_spans(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert (
        max(sequence_lengths.values()) <= 4096
        and 4096 * len(sequence_lengths) - sequence_lengths.total() < 4096
    )


def test_packs_edge_case_rows_across_shards_regardless_of_input_order(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "a repeated row"),
        (50, "a repeated row"),
    ]
    vocabulary = queries.corpus_vocabulary()
    config = PackingConfig(capacity=24, shard_pieces=30)
    pad_id = 2**32 - 1
    pieces_df = pack_documents(documents(spark, rows), vocabulary, 2, config)
    assert_same_rows(
        pieces_df, pack_documents(documents(spark, rows[::-1]), vocabulary, 2, config)
    )
    token_counts = Counter()
    for sequence in assemble_sequences(pieces_df, pad_id, config).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        n_tokens = sum(sequence.lengths)
        assert (
            len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 24)
            and (ids[n_tokens:] == pad_id).all()
        )
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        np.concatenate(encode_with_eos(text for _, text in rows))
    )
    assert pack_documents(documents(spark, []), vocabulary, 2).isEmpty()
