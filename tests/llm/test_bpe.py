"""Tests for tree-concatenation BPE, compared with the reference tokenizer encoding each full text."""

import hashlib
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from streetbook.llm import bpe, queries
from streetbook.llm.vocabulary import Vocabulary
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, tokenizer_path

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Repeated fragments whose encoding can depend on arbitrarily distant context.
_TEXT_FRAGMENTS = [
    "a",
    "ab",
    "the",
    " ",
    "\n",
    "'s",
    "'",
    "!",
    "1",
    "é",
    "̖",
    "́",
    "ᄀ",
    "ᅡ",
    "<|endoftext|>",
    "<|",
    "語",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.builds(
        str.__mul__, st.sampled_from(_TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 70])
    )
).map("".join)


@cache
def loaded(name):
    return Vocabulary.from_file(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def encode_with_reference(name, text):
    return loaded(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(text=EDGE_CASE_TEXT_STRATEGY, leaf_chars=st.sampled_from([5, 50, 100, 300]))
def test_merged_encodings_match_reference_for_any_leaf_size(name, text, leaf_chars):
    encoder = loaded(name)[0].encoder()
    encoded_leaves = [
        bpe.EncodedText(leaf, encoder.encode_one(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    assert bpe.merge_encodings(
        encoded_leaves, encoder
    ).ids.tolist() == encode_with_reference(name, text)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text() | EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_batch_encoding_matches_reference(texts):
    encoded = loaded(TOKENIZER_FILES[0])[0].encoder().encode(pa.array(texts))
    assert encoded.to_pylist() == [
        encode_with_reference(TOKENIZER_FILES[0], text) for text in texts
    ]


def test_merge_reencodes_only_a_small_window_in_text_without_spaces(monkeypatch):
    encoder = loaded(TOKENIZER_FILES[0])[0].encoder()
    text = "thequickbrownfoxjumpsoverlazydogs" * 301
    original_encode = encoder.encode_one
    window_sizes = []
    encoded_leaves = [
        bpe.EncodedText(leaf, original_encode(leaf))
        for leaf in bpe.split_into_leaves(text, 3000)
    ]
    monkeypatch.setattr(
        encoder,
        "encode_one",
        lambda window: window_sizes.append(len(window)) or original_encode(window),
    )
    assert bpe.merge_encodings(
        encoded_leaves, encoder
    ).ids.tolist() == encode_with_reference(TOKENIZER_FILES[0], text)
    assert max(window_sizes) <= 128


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_case_rows(spark, name):
    (vocabulary, tokenizer), duplicate_row = loaded(name), (
        7,
        "Twice the same long row. " * 30,
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (None, "a" * 999),
        (None, "b" * 999),
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary, leaf_chars=100)
    expected = [(doc_id, encode_with_reference(name, text)) for doc_id, text in rows]
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode(col("ids"), vocabulary)),
        [
            (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_handles_empty_input_and_unknown_token_ids(spark):
    vocabulary = loaded(TOKENIZER_FILES[0])[0]
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()
    ids_df = spark.sql("SELECT explode(array(array(0, -1, NULL, 999999), NULL)) AS ids")
    assert_same_rows(ids_df.select(bpe.decode(col("ids"), vocabulary)), [("!",), ("",)])


def test_round_trip_digests_match_reference_on_sample(spark, small_sample_dir):
    def compute_digests(text):
        ids = encode_with_reference(TOKENIZER_FILES[0], text)
        hash_inputs = " ".join(map(str, ids)), loaded(TOKENIZER_FILES[0])[1].decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_rows(small_sample_dir, "documents")
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_sample_dir), expected)
