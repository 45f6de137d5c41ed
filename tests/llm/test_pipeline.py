"""End-to-end tests from documents to sequences, using synthetic documents that target each pipeline stage."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from streetbook.llm.queries import read_table
from tests.helpers import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_words,
    tokenizer_path,
    write_documents,
)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    latin = generate_words(rng, 300)
    other_latin = generate_words(rng, 200)
    cyrillic = generate_words(rng, 300, "абвгд")
    greek = generate_words(rng, 300, "αβγδε")
    corpus = {
        1: (latin, "aa"),
        2: (cyrillic, "bb"),
        3: (greek, "cc"),
        4: (latin[100:160] + other_latin, None),
        5: (replace_random_words(rng, latin, 2), "aa"),
        6: (
            generate_words(rng, 30)
            + generate_words(rng, 30, "абвгд")
            + generate_words(rng, 30, "αβγδε"),
            None,
        ),
        7: ([f"{word}###" for word in other_latin], "aa"),
    }
    rows = [
        (doc_id, f"Home | Search\n{' '.join(words)}.", lang)
        for doc_id, (words, lang) in corpus.items()
    ]
    data_dir = write_documents(
        tmp_path,
        rows
        + [(doc_id, text, "aa") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)],
    )
    docs = read_table(spark, data_dir, "documents")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}.parquet")
        docs = read_table(spark, data_dir, name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 2, 3, 4, 5],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
    ]
    expected_texts = [
        " ".join(words) + "." for words in (latin, cyrillic, greek, other_latin)
    ]
    assert_same_rows(
        docs.select("text", "n_chars"), [(text, len(text)) for text in expected_texts]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.pack_sequences(spark, docs, data_dir),
    )


def test_stored_sequences_contain_token_ids_of_retained_documents(store, tmp_path):
    text = " ".join(generate_words(random.Random(2), 100)) + "."
    data_dir = write_documents(
        tmp_path, [(1, text, "aa"), (2, text, "aa"), (3, None, "aa")]
    )
    counts = corpus_pipeline.prepare_corpus(store, data_dir, "first")
    assert counts == {
        "quality_rules": 2,
        "language_id": 2,
        "near_dedup": 1,
        "substring_dedup": 1,
        "sequences": 1,
    }
    token_ids = [
        *Tokenizer.from_file(tokenizer_path())
        .encode(text, add_special_tokens=False)
        .ids,
        2,
    ]
    sequence = store.read("sequences").first()
    assert sequence.lengths == [len(token_ids)]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == token_ids + [0] * (
        4096 - len(token_ids)
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).isEmpty()
