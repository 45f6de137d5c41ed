"""Tests for near-duplicate detection against an exact comparison of all documents that share a shingle."""

import random

import numpy as np
import pyarrow as pa
import pytest

from streetbook.llm import queries, queries_sql
from streetbook.llm.components import connected_components
from streetbook.llm.execution import Workspace
from streetbook.llm.minhash import find_duplicate_groups, deduplicate_documents
from streetbook.llm.signatures import shingle_sets, compute_signatures
from tests.helpers import assert_same_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    run_documents_sql,
    generate_words,
    write_documents,
)
from tests.made_up import make_dataframe


def test_near_duplicates_match_reference_sql_on_sample(spark, sample_dir):
    expected = run_documents_sql(sample_dir, queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_finds_all_duplicates_near_threshold_or_with_shared_passage(spark, tmp_path):
    rng = random.Random(1)
    original = generate_words(rng, 100)
    shared_passage = generate_words(rng, 60)
    long_text = generate_words(rng, 3000)
    texts = [replace_random_words(rng, original, rng.randint(2, 4)) for _ in range(150)]
    texts += [
        shared_passage + generate_words(rng, rng.randint(6, 40)) for _ in range(150)
    ]
    texts += [long_text[start : start + 60] for start in range(0, 400, 8)]
    texts += [long_text[2000 : 2000 + size] for size in (7, 8, 14, 20)] + [
        long_text,
        replace_random_words(rng, long_text, 40),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\n",
        "a B",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    data_dir = write_documents(
        tmp_path, [(doc_id, text, None) for doc_id, text in enumerate(texts, -5)]
    )
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        run_documents_sql(data_dir, queries_sql.NEAR_DUPLICATES),
    )


@pytest.mark.parametrize("size", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng = random.Random(size)
    pairs = [
        (words, words[: 4 + size * 3 // 4])
        for words in (generate_words(rng, size + 4) for _ in range(60))
    ]
    signatures = compute_signatures(
        *shingle_sets(
            pa.array([" ".join(words) for pair in pairs for words in pair]), 5
        ),
        200
    )
    assert signatures.all() and np.mean(
        signatures[::2] == signatures[1::2]
    ) == pytest.approx(0.75, abs=0.02)


@pytest.mark.parametrize("task_links", [0, 1000], ids=["by joins", "in one task"])
def test_connected_components_are_labelled_by_min_node_id(spark, task_links):
    path = random.Random(2).sample(range(10, 50), 40)
    edges = [*zip(path, path[1:]), (3, -1), (3, 7)]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            make_dataframe(spark, "a bigint, b bigint", edges),
            len(edges),
            workspace,
            task_links,
        )
        assert_same_rows(
            components_df, [(node, 10) for node in path] + [(-1, -1), (3, -1), (7, -1)]
        )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a b"), (2, "a b"), (2, "a b"), (3, "A b"), (4, None), (5, None)]
    expected = [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows if row[0] != 3
    ]
    assert_same_rows(deduplicate_documents(documents(spark, rows)), expected)
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
