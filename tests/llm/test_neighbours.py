"""Tests for nearest neighbour search against a brute-force baseline."""

from collections import defaultdict

import numpy as np
import pytest

from streetbook.llm import projections, queries
from streetbook.llm.neighbours import SearchConfig, nearest_neighbours
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(32, 24))[rng.integers(32, size=count)] + 0.05 * rng.normal(
        size=(count, 24)
    )


def compute_recall(result_df, vectors, k=20):
    """Validate ranks, scores and ordering, then return recall@k. IDs are indices into ``vectors``."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [
            row.rank for row in sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], abs=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k]) & {row.vec_id for row in rows}
        )
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            queries.similar_embeddings(spark, sample_dir),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.97
    )


def test_recall_across_many_blocks_with_varying_norms_and_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(1500) * np.random.default_rng(2).uniform(
        0.5, 1, size=(1500, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(block_rows=30, block_queries=16, sample_rows=256)
    assert (
        compute_recall(
            nearest_neighbours(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, config
            ),
            vectors,
        )
        >= 0.97
    )


def test_early_termination_skips_most_rows_of_clustered_data(monkeypatch):
    vectors = generate_clustered_vectors(8192)
    comparison_counts = []
    distance_fn = projections._squared_distances
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    monkeypatch.setattr(
        projections,
        "_squared_distances",
        lambda a, b: comparison_counts.append(len(a) * len(b)) or distance_fn(a, b),
    )
    matrix = np.random.default_rng(3).normal(size=(25, 8))
    projection = projections.Projection(
        matrix, 1.0, projections.chi_square_quantile(8, 0.99)
    )
    block = projections.VectorBlock.build(np.arange(8192), vectors, projection)
    result = block.search(
        projections.QueryBatch(np.arange(50), vectors[:50], np.full(50, -np.inf)),
        projection,
        5,
    )
    expected_ids = np.argsort(-vectors[:50] @ vectors.T, axis=1)[:, 1:6]
    assert (result["vec_id"].reshape(50, 5) == expected_ids).mean() > 0.9
    assert sum(comparison_counts) < 0.15 * 50 * 8192


@pytest.mark.parametrize(
    ("degrees", "chance", "value"),
    [(1, 0.95, 3.8415), (8, 0.99, 20.0902), (15, 0.5, 14.3389)],
)
def test_chi_square_quantiles(degrees, chance, value):
    assert projections.chi_square_quantile(degrees, chance) == pytest.approx(
        value, abs=1e-4
    )


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    corpus = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0]),
        (1, [4.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*corpus, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df
    )
    assert_same_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])
    for queries_df, corpus in (
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
    ):
        empty_df = nearest_neighbours(queries_df, corpus)
        assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
