"""Tests for quality scoring with hierarchical empirical Bayes. All sites and texts are synthetic."""

import numpy as np
import pytest

from streetbook.llm import queries
from streetbook.llm.site_quality import estimate_hyperprior, score_quality
from tests.helpers import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, table

PAGES = "doc_id bigint, text string, url string"
LABELS = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(
        docs, labels.filter("doc_id % 3 > 0"), host="source", path="lang"
    )
    held_out = (
        scored.select("doc_id", "kept")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        sum(row.kept == row.quality for row in held_out) >= 0.97 * len(held_out) > 100
    )
    assert queries.document_quality(spark, sample_dir).count() == docs.count()


def test_ranks_identical_texts_by_site_and_shrinks_sparse_sites_toward_prior(spark):
    labels_by_site = {
        "good.example/a": [1] * 38 + [0] * 2,
        "good.example/b": [1] * 36 + [0] * 4,
        "bad.example/a": [0] * 38 + [1] * 2,
        "bad.example/b": [0] * 30 + [1] * 10,
        "sparse.example/a": [0],
        "bad.example/new": [],
        "new.example/a": [],
    }
    rows = [
        (site, label)
        for site, labels in labels_by_site.items()
        for label in [*labels, None]
    ]
    docs = table(
        spark,
        PAGES,
        [
            (n, "The same text.", f"https://{site}/{n}")
            for n, (site, _) in enumerate(rows)
        ],
    )
    scored = score_quality(
        docs, table(spark, LABELS, [(n, label) for n, (_, label) in enumerate(rows)])
    )
    quality = {
        f"{row.host}/{row.path}": row.quality
        for row in scored.collect()
        if rows[row.doc_id][1] is None
    }
    assert (
        quality["bad.example/a"]
        < quality["sparse.example/a"]
        < quality["new.example/a"]
        < quality["good.example/a"]
    )
    assert (
        quality["bad.example/a"]
        < quality["bad.example/new"]
        < quality["bad.example/b"]
        < 0.3
    )
    assert quality["new.example/a"] == pytest.approx(0.53, abs=0.03)


def test_hyperprior_recovers_host_and_path_variance(spark):
    rng, rows = np.random.default_rng(1), []
    for host, host_mean in enumerate(rng.normal(0.5, 0.1, 800)):
        for path_mean in rng.normal(host_mean, 0.05, rng.integers(1, 6)):
            scores = rng.normal(path_mean, 0.2, rng.integers(1, 30))
            rows.append((str(host), len(scores), scores.sum(), scores @ scores))
    prior = estimate_hyperprior(
        table(spark, "host string, n bigint, votes double, squares double", rows)
    )
    assert (prior.mean, prior.host_strength, prior.path_strength) == pytest.approx(
        (0.5, 4, 16), rel=0.15
    )


def test_handles_edge_case_rows_and_missing_labels(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "No id.", "not a url")
    ] * 2
    labels = table(
        spark,
        LABELS,
        [(0, 0), (1, None), (4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (99, 0)],
    )
    scored = score_quality(table(spark, PAGES, rows), labels)
    assert_same_rows(
        scored.selectExpr("doc_id", "host", "quality BETWEEN 0 AND 1"),
        [(n, "", True) for n, *_ in rows],
    )
    assert_same_rows(
        score_quality(table(spark, PAGES, rows[:1]), labels.limit(0)).select("quality"),
        [(0.5,)],
    )
    assert score_quality(table(spark, PAGES, []), labels).isEmpty()
