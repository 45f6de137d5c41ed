"""Document quality scoring with hierarchical empirical Bayes.

A classifier provides the evidence for each text, and other documents on the same site provide the prior: path means
vary around their host's mean quality, and host means around the corpus mean. The variance at each level is estimated
from grouped sums, and determines how far a path or host with few documents is shrunk towards its parent level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetbook.llm.arrays import list_array
from streetbook.llm.execution import TEXT, Workspace, map_texts
from streetbook.llm.text_classifier import FEATURE_COUNT, TextClassifier, text_features
from streetbook.operators.relational import aggregate, lookup

# SQL expressions that extract the host and the top-level directory from the `url` column.
URL_HOST = "lower(try_parse_url(url, 'HOST'))"
URL_PATH = "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/', 1)"

# Clamp the prior so that the text score can override it, even on a completely uniform site.
_PRIOR_LIMITS = (0.01, 0.99)
# Bounds on prior strength, as a document pseudo-count. The upper bound represents no variance between sites.
_STRENGTH_LIMITS = (1.0, 1e9)


@dataclass(frozen=True)
class Hyperprior:
    """The corpus mean quality, and the strengths of the priors on hosts and paths as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = URL_HOST,
    path: str = URL_PATH,
    training_rows: int = 100_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Score the quality of each ``doc_id, text`` row. ``host`` and ``path`` are SQL expressions over ``docs``.

    ``labels`` holds ``doc_id, quality`` (1 or 0) for a subset of documents. The classifier is fitted on at most
    ``training_rows`` of them, sampled by a hash of the id; site statistics use all documents. Returns
    ``doc_id, host, path``, the classifier's ``text_score``, the ``host_prior`` from the host's other paths, the
    ``site_prior`` that also includes the path's other documents, the posterior ``quality``, and a ``kept`` flag for
    ``quality >= threshold``.

    A null text, host or path is treated as ``''``. Null labels are ignored, and multiple labels for one id are
    averaged. With no labels, every score is 0.5. Each input row produces one output row. Other columns are ignored.
    """
    site_docs_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"coalesce(string({host}), '') AS host",
        f"coalesce(string({path}), '') AS path",
        f"{TEXT} AS text",
    )
    features_df = map_texts(
        site_docs_df,
        _extract_features,
        "doc_id bigint, host string, path string, features array<float>",
    )
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS quality"
    ).filter("quality IN (0, 1)")
    mean_labels_df = aggregate(valid_labels_df, ["doc_id"], label="avg(quality)")
    with Workspace(docs.sparkSession) as workspace:
        examples_df = workspace.save(lookup(features_df, mean_labels_df, ["doc_id"]))
        classifier = _fit_classifier(examples_df, training_rows)
        predictions_df = examples_df.selectExpr(
            "doc_id",
            "host",
            "path",
            "label",
            f"{classifier.log_odds('features')} AS odds",
        )
        predictions_df = predictions_df.selectExpr(
            "*", f"coalesce(label, {_sigmoid('odds')}) AS vote"
        )
        sums_df = aggregate(
            predictions_df,
            ["host", "path"],
            n="count(*)",
            votes="sum(vote)",
            squares="sum(vote * vote)",
        )
        path_stats_df = workspace.save(sums_df)
        site_prior = "(strength * host_prior + votes - vote) / (strength + n - 1)"
        clamped_prior = (
            f"least(greatest({site_prior}, {_PRIOR_LIMITS[0]}D), {_PRIOR_LIMITS[1]}D)"
        )
        scored_df = lookup(
            predictions_df,
            _add_path_priors(path_stats_df, estimate_hyperprior(path_stats_df)),
            ["host", "path"],
        ).selectExpr(
            "doc_id",
            "host",
            "path",
            f"{_sigmoid('odds')} AS text_score",
            "host_prior",
            f"{site_prior} AS site_prior",
            f"{_sigmoid(f'odds - {_logit(f'{classifier.base_rate}D')} + {_logit(clamped_prior)}')} AS quality",
        )
        return workspace.keep(
            scored_df.selectExpr("*", f"quality >= {threshold}D AS kept")
        )


def estimate_hyperprior(path_stats_df: DataFrame) -> Hyperprior:
    """Estimate the hyperprior from host, path and document variance components (nested ANOVA, method of moments).

    ``path_stats_df`` has ``host``, the document count ``n``, and the sum (``votes``) and sum of squares (``squares``)
    of the per-document scores.
    """
    host_stats_df = aggregate(
        path_stats_df.selectExpr(
            "host", "double(n) AS size", "votes AS total", "squares AS raw"
        ),
        ["host"],
        n="sum(size)",
        votes="sum(total)",
        squares="sum(raw)",
        paths="count(*)",
        by_path="sum(total * total / size)",
        sizes="sum(size * size)",
    )
    sum_exprs = (
        "n",
        "votes",
        "squares",
        "1",
        "paths",
        "by_path",
        "votes * votes / n",
        "sizes",
        "sizes / n",
        "n * n",
    )
    (
        n,
        score_sum,
        sum_sq,
        host_count,
        path_count,
        path_sum_sq,
        host_sum_sq,
        path_sizes_sq,
        path_weight,
        host_sizes_sq,
    ) = host_stats_df.selectExpr(*(f"sum({expr})" for expr in sum_exprs)).first()
    if not n:
        return Hyperprior(0.5, _STRENGTH_LIMITS[1], _STRENGTH_LIMITS[1])
    mean = score_sum / n
    within_var = (
        _mean_square(sum_sq - path_sum_sq, n - path_count)
        if n > path_count
        else mean * (1 - mean)
    )
    path_var = _mean_square(
        path_sum_sq - host_sum_sq - (path_count - host_count) * within_var,
        n - path_weight,
    )
    explained = (host_count - 1) * within_var + (
        path_weight - path_sizes_sq / n
    ) * path_var
    host_var = _mean_square(
        host_sum_sq - score_sum * mean - explained, n - host_sizes_sq / n
    )
    strengths = [
        within_var / between_var if between_var else np.inf
        for between_var in (host_var, path_var)
    ]
    return Hyperprior(mean, *np.clip(strengths, *_STRENGTH_LIMITS).tolist())


def _add_path_priors(path_stats_df: DataFrame, prior: Hyperprior) -> DataFrame:
    """Add each path's leave-one-out prior, from the corpus mean and the host's other paths, and its pseudo-count."""
    # A path's weight saturates: however many documents it has, it carries limited information about its host.
    weighted_df = path_stats_df.selectExpr(
        "*", f"1 / (1 / n + 1 / {prior.path_strength}D) AS weight"
    )
    host_stats_df = aggregate(
        weighted_df,
        ["host"],
        weights="sum(weight)",
        weighed_votes="sum(weight * votes / n)",
    )
    leave_one_out_weight = f"({prior.host_strength}D + weights - weight)"
    return lookup(weighted_df, host_stats_df, ["host"]).selectExpr(
        "host",
        "path",
        "n",
        "votes",
        f"({prior.host_strength * prior.mean}D + weighed_votes - weight * votes / n) / {leave_one_out_weight} AS host_prior",
        f"1 / (1 / {leave_one_out_weight} + 1 / {prior.path_strength}D) AS strength",
    )


def _fit_classifier(examples_df: DataFrame, training_rows: int) -> TextClassifier:
    labelled_df = examples_df.filter("label IS NOT NULL").selectExpr(
        "xxhash64(doc_id) AS draw", "features", "label"
    )
    sample = labelled_df.orderBy("draw", "features").limit(training_rows).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return TextClassifier.fit(
        features.reshape(-1, FEATURE_COUNT), sample["label"].to_numpy()
    )


def _extract_features(batch: pa.RecordBatch) -> dict:
    features = text_features(batch["text"]).astype(np.float32).ravel()
    key_columns = {name: batch[name] for name in ("doc_id", "host", "path")}
    return {
        **key_columns,
        "features": list_array(features, np.arange(len(batch) + 1) * FEATURE_COUNT),
    }


def _mean_square(sum_sq: float, degrees_of_freedom: float) -> float:
    return max(sum_sq / degrees_of_freedom, 0.0) if degrees_of_freedom > 1e-9 else 0.0


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _logit(probability: str) -> str:
    return f"ln({probability} / (1 - {probability}))"
