"""Language identification for possibly multilingual texts, based on character n-gram likelihoods."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, inline

from streetbook.llm.arrays import (
    binary_array,
    code_points,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    text_slices,
)
from streetbook.llm.execution import (
    TEXT,
    map_batches,
    split_batches,
    text_column,
    unique_column_name,
)
from streetbook.llm.mixtures import (
    WordLikelihoods,
    top_language_confidence,
    select_languages,
)
from streetbook.llm.words import Words, split_words
from streetbook.operators.relational import aggregate

UNDETERMINED = "und"

# N-grams are hashed into a fixed number of buckets, so a model takes 256 KB per language regardless of corpus size.
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
_SMOOTHING = 0.1
# Cap a word's likelihood ratio between languages at 10,000, since any text may contain foreign quotes or names.
_MIN_LIKELIHOOD = 1e-4
# Texts are processed in slices of this many bytes divided by the language count, to bound the likelihood matrix size.
_LIKELIHOOD_BYTES = 16 << 20

_BLANK_NON_LETTERS = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of the n-gram buckets, with one row per language in alphabetical order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty_per_word: float = 0.02

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score, mixture`` for each text."""
        slices = text_slices(texts, _LIKELIHOOD_BYTES // max(len(self.languages), 1))
        return pa.concat_arrays(
            [self._predict_slice(texts[row_slice]) for row_slice in slices]
        )

    def _predict_slice(self, texts: pa.Array) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(self.languages), len(texts)))
        top_lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            likelihoods = self._evidence(
                _split_alphabetic_words(texts.filter(has_letters))
            )
            proportions = select_languages(likelihoods, self.penalty_per_word).astype(
                float
            )
            proportions /= proportions.sum(axis=0)
            shares[:, has_letters], top_lang_indices[has_letters] = (
                proportions,
                proportions.argmax(axis=0),
            )
            scores[has_letters] = proportions.max(axis=0) * top_language_confidence(
                likelihoods, proportions
            )
        row_indices, lang_indices = np.nonzero(shares.T)
        components = pa.StructArray.from_arrays(
            [labels.take(lang_indices), shares[lang_indices, row_indices]],
            ["lang", "share"],
        )
        mixtures = list_array(
            components, lengths_to_offsets(np.count_nonzero(shares, axis=0))
        )
        return pa.StructArray.from_arrays(
            [labels.take(top_lang_indices), scores, mixtures],
            ["lang_pred", "score", "mixture"],
        )

    def _evidence(self, words: Words) -> WordLikelihoods:
        ngrams, offsets = _ngram_buckets(words.vocabulary)
        # Each character is counted once per n-gram order, so average across the orders.
        log_likelihoods = np.array(
            [
                np.add.reduceat(row[ngrams].mean(axis=0), offsets[:-1])
                for row in self.log_probabilities
            ]
        )
        likelihoods = np.exp(
            np.maximum(
                log_likelihoods - log_likelihoods.max(axis=0),
                np.float32(np.log(_MIN_LIKELIHOOD)),
            )
        )
        return WordLikelihoods(likelihoods.take(words.codes, axis=1), words.counts)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the n-gram counts of ``text, lang`` rows. Rows with no language or no letters are ignored.

    Counts are pre-aggregated per task, so a dominant language causes no skew. Duplicate rows are counted each time.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(_BUCKETS)
        )
        for batch in split_batches(batches):
            for language in batch["lang"].unique():
                words = _split_alphabetic_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                ngrams, offsets = _ngram_buckets(words.vocabulary)
                weights = np.bincount(words.codes).repeat(np.diff(offsets))
                counts_by_language[language.as_py()] += sum(
                    np.bincount(buckets, weights, _BUCKETS) for buckets in ngrams
                )
        for language, counts in counts_by_language.items():
            used_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(used_buckets)),
                    "bucket": used_buckets,
                    "uses": counts[used_buckets],
                }
            )

    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text"
    )
    if labelled_docs.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {_MAX_LANGUAGES} languages")
    partial_counts = map_batches(
        labelled_docs, count_ngrams, "lang string, bucket bigint, uses double"
    )
    totals = aggregate(partial_counts, ["lang", "bucket"], uses="sum(uses)").toArrow()
    languages = totals["lang"].unique().sort()
    counts = np.full((len(languages), _BUCKETS), _SMOOTHING)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] += totals["uses"].to_numpy()
    return LanguageModel(
        tuple(languages.to_pylist()),
        np.log(counts / counts.sum(axis=1, keepdims=True), dtype="f4"),
    )


def prediction(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct column with the language prediction, computed from the ``text`` column only.

    ``mixture`` lists the selected languages with their word shares. ``lang_pred`` has the largest share, with ties
    broken alphabetically. ``score`` is that share times the probability that no unselected language fits better.
    Null texts, texts without letters, and all texts if the model is empty get ``und``, 0 and an empty mixture.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return text_column(
        spark, lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`prediction` fields for each ``doc_id, text`` row. Other columns are ignored."""
    return docs.select("doc_id", inline(array(prediction(docs.sparkSession, model))))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows whose top language scores at least ``min_score`` and is in ``wanted``.

    ``wanted`` defaults to all languages in the model.
    """
    prediction_col = unique_column_name(docs, "prediction")
    scored_docs = docs.withColumn(
        prediction_col, explode(array(prediction(docs.sparkSession, model)))
    )
    is_allowed_language = col(prediction_col)["lang_pred"].isin(
        list(model.languages if wanted is None else wanted)
    )
    return scored_docs.filter(
        is_allowed_language & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into words, treating non-letter ASCII characters as whitespace."""
    content, offsets = flatten_bytes(texts)
    return split_words(
        binary_array(_BLANK_NON_LETTERS[content], offsets).view(pa.string())
    )


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 1-, 2- and 3-gram hash buckets of each lowercased character, along with the word offsets."""
    chars, offsets = code_points(pc.utf8_lower(words))
    prev_chars = np.roll(chars, 1)
    next_chars = np.roll(chars, -1)
    prev_chars[offsets[:-1]] = next_chars[offsets[1:] - 1] = 0x20
    hashes = np.zeros_like(chars)
    buckets = np.empty((3, len(chars)), np.intp)
    for order_idx, added_chars in enumerate((chars, prev_chars, next_chars)):
        hashes = (hashes + added_chars) * np.uint32(0x9E3779B1)
        buckets[order_idx] = hashes >> np.uint32(32 - _BUCKET_BITS)
    return buckets, offsets
