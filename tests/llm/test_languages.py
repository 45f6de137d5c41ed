"""Tests for language identification on the sample dataset and three synthetic languages."""

import random

import pyarrow as pa
import pytest

from streetbook.llm import languages, queries
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    generate_words,
    table,
    write_documents,
)

ALPHABETS = {"aa": "abcdef", "bb": "defghi", "cc": "абвгде"}


def text(**counts):
    rng = random.Random(str(counts))
    return " ".join(
        word
        for language, count in counts.items()
        for word in generate_words(rng, count, ALPHABETS[language])
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(**{language: 3000}), language) for language in ALPHABETS] + [
        (None, "aa"),
        ("xyz", None),
        ("1", "bb"),
    ]
    return languages.train_language_model(
        table(spark, "text string, lang string", rows)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir, "documents")
    result = queries.language_mixtures(spark, sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert len(result) == len(docs) and all(0 <= row.score <= 1 for row in result)
    assert (
        sum(held_out.get(row["doc_id"]) == row["lang"] for row in docs)
        >= 0.98 * len(held_out)
        > 150
    )
    mislabelled_rows = [
        (row["doc_id"], row["text"], "xx" if row["doc_id"] in held_out else row["lang"])
        for row in docs
    ]
    rerun_df = queries.language_mixtures(
        spark, write_documents(tmp_path, mislabelled_rows)
    )
    assert_same_rows(
        rerun_df.select("doc_id", "lang_pred"),
        [(row.doc_id, row.lang_pred) for row in result],
    )


@pytest.mark.parametrize(
    ("counts", "shares"),
    [
        ({"bb": 40}, {"bb": 1}),
        ({"aa": 700, "cc": 300}, {"aa": 0.7, "cc": 0.3}),
        ({"aa": 200, "bb": 500, "cc": 300}, {"aa": 0.2, "bb": 0.5, "cc": 0.3}),
        ({"aa": 2000, "cc": 2}, {"aa": 1}),
        ({"aa": 20_000, "cc": 30_000}, {"aa": 0.4, "cc": 0.6}),
    ],
    ids=["one", "two", "three", "stray words", "decided by the end"],
)
def test_estimates_language_proportions_and_ignores_noise(model, counts, shares):
    [prediction] = model.predict(pa.array([text(**counts).upper()])).to_pylist()
    assert {
        component["lang"]: component["share"] for component in prediction["mixture"]
    } == pytest.approx(shares, abs=0.02)
    assert prediction["lang_pred"] == max(shares, key=shares.get)


def test_tie_resolves_to_first_language_with_half_score(model):
    tied_model = languages.LanguageModel(("x", "y"), model.log_probabilities[[0, 0]])
    [prediction] = tied_model.predict(pa.array([text(aa=50)])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("x", pytest.approx(0.5))


def test_identifies_and_filters_edge_case_rows(spark, model):
    monolingual = text(cc=30)
    mixed = text(aa=100, bb=100, cc=110)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 — ½ 😀"),
            (None, monolingual),
            (4, monolingual),
            (4, monolingual),
            (5, mixed),
        ],
    )
    assert_same_rows(
        languages.identify_languages(docs_df, model).select("doc_id", "lang_pred"),
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "cc"),
            (4, "cc"),
            (4, "cc"),
            (5, "cc"),
        ],
    )
    filtered_df = languages.filter_by_language(docs_df, model)
    assert_same_rows(
        filtered_df,
        [
            (doc_id, monolingual, *["extra"] * len(CONFLICTING_COLUMNS))
            for doc_id in (None, 4, 4)
        ],
    )
    assert languages.filter_by_language(docs_df, model, wanted=["aa"]).isEmpty()


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = languages.train_language_model(
        table(spark, "text string, lang string", [])
    )
    assert_same_rows(
        languages.identify_languages(documents(spark, [(1, "word")]), untrained_model),
        [(1, "und", 0.0, [])],
    )
    assert languages.identify_languages(documents(spark, []), untrained_model).isEmpty()
