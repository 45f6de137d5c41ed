"""Tests for quality rules that filter lines before assessing each document."""

import random

from streetbook.llm import line_rules, queries, queries_sql
from tests.helpers import assert_same_rows, get_final_plan, read_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    run_documents_sql,
    generate_words,
    write_documents,
)

SENTENCE = " ".join(generate_words(random.Random(1), 60)) + "."
MENU = "Home | News | Sport | Weather"


def test_metrics_match_reference_sql_and_predictions_match_labels(spark, sample_dir):
    result = queries.line_quality(spark, sample_dir).toArrow()
    expected = run_documents_sql(sample_dir, queries_sql.TEXT_MEASURES)
    assert_same_rows(result.select(expected.column_names), expected)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    eval_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_metrics_match_reference_sql_on_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(2)
    repetitive_texts = [
        "".join(rng.choices(["a", "b", "A", " ", " ", "\n", "\r", "#"], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        " ".join(generate_words(rng, 5000, "ab")),
    ]
    data_dir = write_documents(
        tmp_path, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    expected = run_documents_sql(data_dir, queries_sql.TEXT_MEASURES)
    assert_same_rows(
        queries.line_quality(spark, data_dir).select(*expected.column_names), expected
    )


def test_hash_collisions_in_long_text_are_not_counted_as_repeats(spark):
    text = " ".join(map(str, range(300_000))) + " 7 8 9."
    assert_same_rows(
        line_rules.assess_quality(documents(spark, [(1, f"0 1 2 {text}")])).select(
            "n_repeat_words"
        ),
        [(6,)],
    )


def test_each_rule_removes_matching_lines(spark):
    lines = [
        MENU,
        SENTENCE,
        "",
        "Read more",
        "no full stop",
        "WIN!! NOW!!",
        "All rights reserved.",
        "«Да.»",
    ]
    row = line_rules.assess_quality(documents(spark, [(1, "\n".join(lines))])).first()
    assert (
        row.n_navigation_lines,
        row.n_punctuation_lines,
        row.n_boilerplate_lines,
    ) == (2, 2, 1)
    assert (row.clean_text, row.kept) == (f"{SENTENCE}\n\n«Да.»", True)


def test_filter_preserves_columns_without_python_udfs_or_shuffle(spark):
    mostly_menu = SENTENCE + "\n" + " | ".join(generate_words(random.Random(3), 50))
    rows = [(1, f"{MENU}\n{SENTENCE}")] * 2 + [
        (None, SENTENCE),
        (2, mostly_menu),
        *enumerate(EDGE_CASE_TEXTS, 3),
    ]
    filtered_df = line_rules.filter_by_quality(documents(spark, rows))
    assert_same_rows(
        filtered_df,
        [
            (doc_id, SENTENCE, *["extra"] * len(CONFLICTING_COLUMNS))
            for doc_id in (1, 1, None)
        ],
    )
    assert not any(
        node in get_final_plan(filtered_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert line_rules.assess_quality(documents(spark, [])).isEmpty()
