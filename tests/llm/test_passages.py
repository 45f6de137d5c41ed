"""Tests for substring deduplication, checked against a brute-force lookup of every 50-word n-gram."""

import random
from itertools import combinations

import numpy as np

from streetbook.llm import passages as operator
from streetbook.llm import queries
from streetbook.llm.arrays import lengths_to_offsets
from streetbook.llm.execution import Workspace, prefer_hash_joins
from streetbook.llm.passages import (
    PassageDedupConfig,
    _earlier_holders,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from streetbook.llm.run_index import RunIndex
from streetbook.llm.windows import (
    compact_windows,
    intersections,
    similar_stretches,
    similar_spans_by_row,
)
from streetbook.operators.relational import lookup
from streetbook.runtime import session_setting
from tests.helpers import assert_same_rows, read_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
)


def runs(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def assert_deduplicated(texts, result):
    """Assert that no 50-gram remains in two documents, other text is intact, and removed spans mostly match sources."""
    words = {doc_id: text.encode().lower().split() for doc_id, text in texts.items()}
    doc_id_by_ngram = {}
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        doc_words, removed = words[row.doc_id], {
            pos for start, end in row.spans for pos in range(start, end)
        }
        assert row.text.encode().lower().split() == [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ]
        assert row.removed_words == len(removed) and all(
            source_id < row.doc_id for source_id in row.source_ids
        )
        for start, ngram in enumerate(runs(doc_words, 50)):
            assert (
                removed.issuperset(range(start, start + 50))
                or doc_id_by_ngram.setdefault(ngram, row.doc_id) == row.doc_id
            )
        source_shingles = {
            shingle
            for source_id in row.source_ids
            for shingle in runs(words[source_id], 5)
        }
        for start, end in row.spans:
            assert (
                end - start >= 50
                and np.mean(
                    [
                        shingle in source_shingles
                        for shingle in runs(doc_words[start:end], 5)
                    ]
                )
                >= 0.75
            )


def find_duplicate_spans(spark, passages):
    """Pad each passage with 30 unique words per side and return the duplicate spans and source IDs by document."""
    texts = {}
    for doc_id, words in passages.items():
        padding = [f"{doc_id}.{pos}" for pos in range(60)]
        texts[doc_id] = " ".join([*padding[:30], *words, *padding[30:]])
    result = find_duplicate_passages(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, result)
    return {
        row.doc_id: (list(map(tuple, row.spans)), row.source_ids)
        for row in result
        if row.spans
    }


def test_windows_cover_each_subsequence_once_per_hash_function_with_ties():
    rng = np.random.default_rng(1)
    pool = rng.integers(2**63, size=300, dtype=np.uint64)
    tokens = np.concatenate([pool, pool[:3], pool[100:200], pool[:1].repeat(500)])
    offsets = np.array([0, 300, 303, 403, 903])
    keys, windows = compact_windows(tokens, offsets, width=10, hashes=3)
    signatures = {}
    for key, row, centre, first, last in zip(keys, *windows):
        for start in range(first, last + 1):
            assert start <= centre < start + 10
            signatures.setdefault((row, start), []).append(key)
    assert len(signatures) == 291 + 91 + 491 and {
        len(signature) for signature in signatures.values()
    } == {3}
    assert all(
        signatures[2, start] == signatures[0, 100 + start] for start in range(91)
    )
    assert len(keys) < 3 * 2.2 * len(tokens) / 11


def test_intersections_returns_all_overlaps_of_windows_with_different_centres():
    tokens = np.random.default_rng(2).integers(2**63, size=200, dtype=np.uint64)
    _, windows = compact_windows(
        tokens, np.array([0, 120, 125, 200]), width=10, hashes=3
    )
    window_rows = list(zip(*windows))
    expected = [
        (row, centre, max(first, other_first), min(last, other_last), other_centre)
        for row, centre, first, last in window_rows
        for other_row, other_centre, other_first, other_last in window_rows
        if row == other_row
        and centre < other_centre
        and max(first, other_first) <= min(last, other_last)
    ]
    overlaps, later_centres = intersections(windows)
    assert sorted(zip(*overlaps, later_centres)) == sorted(expected)
    assert len(expected) < 3 * len(window_rows)


def test_similar_stretches_matches_brute_force():
    rng = random.Random(7)
    for _ in range(400):
        vocab_size = rng.choice([5, 15, 1000])
        source = rng.choices(range(vocab_size), k=rng.randint(8, 26))
        target = list(source)
        for _ in range(rng.randint(1, 4)):
            pos = rng.randint(0, len(target))
            copy_start = rng.randrange(len(source))
            inserted = rng.choice(
                [
                    [],
                    source[copy_start : copy_start + 5],
                    rng.choices(range(2 * vocab_size), k=rng.randint(1, 5)),
                ]
            )
            target[pos : pos + rng.randint(0, 5)] = inserted
        slices = {
            frozenset(source[lo:hi])
            for lo, hi in combinations(range(len(source) + 1), 2)
        }
        similar = [
            (start, end)
            for start, end in combinations(range(len(target) + 1), 2)
            if len(span := target[start:end]) >= 8
            and 4 * sum(token in source for token in span) >= 3 * len(span)
            and any(
                4 * len(s & {*span}) >= 3 * len(s | {*span})
                for s in slices
                if {span[0], span[-1]} <= s
            )
        ]
        maximal = [
            (start, end)
            for start, end in similar
            if sum(a <= start and end <= b for a, b in similar) == 1
        ]
        assert (
            list(
                similar_stretches(
                    np.array(target, np.uint64), np.array(source, np.uint64), 8, 75
                )
            )
            == maximal
        )


def find_similar_spans_by_row(pairs):
    sides = [
        (np.concatenate(side), lengths_to_offsets(np.array(list(map(len, side)))))
        for side in zip(*pairs)
    ]
    return sorted(
        map(tuple, similar_spans_by_row(*sides[0], *sides[1], 8, 75).tolist())
    )


def test_batched_comparison_matches_pairwise_comparison():
    rng, pairs = random.Random(11), []
    for _ in range(2000):
        source = rng.choices(range(rng.choice([5, 50, 10**6])), k=rng.randint(0, 40))
        target = list(source)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(target))
            copy_start = rng.randint(0, len(source))
            inserted = rng.choice(
                [
                    [],
                    source[copy_start : copy_start + 5],
                    rng.choices(range(10**6), k=rng.randint(1, 5)),
                ]
            )
            target[pos : pos + rng.randint(0, 5)] = inserted
        rotation = rng.choice([0, 0, 0, 9])
        pairs.append(
            (
                np.array(target[rotation:] + target[:rotation], np.uint64),
                np.array(source, np.uint64),
            )
        )
    for batch in (
        pairs,
        *([pair] for pair in pairs[:300]),
        [(np.zeros(0, np.uint64),) * 2],
    ):
        expected = [
            (row, *span)
            for row, pair in enumerate(batch)
            for span in similar_stretches(*pair, 8, 75)
        ]
        assert find_similar_spans_by_row(batch) == expected


def test_order_preserving_near_duplicates_skip_pairwise_comparison(monkeypatch):
    monkeypatch.delattr("streetbook.llm.windows.similar_stretches")
    source = np.arange(20, dtype=np.uint64)
    assert find_similar_spans_by_row([(np.delete(source, 10), source)] * 3) == [
        (row, 0, 19) for row in range(3)
    ]


def test_skips_slice_search_when_span_endpoints_are_too_far_apart_in_source(
    monkeypatch,
):
    monkeypatch.delattr("streetbook.llm.windows._search_slices")
    source = np.array([*range(600), 599], np.uint64)
    assert list(similar_stretches(source[source % 12 < 6], source, 8, 75)) == []


def test_run_index_matches_per_excerpt_comparison():
    rng, match_count = random.Random(12), 0

    def apply_random_edits(tokens):
        tokens = list(tokens)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(tokens))
            copy_start = rng.randint(0, len(tokens))
            inserted = rng.choice(
                [
                    [],
                    [],
                    tokens[copy_start : copy_start + 5],
                    rng.choices(range(10**6), k=rng.randint(1, 3)),
                ]
            )
            tokens[pos : pos + rng.randint(0, 3)] = inserted
        rotation = rng.choice([0, 0, 0, 9])
        return np.array(tokens[rotation:] + tokens[:rotation], np.uint64)

    for _ in range(300):
        original = rng.choices(
            range(rng.choice([5, 500, 10**6, 10**6])), k=rng.randint(15, 40)
        )
        target, *sources = (
            apply_random_edits(original) for _ in range(rng.randint(2, 8))
        )
        rows, percent = np.array(rng.choices(range(len(sources)), k=12)), rng.choice(
            [50, 75, 75, 100]
        )
        excerpts, slices = (
            np.array([sorted(rng.sample([0, 0, 3, 7, 20, 31, 60], 2)) for _ in rows])
            for _ in range(2)
        )
        expected = [
            (row, start + span_start, start + span_end)
            for row, (start, end), bounds in zip(rows, excerpts, slices)
            for span_start, span_end in similar_stretches(
                target[start:end], sources[row][slice(*bounds)], 8, percent
            )
        ]
        index = RunIndex(
            np.concatenate(sources),
            lengths_to_offsets(np.array(list(map(len, sources)))),
        )
        assert_same_rows(
            index.similar_stretches(
                target, rows, excerpts.T, slices.T, 8, percent
            ).tolist(),
            expected,
        )
        match_count += len(expected)
    assert match_count > 500


def test_deduplicates_sample_data(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir).collect()
    assert_deduplicated(
        {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")},
        result,
    )


def test_finds_injected_duplicate_passages(spark):
    rng = random.Random(2)
    exact, too_short, near, scattered, repeated = (
        generate_words(rng, size) for size in (50, 49, 200, 55, 60)
    )

    def make_text(*parts, padding=30):
        return " ".join(
            word
            for part in (*parts, [])
            for word in [str(rng.random()) for _ in range(padding)] + part
        )

    texts = {
        0: make_text(*(scattered[start : start + 20] for start in range(0, 50, 10))),
        1: make_text(exact, too_short, near, padding=20_000),
        2: make_text(exact).upper(),
        3: make_text(too_short),
        4: make_text([*near[:60], "replaced", *near[61:130], "inserted", *near[130:]]),
        5: make_text(scattered),
        6: make_text(scattered),
        7: make_text(repeated, repeated),
        **{doc_id: make_text(exact) for doc_id in range(10, 300)},
    }
    for doc_id in range(1000, 1100):
        words = generate_words(rng, 55)
        texts |= {
            doc_id: make_text(words),
            doc_id + 100: make_text([*words[:27], "replaced", *words[28:]]),
        }
    result = find_duplicate_passages(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, result)
    duplicates = {
        row.doc_id: (list(map(tuple, row.spans)), row.source_ids)
        for row in result
        if row.spans
    }
    assert (
        sum(
            duplicates.pop(doc_id + 100, None) == ([(30, 85)], [doc_id])
            for doc_id in range(1000, 1100)
        )
        >= 95
    )
    exact_duplicates = dict.fromkeys([2, *range(10, 300)], ([(30, 80)], [1]))
    assert duplicates == exact_duplicates | {
        4: ([(30, 231)], [1]),
        6: ([(30, 85)], [5]),
    }


def test_finds_near_duplicates_when_every_shingle_first_occurs_in_unrelated_document(
    spark,
):
    rng = random.Random(4)
    originals = [generate_words(rng, 70) for _ in range(30)]
    shingles = [shingle for words in originals for shingle in runs(words, 5)]
    texts = {
        -i: " ".join([*shingle, *generate_words(rng, 1) * 46])
        for i, shingle in enumerate(shingles * 2, 1)
    }
    for doc_id, words in enumerate(originals):
        texts[doc_id] = " ".join(
            [*generate_words(rng, 30), *words, *generate_words(rng, 30)]
        )
        texts[doc_id + 100] = " ".join(
            [
                *generate_words(rng, 20),
                *words[:35],
                "replaced",
                *words[36:],
                *generate_words(rng, 20),
            ]
        )
    result = find_duplicate_passages(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, result)
    duplicates = {
        row.doc_id: (list(map(tuple, row.spans)), row.source_ids)
        for row in result
        if row.spans
    }
    assert duplicates == {
        doc_id + 100: ([(20, 90)], [doc_id]) for doc_id in range(len(originals))
    }


def test_removes_min_length_duplicates_when_earlier_documents_differ_by_one_word(spark):
    rng, texts = random.Random(5), {}
    for doc_id in range(60):
        words = generate_words(rng, 50)
        variants = ([*words[:-1], "other"], ["other", *words[1:]], words, words)
        texts |= {
            doc_id + 100 * i: " ".join(variant) for i, variant in enumerate(variants)
        }
    result = find_duplicate_passages(documents(spark, texts.items())).collect()
    assert_deduplicated(texts, result)
    assert sorted(row.doc_id for row in result if row.spans) == list(range(300, 360))


def test_original_is_not_exploded_per_word_once_its_duplicates_are_removed(
    spark, monkeypatch
):
    save_counted, saved = Workspace.save_counted, []

    def spy_save_counted(workspace, df):
        saved.append(save_counted(workspace, df))
        return saved[-1]

    monkeypatch.setattr(Workspace, "save_counted", spy_save_counted)
    words = generate_words(random.Random(14), 4000)
    assert find_duplicate_spans(spark, {0: words, 1: words}) == {1: ([(30, 4030)], [0])}
    assert (
        0
        < sum(
            row_count
            for table, row_count in saved
            if {"run", "runs"} & {*table.columns}
        )
        < len(words) / 10
    )


def test_exact_spans_match_brute_force_lookup_of_remaining_ngrams(spark):
    rng = random.Random(15)
    spans_type = "array<struct<start bigint, end bigint>>"
    schema = f"doc_id bigint, digest bigint, words binary, shared {spans_type}, spans {spans_type}"
    for width in (1, 7, 10):
        rows, doc_id_by_ngram, expected = [], {}, []
        for doc_id in range(60):
            words = rng.choices(
                range(rng.choice([1, 2, 2, 3])), k=rng.randint(width, 60)
            )
            ngrams = runs(words, width)
            removed_start = rng.randrange(len(words))
            removed_spans = (
                [(removed_start, len(words))] if removed_start < len(ngrams) else None
            )
            rows.append(
                (
                    doc_id,
                    0,
                    np.array(words, "<u4").tobytes(),
                    [(0, len(ngrams))],
                    removed_spans,
                )
            )
            for start, ngram in enumerate(ngrams[:removed_start]):
                if doc_id_by_ngram.setdefault(ngram, doc_id) < doc_id:
                    expected.append(
                        (doc_id, 0, start, start + width, doc_id_by_ngram[ngram])
                    )
        with Workspace(spark) as workspace:
            actual = operator._exact_spans(
                spark.createDataFrame(rows, schema),
                PassageDedupConfig(width, 1),
                workspace,
            )
            assert_same_rows(actual, expected)
        assert len(expected) > 100


def test_uses_shuffled_hash_join_only_when_build_side_partitions_are_small(spark):
    def uses_hash_join(size):
        joined = lookup(spark.range(50_000), spark.range(size), ["id"], "inner")
        assert len(joined.collect()) == size
        return (
            "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
        )

    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
        ),
    ):
        with prefer_hash_joins(spark):
            assert uses_hash_join(100) and not uses_hash_join(40_000)
        assert not uses_hash_join(100)


def test_removes_near_duplicates_across_multi_word_edits(spark):
    rng, pairs = random.Random(6), []
    for size in (3, 4, 5):
        for replaced_count in (0, size):
            prefix, suffix = generate_words(rng, 48), generate_words(rng, 48)
            pairs.append(
                [
                    prefix + generate_words(rng, count) + suffix
                    for count in (replaced_count, size)
                ]
            )
    template = [generate_words(rng, 49) for _ in range(8)]
    pairs.append(
        [
            [word for part in template for word in generate_words(rng, 3) + part][3:]
            for _ in range(2)
        ]
    )
    passages = dict(enumerate(words for pair in pairs for words in pair))
    expected = {
        doc_id: ([(30, 30 + len(words))], [doc_id - 1])
        for doc_id, words in passages.items()
        if doc_id % 2
    }
    assert find_duplicate_spans(spark, passages) == expected


def test_removes_abridged_duplicates(spark):
    rng = random.Random(8)
    short = generate_words(rng, 100)
    long = generate_words(rng, 8 * 53 - 5)
    abridged = [word for pos, word in enumerate(long) if pos % 53 < 48]
    duplicates = find_duplicate_spans(
        spark, {0: short, 1: short[:45] + short[55:], 2: long, 3: abridged}
    )
    assert duplicates == {1: ([(30, 120)], [0]), 3: ([(30, 30 + len(abridged))], [2])}


def test_finds_near_duplicates_regardless_of_earlier_partial_matches(spark):
    rng, passages, expected = random.Random(9), {}, {}
    for partial_count in [1] * 20 + [3] * 5 + [100] * 5:
        words = generate_words(rng, 55)
        original_id = len(passages) + partial_count
        near_duplicate = [*words[:27], "replaced", *words[28:]]
        passages |= enumerate(
            [*[words[:49]] * partial_count, words, near_duplicate], len(passages)
        )
        expected[original_id + 1] = ([(30, 85)], [original_id])
    assert find_duplicate_spans(spark, passages) == expected


def test_skewed_key_generates_all_candidates_across_multiple_tasks(spark):
    df = spark.range(4000, numPartitions=1).selectExpr("id", "id DIV 4000 AS minhash")
    pairs = df.selectExpr(
        "minhash", "id AS doc_id", "0L AS place", "4000L AS holders"
    ).filter("doc_id >= 3990")
    postings = df.selectExpr(
        "minhash", "id AS source_id", "0L AS source_centre", "id AS turn"
    )
    candidates = _earlier_holders(pairs, postings, 32**3).selectExpr(
        "spark_partition_id() AS task"
    )
    rows_per_task = [
        row["count"] for row in candidates.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == sum(range(3990, 4000)) and max(
        rows_per_task
    ) < 0.6 * sum(rows_per_task)


def test_block_comparison_of_near_duplicate_cluster_matches_pairwise_with_fewer_rows(
    spark, monkeypatch
):
    rng = random.Random(13)
    pairwise_calls = []
    candidate_dfs = []
    original = generate_words(rng, 150)
    texts = {
        doc_id: " ".join(
            f"{doc_id}.{pos}" if rng.random() < 0.04 else word
            for pos, word in enumerate(original)
        )
        for doc_id in range(300)
    }
    spans_by_holder = operator._spans_by_holder
    spans_by_block = operator._spans_by_block

    def spy_spans_by_holder(*args):
        pairwise_calls.append(args)
        return spans_by_holder(*args)

    def spy_earlier_holders(*args):
        candidate_dfs.append(_earlier_holders(*args))
        return candidate_dfs[-1]

    def compare_strategies(unresolved, source_docs, rank_limit, config, workspace):
        _, pairs, candidate_docs, *_ = pairwise_calls.pop()
        spans = workspace.save(
            spans_by_block(unresolved, source_docs, rank_limit, config, workspace)
        )
        expected = spans_by_holder(
            unresolved, pairs, candidate_docs, rank_limit, config
        )
        assert_same_rows(
            *(
                df.groupBy("doc_id", "start", "end").min("source_id")
                for df in (spans, expected)
            )
        )
        assert (
            spans.count() > 1000
            and 10 * candidate_dfs[-2].count() < candidate_dfs[-1].count()
        )
        return spans

    monkeypatch.setattr(operator, "_BLOCK_DOCUMENTS", 64)
    monkeypatch.setattr(operator, "_earlier_holders", spy_earlier_holders)
    monkeypatch.setattr(operator, "_spans_by_holder", spy_spans_by_holder)
    monkeypatch.setattr(operator, "_spans_by_block", compare_strategies)
    assert_deduplicated(
        texts, find_duplicate_passages(documents(spark, texts.items())).collect()
    )
    assert len(candidate_dfs) == 3


def test_removed_passage_still_counts_as_source(spark):
    rng, passages = random.Random(10), {}
    for first_id in range(0, 30, 3):
        words = generate_words(rng, 55)
        edited = [*words[:18], "replaced", *words[19:]]
        passages |= enumerate(
            [words, edited, [*edited[:36], "replaced", *edited[37:]]], first_id
        )
    assert find_duplicate_spans(spark, passages) == {
        doc_id: ([(30, 85)], [doc_id - 1]) for doc_id in passages if doc_id % 3
    }


def test_preserves_columns_and_whitespace_for_edge_case_rows(spark):
    passage = " ".join(generate_words(random.Random(3), 60))
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (23, "another text of this id"),
    ]
    changed = {
        (22, f" é\n{passage} \tend\n"): " é\nend\n",
        (23, f"start  {passage}\n"): "start",
    }
    expected = unchanged + [(doc_id, text) for (doc_id, _), text in changed.items()]
    result = remove_duplicate_passages(
        documents(spark, [*unchanged, *changed, (21, f" {passage} ")])
    )
    assert_same_rows(
        result, [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )
    assert find_duplicate_passages(documents(spark, [])).isEmpty()
