"""Batch search queries against the keyword index.

Duplicate searches are evaluated once, and objects with the same name in a scope are aggregated before the join, so
neither popular searches nor common names cause join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from streetbook.functions import codes
from streetbook.functions.text import keywords, words
from streetbook.operators.hierarchy import with_ancestors
from streetbook.operators.matching import contained_in, within_one_edit
from streetbook.operators.relational import aggregate, semi_join, lookup, top_n_per_key
from streetbook.runtime import materialize, materialize_all, materialize_measured

# Maximum prefix length used as a join key; longer prefixes are compared in full after the join.
_STEM_LENGTH = 16

_SCOPE = "coalesce(scope_code, '') AS scope"


def _stage_requests(requests: DataFrame) -> tuple[DataFrame, str]:
    """Return the materialized requests and an expression that explodes ``code`` into a prefix per scope length."""
    staged, metrics = materialize_measured(
        requests, lengths=f"collect_set(least(length(scope), {codes.STREET_LENGTH}))"
    )
    return (
        staged,
        f"explode({codes.prefixes('code', sorted(metrics['lengths']) or [0])}) AS scope",
    )


def search_names(searches: DataFrame, index: DataFrame) -> DataFrame:
    """For each search, count the current objects in scope that contain all its words and return the best match."""
    phrases = searches.selectExpr(
        "search_id", _SCOPE, f"{keywords('phrase')} AS needle_words"
    )
    phrase_hash_expr = "unhex(sha2(array_join(needle_words, ' '), 256))"
    requests, scope_expr = _stage_requests(
        phrases.selectExpr("*", f"{phrase_hash_expr} AS wording")
    )
    code_words = aggregate(
        index.filter(codes.IS_CURRENT),
        ["code"],
        haystack_words="sort_array(collect_list(keyword))",
    )
    name_groups = aggregate(
        semi_join(
            code_words.selectExpr("*", scope_expr),
            requests.selectExpr("scope").distinct(),
            ["scope"],
        ),
        ["scope", "haystack_words"],
        objects="count(*)",
        haystack_id="min(struct(length(code), code)).code",
    )
    matches = contained_in(
        requests.drop("search_id").distinct(), materialize(name_groups), ["scope"]
    )
    match_summary = aggregate(
        matches,
        ["scope", "wording"],
        matches="sum(objects)",
        best_code="min(struct(length(haystack_id), haystack_id)).haystack_id",
    )
    results = lookup(requests, match_summary, ["scope", "wording"])
    return results.selectExpr(
        "search_id", "coalesce(matches, 0) AS matches", "best_code"
    )


def complete_words(searches: DataFrame, index: DataFrame, limit: int = 5) -> DataFrame:
    """Autocomplete the last word of each search with the keywords in its scope, ranked by descending frequency."""
    last_words = searches.selectExpr(
        "search_id", _SCOPE, f"try_element_at({words('phrase')}, -1) AS beginning"
    )
    requests, scope_expr = _stage_requests(last_words.filter("beginning IS NOT NULL"))
    prefixes = requests.selectExpr(
        "scope", "beginning", f"left(beginning, {_STEM_LENGTH}) AS stem"
    ).distinct()
    candidates = semi_join(
        index.filter(codes.IS_CURRENT).selectExpr(
            scope_expr, "keyword", "left(keyword, 1) AS initial"
        ),
        requests.selectExpr("scope", "left(beginning, 1) AS initial").distinct(),
        ["scope", "initial"],
    )
    stems = (
        aggregate(candidates, ["scope", "keyword"], objects="count(*)")
        .selectExpr(
            "*", f"explode(sequence(1, least(length(keyword), {_STEM_LENGTH}))) AS size"
        )
        .selectExpr("scope", "keyword", "objects", "left(keyword, size) AS stem")
    )
    matches = lookup(stems, prefixes, ["scope", "stem"], "inner").filter(
        "startswith(keyword, beginning)"
    )
    top_matches = top_n_per_key(
        matches, ["scope", "beginning"], "objects DESC, keyword", limit
    )
    return lookup(requests, top_matches, ["scope", "beginning"], "inner").selectExpr(
        "search_id", "rank_no", "keyword", "objects"
    )


def suggest_spellings(searches: DataFrame, index: DataFrame) -> DataFrame:
    """For each search word missing from the index, suggest the most frequent keyword at edit distance 1."""
    vocabulary = materialize(aggregate(index, ["keyword"], uses="count(*)"))
    search_words = searches.selectExpr(
        f"explode(array_distinct({words('phrase')})) AS word"
    )
    word_counts = aggregate(search_words, ["word"], searches="count(*)")
    unknown_words = materialize(
        word_counts.join(vocabulary.selectExpr("keyword AS word"), "word", "left_anti")
    )
    suggestions = aggregate(
        within_one_edit(unknown_words, vocabulary),
        ["word"],
        found="count(*)",
        suggestion="min(struct(-uses, keyword)).keyword",
    )
    return unknown_words.join(suggestions, "word", "left").selectExpr(
        "word", "searches", "coalesce(found, 0) AS candidates", "suggestion"
    )


def match_streets(entries: DataFrame, current_objects: DataFrame) -> DataFrame:
    """Match each entry to streets in its region whose own and parent's keywords all occur in ``typed_text``."""
    streets = (
        with_ancestors(current_objects)
        .filter(codes.IS_STREET)
        .selectExpr(
            "code",
            f"{words('obj_name')} AS own",
            f"{words('try_element_at(ancestors, -1).obj_name')} AS above",
        )
    )
    street_words = streets.selectExpr(
        "code",
        f"{codes.region('code')} AS region_code",
        "IF(size(own) > 0 AND size(above) > 0, sort_array(array_union(own, above)), NULL) AS needle_words",
    )
    texts = entries.selectExpr(
        "entry_id AS haystack_id",
        "region_code",
        f"{keywords('typed_text')} AS haystack_words",
    )
    name_groups = aggregate(
        street_words,
        ["region_code", "needle_words"],
        streets="count(*)",
        code="min(code)",
    )
    candidates, texts = materialize_all(name_groups, texts)
    best_matches = aggregate(
        contained_in(candidates, texts, ["region_code"]),
        ["haystack_id"],
        found="sum(streets)",
        matched_code="min(struct(-size(needle_words), code)).code",
    )
    return texts.join(best_matches, "haystack_id", "left").selectExpr(
        "haystack_id AS entry_id", "coalesce(found, 0) AS candidates", "matched_code"
    )
