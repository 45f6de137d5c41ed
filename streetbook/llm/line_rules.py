"""Line-level quality filtering: drop non-prose lines, then drop documents that had too much text removed.

All rules run as a single per-row expression of built-in functions, so there is no shuffle and no Python UDF. The cost
is O(n log n) in the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from streetbook.llm.execution import unique_column_name, with_text
from streetbook.llm.words import WORD_PATTERN

# Regular expressions for lines that consist only of a site navigation label.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log ?(in|out)",
    "menu",
    "next( page)?",
    "previous( page)?",
    "read more",
    "search",
    "share( this)?",
    "sign (in|out|up)",
    "skip to (main )?content",
)

# Regular expressions for phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "accept (all )?cookies",
    "all rights reserved",
    r"(copyright|©)( ©| \(c\))? \d{4}",
    "enable javascript",
    "licen[cs]ed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of (service|use)",
    "uses? cookies",
)

_SYMBOLS = "[#*$%&|<>]+"
_SYMBOL_RUNS = "[#*$%&<>!?=~^]{2,}"
_SEPARATORS = "[|]| [»›·•>/] "
_SENTENCE_END = r"[.!?…:][\x22\x27”’»)\]]*+(\s|$)|[。！？।؟]"


@dataclass(frozen=True)
class LineRules:
    """Line- and document-level quality thresholds. Ratios are integer percentages."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40
    # A line is noise if more than this percentage of its characters are in symbol runs such as `###` or `!!`.
    max_symbol_run_percent: int = 10
    # A line with fewer than this many characters per separator is treated as a menu.
    menu_item_chars: int = 30
    # Longer lines that contain a boilerplate phrase are treated as prose about that topic.
    notice_chars: int = 240
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Clean each ``doc_id, text`` row and compute its quality metrics. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by a repeated trigram), all computed on the original text;
    - ``base_failed``: the text is too short or too repetitive; ``kept``: it is neither, and not too much was removed;
    - the number of lines each rule removed, ``lost_share`` (the fraction of characters removed), and ``clean_text``.

    Null text is treated as empty and fails. Blank lines are preserved. Rows are evaluated independently, so duplicate
    rows and null ids pass through. Other columns are ignored.
    """
    return docs.selectExpr("doc_id", f"inline(array({_assessment_expr(rules)}))")


def filter_by_quality(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and failing lines removed from ``text``."""
    assessment_col = unique_column_name(docs, "verdict")
    # A generator evaluates the assessment once; a plain column expression would be inlined into the filter.
    assessed_docs = docs.withColumn(
        assessment_col, expr(f"explode(array({_assessment_expr(rules)}))")
    ).filter(f"{assessment_col}.kept")
    return with_text(assessed_docs, col(f"{assessment_col}.clean_text")).drop(
        assessment_col
    )


def _let(body: str, **bindings: str) -> str:
    """Build SQL that evaluates each binding once, in order. Catalyst would otherwise recompute it per array element."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _regex_alternation(patterns: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(patterns)})" if patterns else "(?!)"


def _count_matched_chars(text: str, pattern: str) -> str:
    return f"bigint(length({text}) - length(regexp_replace({text}, {_sql_literal(pattern)}, '')))"


def _split_words(text: str) -> str:
    """Build SQL for the ``WORD_PATTERN`` matches. Splitting on one literal character is twice as fast as the regex."""
    for whitespace_code in range(0x09, 0x0E):
        text = f"replace({text}, char({whitespace_code}), ' ')"
    return f"array_remove(split({text}, ' '), '')"


def _first_failed_rule(line: str, rules: LineRules) -> str:
    """Build SQL that returns the name of the first rule a line fails, or null if it passes."""
    navigation_regex = _sql_literal(
        rf"^[\s\p{{Punct}}]*+{_regex_alternation(rules.navigation_labels)}[\s\p{{Punct}}…»]*+$"
    )
    boilerplate_regex = _sql_literal(_regex_alternation(rules.boilerplate_phrases))
    return f"""CASE
        WHEN NOT {line} RLIKE {_sql_literal(WORD_PATTERN)} THEN NULL
        WHEN regexp_count({line}, {_sql_literal(_SEPARATORS)}) * {rules.menu_item_chars}L > length({line})
            OR {line} RLIKE {navigation_regex} THEN 'navigation'
        WHEN length({line}) <= {rules.notice_chars} AND {line} RLIKE {boilerplate_regex} THEN 'boilerplate'
        WHEN NOT {line} RLIKE {_sql_literal(_SENTENCE_END)}
            OR 100 * {_count_matched_chars(line, _SYMBOL_RUNS)} > {rules.max_symbol_run_percent}L * length({line})
            THEN 'punctuation'
    END"""


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer (hash in the high bits, position in the low bits), which sorts quickly and
    makes equal hashes adjacent. Only the few trigrams that share a hash are then sorted and compared as strings, so
    the count is exact.
    """
    position_expr = f"int(key & {2**32 - 1})"
    trigram_expr = f"concat_ws(' ', {words}[{position_expr}], {words}[{position_expr} + 1], {words}[{position_expr} + 2])"
    return _let(
        "size(array_distinct(flatten(transform(repeats, w -> array(w.place, w.place + 1, w.place + 2)))))",
        keys=f"""sort_array(transform(
            slice({words}, 1, greatest(size({words}) - 2, 0)),
            (word, i) -> shiftleft(xxhash64(word, {words}[i + 1], {words}[i + 2]), 32) | i))""",
        twins="""array_distinct(flatten(zip_with(keys, slice(keys, 2, size(keys)),
            (key, next) -> IF(shiftright(key ^ next, 32) = 0, array(key, next), array()))))""",
        windows=f"sort_array(transform(twins, key -> named_struct('phrase', {trigram_expr}, 'place', {position_expr})))",
        repeats="""filter(windows, (w, i) ->
            w.phrase = get(windows, i - 1).phrase OR w.phrase = get(windows, i + 1).phrase)""",
    )


def _assessment_expr(rules: LineRules) -> str:
    removed_line_counts = {
        f"n_{rule}_lines": f"bigint(size(filter(judged, j -> j.failed = '{rule}')))"
        for rule in ("punctuation", "navigation", "boilerplate")
    }
    fields = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(length(concat_ws('', words)))",
        "n_symbols": _count_matched_chars("whole", _SYMBOLS),
        "n_dup_lines": "bigint(size(worded) - size(array_distinct(worded)))",
        "n_repeat_words": "repeated",
        "base_failed": "hopeless",
        "kept": f"NOT hopeless AND 100 * lost <= {rules.max_lost_percent}L * length(whole)",
        **removed_line_counts,
        "lost_share": "lost / greatest(length(whole), 1)",
        "clean_text": "clean",
    }
    return _let(
        f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})",
        whole="coalesce(string(text), '')",
        words=_split_words("whole"),
        repeated=f"bigint({_count_repeated_words('words')})",
        hopeless=f"size(words) < {rules.min_words} OR 100 * repeated > {rules.max_repeated_percent}L * size(words)",
        lines=r"split(whole, '\n')",
        worded=f"filter(lines, line -> line RLIKE {_sql_literal(WORD_PATTERN)})",
        judged=f"transform(lines, line -> named_struct('line', line, 'failed', {_first_failed_rule('line', rules)}))",
        clean=r"concat_ws('\n', filter(judged, j -> j.failed IS NULL).line)",
        lost="bigint(length(whole) - length(clean))",
    )
