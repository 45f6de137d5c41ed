"""SQL expressions for cleaning, casting and tokenizing text."""

from __future__ import annotations

from collections.abc import Iterable

# Matches one keyword in lowercase text.
KEYWORD_PATTERN = "[a-zа-яё0-9-]+"

# Represents null in tab-separated text.
NULL_MARKER = r"r'\N'"


def literal(text: str) -> str:
    """Quote a Python string as a SQL literal, also escaping it against Spark's ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def blank_to_null(text: str) -> str:
    """Convert an empty string to null. Whitespace is not trimmed."""
    return f"IF({text} = '', NULL, {text})"


def to_smallint(text: str) -> str:
    """Cast ASCII digits with an optional sign and surrounding spaces to smallint; null if invalid or out of range."""
    return rf"CASE WHEN {text} RLIKE r'\A *[+-]?[0-9]+ *\z' THEN try_cast({text} AS smallint) END"


def words(text: str) -> str:
    """Tokenize text into lowercase keywords, preserving order and duplicates."""
    return f"regexp_extract_all(lower({text}), '{KEYWORD_PATTERN}', 0)"


def keywords(text: str) -> str:
    """Extract the distinct keywords in sorted order."""
    return f"sort_array(array_distinct({words(text)}))"


def normalized_keywords(text: str) -> str:
    """Extract distinct keywords with diacritics removed, so that ё, е and their decomposed forms all match."""
    normalized = rf"replace(replace(regexp_replace(lower({text}), r'\p{{M}}', ''), 'ё', 'е'), 'й', 'и')"
    return f"array_distinct(regexp_extract_all({normalized}, '{KEYWORD_PATTERN}', 0))"


def name_key(text: str) -> str:
    """Build a match key for a name that ignores case, word order and separators."""
    return f"array_join({keywords(text)}, ' ')"


def _fold_lines(text: str) -> str:
    return rf"""aggregate(split({text}, '\n'), string(NULL), (done, piece) ->
        IF(right(done, 1) IN ('\r', '\t'), left(done, length(done) - 1) || piece, concat_ws('\n', done, piece)))"""


def scrub_value(text: str) -> str:
    """Rejoin a short value that was split by line breaks.

    Removes CR+LF and TAB+LF pairs until none remain, then removes all tabs. No separator is inserted.
    """
    return rf"replace(IF(contains({text}, '\n'), {_fold_lines(text)}, {text}), '\t')"


def scrub_text(text: str) -> str:
    """Apply the same cleanup as :func:`scrub_value`, in time linear in the number of lines.

    A single replacement pass is almost always enough. If it could create new pairs, the text is instead split before
    each run of CR, TAB and LF characters, and each segment is cleaned independently.
    """
    single_pass = rf"regexp_replace({text}, r'[\r\t]\n', '')"
    segments = rf"split({text}, r'(?<![\r\t\n])(?=[\r\t\n])')"
    per_segment = (
        rf"array_join(transform({segments}, stretch -> {_fold_lines('stretch')}), '')"
    )
    return rf"replace(IF(contains({text}, '\r\n\n') OR contains({text}, '\t\n\n'), {per_segment}, {single_pass}), '\t')"


def tab_separated(values: Iterable[str]) -> str:
    """Join values with tabs, writing nulls as ``NULL_MARKER``. Values are not escaped."""
    return rf"concat_ws('\t', {', '.join(f'coalesce(string({value}), {NULL_MARKER})' for value in values)})"


def escape_for_bulk_load(text: str) -> str:
    """Replace backslash, tab, CR and LF with the two-character escape sequences that bulk loaders expect."""
    for character, escape in (
        ("\\", "\\\\"),
        ("\t", r"\t"),
        ("\r", r"\r"),
        ("\n", r"\n"),
    ):
        text = f"replace({text}, {literal(character)}, {literal(escape)})"
    return text
