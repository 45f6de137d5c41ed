"""Straightforward DuckDB SQL reference implementations of some of the corpus queries, used in tests."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# The metrics computed by `line_quality`, excluding the results of its line rules.
TEXT_MEASURES = f"""
    WITH worded AS (
        SELECT doc_id, coalesce(text, '') AS whole, {_WORDS('whole')} AS words,
            list_filter(string_split(whole, chr(10)), lambda line: len({_WORDS('line')}) > 0) AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
    windows AS (
        SELECT doc_id, place, count(phrase) OVER (PARTITION BY doc_id, phrase) AS uses
        FROM (
            SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
            FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place))),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS repeated FROM windows, range(3) steps (step)
        WHERE uses > 1 GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM worded LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS(_LOWERCASE_TEXT)} AS words FROM documents),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM placed WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 0 OR place + 5 <= n),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)),
    reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
