"""DuckDB SQL equivalents of the queries in :mod:`streetbook.plans.searches`."""

from streetbook.plans.shared_sql import build_query, words

_TOKENIZED_SEARCHES = f"SELECT DISTINCT search_id, coalesce(scope_code, '') AS area, {words('phrase')} AS words FROM name_searches"

KEYWORD_SEARCH = build_query(
    """
    SELECT search_id, count(code) AS matches, first(code ORDER BY length(code), code) AS best_code
    FROM worded LEFT JOIN hits USING (search_id) GROUP BY search_id""",
    worded=_TOKENIZED_SEARCHES,
    hits="""
        SELECT search_id, code
        FROM (SELECT *, unnest(list_distinct(words)) AS keyword FROM worded) JOIN latest_keywords USING (keyword)
        WHERE status = '00' AND starts_with(code, area)
        GROUP BY search_id, code HAVING count(*) = max(list_unique(words))""",
)

PREFIX_SUGGEST = build_query(
    """
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, keyword)::INTEGER AS rank_no,
        keyword, count(*) AS objects
    FROM worded JOIN latest_keywords ON left(keyword, 1) = left(words[-1], 1)
    WHERE status = '00' AND starts_with(keyword, words[-1]) AND starts_with(code, area)
    GROUP BY search_id, keyword QUALIFY rank_no <= 5""",
    worded=_TOKENIZED_SEARCHES,
)

# DuckDB computes edit distance over bytes, so first map Cyrillic letters to single bytes that never occur in keywords.
_CYRILLIC = "".join(map(chr, range(ord("а"), ord("я") + 1))) + "ё"
_SINGLE_BYTES = "".join(chr(ord("<") + n) for n in range(len(_CYRILLIC)))

KEYWORD_SPELLING = build_query(
    """
    SELECT word, searches, count(keyword) AS candidates, first(keyword ORDER BY uses DESC, keyword) AS suggestion
    FROM strange s LEFT JOIN vocabulary v ON damerau_levenshtein(s.bytes, v.bytes) = 1 GROUP BY word, searches""",
    worded=_TOKENIZED_SEARCHES,
    vocabulary=f"""
        SELECT keyword, translate(keyword, '{_CYRILLIC}', '{_SINGLE_BYTES}') AS bytes, count(*) AS uses
        FROM latest_keywords GROUP BY keyword""",
    strange=f"""
        SELECT word, translate(word, '{_CYRILLIC}', '{_SINGLE_BYTES}') AS bytes, count(DISTINCT search_id) AS searches
        FROM (SELECT search_id, unnest(words) AS word FROM worded)
        WHERE word NOT IN (SELECT keyword FROM vocabulary) GROUP BY word""",
)
