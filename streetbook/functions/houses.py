"""SQL expressions for parsing house lists, such as ``5А,7_9,8-11,Н(1-9),Ч``."""

from __future__ import annotations

# Cyrillic markers for the odd and even sides of a street, and the number range that each side covers.
ODD, EVEN = "Н", "Ч"
ODD_SIDE, EVEN_SIDE = (1, 999), (2, 998)


def token_kind(token: str) -> str:
    """Classify an uppercase token as a range type, a whole street side, ``empty`` or ``literal``."""
    return rf"""CASE
        WHEN {token} = '' THEN 'empty'
        WHEN {token} = '{ODD}' THEN 'odd_side'
        WHEN {token} = '{EVEN}' THEN 'even_side'
        WHEN NOT contains({token}, '-') THEN 'literal'
        WHEN {token} RLIKE r'\A[0-9]+-[0-9]+\z' THEN 'plain_range'
        WHEN {token} RLIKE r'\A{ODD}\([0-9]+-[0-9]+\)\z' THEN 'odd_range'
        WHEN {token} RLIKE r'\A{EVEN}\([0-9]+-[0-9]+\)\z' THEN 'even_range'
        ELSE 'literal' END"""


def is_single_house(kind: str) -> str:
    """Check whether a token kind represents a single house rather than a range."""
    return f"{kind} IN ('literal', 'empty')"


def range_first(token: str, kind: str) -> str:
    """Return a range's lower bound, rounded up to match its parity; null for single houses or on 32-bit overflow."""
    lower_bound = f"bigint(try_cast(regexp_extract({token}, '([0-9]+)-') AS int))"
    return f"""CASE {kind}
        WHEN 'literal' THEN NULL
        WHEN 'plain_range' THEN {lower_bound}
        WHEN 'odd_range' THEN {lower_bound} div 2 * 2 + 1
        WHEN 'even_range' THEN ({lower_bound} + 1) div 2 * 2
        WHEN 'odd_side' THEN {ODD_SIDE[0]}
        WHEN 'even_side' THEN {EVEN_SIDE[0]} END"""


def range_last(token: str, kind: str) -> str:
    """Return a range's inclusive upper bound; null for single houses or on 32-bit overflow."""
    return f"""CASE
        WHEN {is_single_house(kind)} THEN NULL
        WHEN {kind} = 'odd_side' THEN {ODD_SIDE[1]}
        WHEN {kind} = 'even_side' THEN {EVEN_SIDE[1]}
        ELSE bigint(try_cast(regexp_extract({token}, '-([0-9]+)') AS int)) END"""


def range_step(kind: str) -> str:
    """Return a range's step: 1 for a plain range, otherwise 2."""
    return f"IF({kind} = 'plain_range', 1, 2)"


def literal_house(token: str) -> str:
    """Parse a single-house token. Its first ``_`` is an escaped hyphen, which would otherwise denote a range."""
    return rf"IF(contains({token}, '_'), regexp_replace({token}, r'\A([^_]*)_', '$1-'), {token})"


def may_have_large_range(house_list: str) -> str:
    """Pre-filter for large ranges. False means that no token in the list expands to more than 1,000 houses."""
    return f"{house_list} RLIKE '-[0-9]{{4}}'"


def base_number(house: str) -> str:
    """Extract a house's leading digits (``5`` for ``5А``), or the whole value if there are none."""
    return rf"regexp_extract({house}, r'(?s)\A([0-9]+|.*)')"


def leading_number(house: str) -> str:
    """Parse a house's leading digits as an integer; null if there are none or more than nine."""
    return rf"int(regexp_substr({house}, r'\A[0-9]{{1,9}}(?![0-9])'))"


def overflowing_ranges(house_list: str) -> str:
    """Return the ranges with a bound that overflows 32 bits. Only lists with ten consecutive digits are split."""
    kind = token_kind("token")
    has_overflow = "exists(regexp_extract_all(token, '[0-9]+', 0), bound -> try_cast(bound AS int) IS NULL)"
    matches = f"filter(split(upper({house_list}), ','), token -> endswith({kind}, '_range') AND {has_overflow})"
    return f"IF({house_list} RLIKE '[0-9]{{10}}', {matches}, array())"
