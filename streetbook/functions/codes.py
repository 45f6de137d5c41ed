"""Address codes: five fixed-width levels in which an ancestor's code is a prefix of its descendants'."""

from __future__ import annotations

from collections.abc import Sequence

# Canonical code lengths for a region, district, town, settlement and street.
LEVEL_LENGTHS = (2, 5, 8, 11, 15)
REGION_LENGTH = LEVEL_LENGTHS[0]
PLACE_LENGTH = LEVEL_LENGTHS[-2]
STREET_LENGTH = LEVEL_LENGTHS[-1]

IS_CURRENT = "status = '00'"
IS_STREET = f"length(code) = {STREET_LENGTH}"
IS_PLACE = f"length(code) < {STREET_LENGTH}"

_UNUSED_LEVELS = "|".join(
    f"0{{{STREET_LENGTH - length}}}" for length in LEVEL_LENGTHS[:-1]
)


def status(raw_code: str) -> str:
    """Extract the two-character status suffix from a raw place or street code."""
    return f"substring({raw_code}, -2)"


def strip_status(raw_code: str) -> str:
    """Remove the status suffix from a raw place or street code."""
    return f"substring({raw_code}, 1, length({raw_code}) - 2)"


def street_part(raw_house_code: str) -> str:
    """Extract the street or place code from a raw house code."""
    return f"substring({raw_house_code}, 1, {STREET_LENGTH})"


def block_number(raw_house_code: str) -> str:
    """Extract the block number from a raw house code."""
    return f"substring({raw_house_code}, {STREET_LENGTH + 1}, 4)"


def canonicalize_code(code: str, pad: bool = True) -> str:
    """Strip trailing all-zero levels from a code, first padding or truncating it to full width if ``pad`` is set."""
    padded_code = f"rpad({code}, {STREET_LENGTH}, '0')" if pad else code
    return rf"regexp_replace({padded_code}, r'(?:{_UNUSED_LEVELS})\z', '')"


def object_code(raw_code: str) -> str:
    """Convert a raw code to its canonical form, or null if it is too short to contain a status."""
    return f"CASE WHEN length({raw_code}) >= 2 THEN {canonicalize_code(strip_status(raw_code))} END"


def region(code: str) -> str:
    """Extract the region prefix from a code."""
    return f"substring({code}, 1, {REGION_LENGTH})"


def place_prefix(code: str) -> str:
    """Extract the prefix above street level, including unused levels."""
    return f"substring({code}, 1, {PLACE_LENGTH})"


def depth(code: str) -> str:
    """Return the hierarchy depth of a canonical code, from 1 for a region to 5 for a street."""
    cases = " ".join(
        f"WHEN {length} THEN {level}"
        for level, length in enumerate(LEVEL_LENGTHS, start=1)
    )
    return f"CASE length({code}) {cases} END"


def parent(code: str) -> str:
    """Return the canonical parent code by dropping the last level, or null for a region."""
    cases = " ".join(
        f"WHEN {child_len} THEN {parent_len}"
        for parent_len, child_len in zip(LEVEL_LENGTHS, LEVEL_LENGTHS[1:])
    )
    return canonicalize_code(f"substring({code}, 1, CASE length({code}) {cases} END)")


def prefixes(code: str, lengths: Sequence[int] = LEVEL_LENGTHS) -> str:
    """Return distinct prefixes of at most the given lengths: by default, the code and all its possible ancestors."""
    return f"array_distinct(array({', '.join(f'substring({code}, 1, {length})' for length in lengths)}))"


def is_postcode(text: str) -> str:
    """Check whether a string matches the six-digit postcode format."""
    return rf"{text} RLIKE r'\A[0-9]{{6}}\z'"
