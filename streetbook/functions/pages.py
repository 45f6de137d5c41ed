"""Bitmask encoding of house sets.

A street's house numbers are split into *pages* of ``PAGE_SIZE``. A house set on one page is a row with these columns:

- ``page``: the page index, where bit ``n`` represents the number ``page * PAGE_SIZE + n``;
- ``suffix``: the text after the number, such as ``А`` or ``/1``; empty for plain numbers;
- ``bits``: the bitmask of the numbers in the set; never 0;
- ``stem``: empty, except for houses such as ``ВЛД3`` or ``05А`` that don't start with a plain number. These use
  their base number as the stem and are stored in the lowest bit of a dedicated page.
"""

from __future__ import annotations

from streetbook.functions.houses import base_number

# Must be even, so that a bit position has the same parity as its number, and small enough to avoid the sign bit.
PAGE_SIZE = 60

# Key columns that identify which houses a bitmask refers to.
PAGE = ("code", "stem", "page", "suffix")

HOUSE_COUNT = "bit_count(bits)"
# Matches the set for the blank house produced by an empty token.
IS_BLANK = "(page < 0 AND stem = '')"

_ALTERNATING_BITS_MASK = f"{int('01' * 32, 2)}L"


def leading_digits(house: str) -> str:
    """Extract a house's leading plain number as a string; empty if there is none."""
    return rf"regexp_extract({house}, r'\A(?:0|[1-9][0-9]{{0,9}})(?![0-9])', 0)"


def stem(house: str, digits: str) -> str:
    """Return a house's stem, given its :func:`leading_digits`."""
    return f"IF({digits} = '', {base_number(house)}, '')"


def number(digits: str) -> str:
    """Convert :func:`leading_digits` to the house's number within its stem, or ``-PAGE_SIZE`` if there are none."""
    return f"IF({digits} = '', -{PAGE_SIZE}L, bigint({digits}))"


def suffix(house: str, digits: str, house_stem: str) -> str:
    """Extract the text that follows a house's :func:`leading_digits` or :func:`stem`."""
    return f"substring({house}, length({digits}) + length({house_stem}) + 1)"


def range_bits(first: str, last: str, step: str = "1") -> str:
    """Build the bitmask for the part of a range that falls on the row's ``page``. The step must be 1 or 2."""

    def boundary_bit(bound: str) -> str:
        return f"shiftleft(1L, int(least(greatest({bound} - {PAGE_SIZE}L * page, 0), {PAGE_SIZE})))"

    parity_mask = (
        f"IF({step} = 1, -1L, shiftleft({_ALTERNATING_BITS_MASK}, int({first} & 1)))"
    )
    return f"(({boundary_bit(f'{last} + 1')} - {boundary_bit(first)}) & {parity_mask})"


# Bitmask of the houses that are positive numbers of up to nine digits with no suffix.
PLAIN_NUMBERS = f"IF(suffix = '', bits & {range_bits('1', '999999999')}, 0)"


def lowest_set_bit(bits: str) -> str:
    """Return the position of the lowest set bit."""
    return f"bit_count(({bits} & -{bits}) - 1)"


def bit_position_range(bits: str) -> str:
    """Return an array of consecutive positions that covers all set bits."""
    return f"sequence({lowest_set_bit(bits)}, int(log2({bits}) + 0.5D))"


def run_length(bits: str, position: str) -> str:
    """Return the length of the run of set bits that starts at ``position``, in steps of two."""
    return f"({lowest_set_bit(f'(~shiftright({bits}, {position}) & {_ALTERNATING_BITS_MASK})')} div 2)"


def house(position: str, prefix: str = "") -> str:
    """Decode the house at a bit position. ``prefix`` qualifies the set's column names, e.g. ``s.``."""
    return f"IF({prefix}page < 0, {prefix}stem, string({PAGE_SIZE}L * {prefix}page + {position})) || {prefix}suffix"


def houses(sets: str) -> str:
    """Decode an array of house sets into a flat array of houses."""
    positions = f"filter({bit_position_range('s.bits')}, n -> getbit(s.bits, n) = 1)"
    return f"flatten(transform({sets}, s -> transform({positions}, n -> {house('n', 's.')})))"
