"""Tests for row-level SQL expressions against hand-computed expected values."""

import itertools

import pytest

from streetbook.functions import codepages, codes, houses, text
from tests import brute_force
from tests.made_up import make_dataframe


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, cases):
        with codepages.code_pages(spark):
            result_df = make_dataframe(
                spark, "x string", [(value,) for value in cases]
            ).selectExpr("x", expression)
        assert dict(map(tuple, result_df.collect())) == cases

    return assert_evaluates_to


def test_object_code_drops_status_and_unused_levels(check):
    cases = {
        "7700000000000": "77",
        "1000000000000": "10",
        "0000000000000": "00",
        "5001000000000": "50010",
        "5000000100000": "50000001",
        "5000100200351": "50001002003",
        "50001002003001000": "500010020030010",
        "77000000000000100": "770000000000001",
        "5000100200300100007": "500010020030010",
        "42": "00",
        "4": None,
        None: None,
    }
    check(codes.object_code("x"), cases)


def test_house_codes_are_not_padded(check):
    check(
        codes.canonicalize_code("x", pad=False),
        {"500010020030000": "50001002003", "5000": "5000", "50000": "5", "0000": ""},
    )


def test_parent_skips_unused_levels(check):
    check(
        codes.parent("x"),
        {
            "77": None,
            "50010": "50",
            "50000001": "50",
            "770000000000001": "77",
            "50001002003": "50001002",
        },
    )


def test_to_smallint_returns_null_for_invalid_input(check):
    invalid_cases = dict.fromkeys(
        ["32768", "1.5", "1.", "", " ", "\t1", "1\n", "٣", "+", "1e1", None]
    )
    check(
        text.to_smallint("x"),
        {"0270": 270, " +3 ": 3, "-32768": -32768, "0" * 30 + "1": 1, **invalid_cases},
    )


def test_words_tokenizes_and_lowercases(check):
    cases = {
        "Ново-Липки": ["ново-липки"],
        "им. А.С. Ёлкина": ["им", "а", "с", "ёлкина"],
        "Мира (Мира) 2-я": ["мира", "мира", "2-я"],
        "Km_12 - Юг": ["km", "12", "-", "юг"],
        "...": [],
        None: None,
    }
    check(text.words("x"), cases)


def test_normalized_keywords_strip_diacritics(check):
    check(
        text.normalized_keywords("x"),
        {"Озёрный": ["озерныи"], "Озе\u0308рныи\u0306 озерный": ["озерныи"]},
    )


@pytest.mark.parametrize("scrub", [text.scrub_value, text.scrub_text])
def test_scrub_matches_reference_for_all_short_strings(check, scrub):
    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("a\r\t\n", repeat=length)
    ]
    check(scrub("x"), {value: brute_force.scrub(value) for value in texts})


def test_literal_escapes_quotes_and_variable_substitution(check):
    value = 'it\'s \\ \\n \n "${system:user.name}" ё'
    check(f"x = {text.literal(value)}", {value: True})


def test_encode_replaces_unmappable_characters(check):
    chars = "".join(map(chr, range(0x2200))) + "😀"
    check(
        codepages.encode("x", codepages.WINDOWS_ENCODING),
        {chars: chars.encode("cp1251", errors="replace")},
    )


def test_code_pages_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with codepages.code_pages(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_base_number(check):
    check(
        houses.base_number("x"),
        {"5А": "5", "12/1": "12", "7-9": "7", "05Б": "05", "ВЛД3": "ВЛД3", "": ""},
    )


def test_overflowing_ranges(check):
    cases = {
        "1-2147483647": [],
        "5,н(1-2147483648)": ["Н(1-2147483648)"],
        "99999999999": [],
        "00000000001-2": [],
        None: [],
    }
    check(houses.overflowing_ranges("x"), cases)
