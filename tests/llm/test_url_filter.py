"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwatch.llm.url_filter import ShiftAndAutomaton, UrlRule, apply_url_rules
from tests.llm.support import assert_clashing_columns_survive, with_clashing_columns

RULES = [
    UrlRule("allow", "test", "/"),
    UrlRule("block", "Shop.test", "/cart"),
    UrlRule("allow", "shop.test", "/cart/*.pdf"),
    UrlRule("allow", "tie.test"),
    UrlRule("block", "t?e.test"),
    UrlRule("block", "*bets*", priority=1),
]
LONG_PATH = "/cart/" + "x" * 50_000 + ".pdf"
CASES = [
    ("https://A.Shop.TEST/cart?x#y", "a.shop.test", "/cart", "Shop.test/cart", "block"),
    ("https://shop.test/Cart", "shop.test", "/Cart", "test/", "allow"),
    ("https://workshop.test/cart", "workshop.test", "/cart", "test/", "allow"),
    (
        f"x://shop.test{LONG_PATH}",
        "shop.test",
        LONG_PATH,
        "shop.test/cart/*.pdf",
        "allow",
    ),
    ("http://tie.test", "tie.test", "", "t?e.test", "block"),
    ("http://tÉe.test/", "tÉe.test", "/", "t?e.test", "block"),
    (
        "http://bets.shop.test/cart/a.pdf",
        "bets.shop.test",
        "/cart/a.pdf",
        "*bets*",
        "block",
    ),
    ("http://other/bets/.test/", "other", "/bets/.test/", None, "allow"),
    ("http://a.test?next=http://bets/", "a.test", "", None, "allow"),
    ("shop.test/cart", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_urls_df(spark):
    return spark.createDataFrame([case[:1] for case in CASES], "url string")


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé*?#", max_size=9), max_size=40),
    st.lists(st.text("abé青#", max_size=7), max_size=20),
)
def test_automaton_matches_reference_regex(globs, candidates):
    patterns = [
        re.compile(glob.replace("?", "[^#]").replace("*", "[^#]*")) for glob in globs
    ]
    expected = [
        next(
            (
                index
                for index, pattern in enumerate(patterns)
                if pattern.fullmatch(text)
            ),
            -1,
        )
        for text in candidates
    ]
    matches = ShiftAndAutomaton(globs).first_matches(
        [text.encode() for text in candidates]
    )
    assert matches.tolist() == expected


def test_patterns_match_across_bitmask_word_boundaries():
    globs = [f"{'a' * length}*/{length}" for length in range(1, 201)]
    matching_texts = [glob.replace("*", "-").encode() for glob in globs]
    matches = ShiftAndAutomaton(globs).first_matches(
        [*matching_texts, *(text[1:] for text in matching_texts)]
    )
    assert matches.tolist() == [*range(200)] + [-1] * 200


def test_most_specific_rule_takes_precedence(spark):
    assert apply_url_rules(make_urls_df(spark), RULES).collect() == CASES


def test_uses_default_verdict_without_rules(spark):
    result_df = apply_url_rules(make_urls_df(spark), [], default="block")
    assert result_df.select("rule", "verdict").distinct().collect() == [(None, "block")]


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "test")


def test_other_columns_pass_through(spark):
    result_df = apply_url_rules(
        with_clashing_columns(make_urls_df(spark), "host", "verdict"), RULES
    )
    assert_clashing_columns_survive(result_df)
    assert result_df.select("url", "host", "path", "rule", "verdict").collect() == CASES
