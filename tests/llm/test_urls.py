"""Tests for the glob automaton against regexes, and URL rules against hand-written cases. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemerge.llm.queries import GLOB_RULES, SITE_RULES
from sitemerge.llm.urls import ALLOW, BLOCK, SiteRule, judge_urls
from sitemerge.llm.urls.automaton import NO_MATCH, GlobAutomaton
from sitemerge.llm.urls.canonical import canonical
from tests.llm.support import get_executed_plan, table
from tests.support import assert_rows_equal

GLOB_TO_REGEX = {"**": ".*", "*": "[^/?]*", "?": "."}
PATTERNS = st.lists(
    st.sampled_from(["a", "b", "é", "/", "*", "**", "?", r"\?", r"\*"]), max_size=8
).map("".join)


def match_glob(pattern, text):
    tokens = re.findall(r"\*\*|\\.|.", pattern)
    return re.fullmatch(
        "".join(GLOB_TO_REGEX.get(token) or re.escape(token[-1]) for token in tokens),
        text,
        re.DOTALL,
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.integers(0, 130),
    st.lists(PATTERNS, max_size=30),
    st.lists(st.text("abé😀/?*\n", max_size=8), max_size=20),
)
def test_finds_first_matching_pattern_across_machine_word_boundaries(
    padding, patterns, texts
):
    patterns = ["z" * (padding + 1), *patterns]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if match_glob(pattern, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    assert GlobAutomaton(patterns).first_match([*texts, patterns[0]]).tolist() == [
        *expected,
        0,
    ]


@pytest.mark.parametrize(
    "address, expected",
    [
        ("user:p@ss@%41.Net.:80", "a.net/"),
        ("[::1]:8/a//./b/../%7ec%2f/?q=%2e%2e/%c3", "[::1]/a/~c%2F/?q=../%C3"),
        ("a.net/../%2E%2E/b/.", "a.net/b/"),
        ("a.net?x", "a.net/?x"),
    ],
)
def test_canonicalization_is_idempotent(address, expected):
    assert canonical(address) == canonical(expected) == expected


CASES = [
    ("https://a.org/", "a.org", "/", "org/", ALLOW),
    ("https://org/x", "org", "/x", "org/", ALLOW),
    ("https://a.org", "a.org", "", None, ALLOW),
    (
        "HTTP://WWW.Example.ORG/es/7?x=1#y",
        "www.example.org",
        "/es/7",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/ES/7", "example.org", "/ES/7", "org/", ALLOW),
    ("http://example.org/en/123", "example.org", "/en/123", "example.org/en/1", BLOCK),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, ALLOW),
    ("http://a.net?u=http://b.com/de/", "a.net", "", None, ALLOW),
    (
        "x://Ä.com/de/\n" + "é" * 20_000,
        "Ä.com",
        "/de/\n" + "é" * 20_000,
        "com/de/",
        BLOCK,
    ),
    ("http://ads.shop.com/fr/1", "ads.shop.com", "/fr/1", "com/fr/", ALLOW),
    ("http://ads.shop.com/it/1", "ads.shop.com", "/it/1", None, BLOCK),
    ("http://a.net/song.mp3#t=1", "a.net", "/song.mp3", None, BLOCK),
    ("http://a.net/x.exe?dl=1", "a.net", "/x.exe", None, BLOCK),
    ("http://a.net/%6Cogin", "a.net", "/%6Cogin", None, BLOCK),
    ("http://u@ads.a.net:8080", "u@ads.a.net:8080", "", None, BLOCK),
    ("http://ads.b@a.net/wp-admin/../", "ads.b@a.net", "/wp-admin/../", None, ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_site_rule_takes_precedence_over_globs(spark):
    result_df = judge_urls(
        table(spark, [case[:1] for case in CASES * 2], "url string"),
        SITE_RULES,
        GLOB_RULES,
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), CASES * 2
    )
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_handles_empty_rules_and_empty_input(spark):
    assert (
        judge_urls(table(spark, [("http://a.org/",)], "url string"), [], default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    assert judge_urls(table(spark, [], "url string"), SITE_RULES).collect() == []


def test_rejects_malformed_rules(spark):
    with pytest.raises(ValueError, match="not a host"):
        SiteRule(BLOCK, "example.org/es")
    with pytest.raises(ValueError, match="a verdict is"):
        judge_urls(table(spark, [], "url string"), [SiteRule("deny", "org")])
