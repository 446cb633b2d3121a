from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from birthroll.llm import jobs
from birthroll.llm.url_filter import GlobAutomaton, UrlRule, classify_urls
from birthroll.session import local_table
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows

LONG_PATH = "/de/\n" + "x" * 10**6
# All URLs are synthetic test data.
URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("http://example.org", "example.org", "", None, "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    (
        "HTTP://A.Example.ORG/es/?q=/x",
        "a.example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    ("http://É.example.org/ES/", "É.example.org", "/ES/", "org/", "allow"),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    (
        "http://example.org/en/12#a",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://example.net/a.com//de/", "example.net", "/a.com//de/", None, "allow"),
    ("http://example.net?u=http://example.com/de/", "example.net", "", None, "allow"),
    ("://example.com" + LONG_PATH, "example.com", LONG_PATH, "com/de/", "block"),
]


def as_regex(glob: str) -> str:
    wildcards = {"?": "[^/]", "*": "[^/]*"}
    tokens = re.findall(r"\*+|.", glob)
    return "".join(
        ".*" if len(t) > 1 else wildcards.get(t, re.escape(t)) for t in tokens
    )


@given(
    st.lists(st.text("abé/*?", max_size=7), max_size=40),
    st.lists(st.text("abé🙂/", max_size=7), max_size=30),
)
@settings(deadline=None, max_examples=200)
def test_glob_automaton_matches_regex_reference(globs, texts):
    globs = ["c" * 59, *globs]
    regexes = [*map(as_regex, globs), ".*"]
    expected = [
        next(i for i, regex in enumerate(regexes) if re.fullmatch(regex, text))
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_pattern_can_span_multiple_machine_words():
    automaton = GlobAutomaton(["a" * 100 + "*" + "b" * 100])
    texts = ["a" * 100 + "x" + "b" * 100, "a" * 99 + "b" * 101]
    assert automaton.first_match(pa.array(texts)).tolist() == [0, 1]


def test_classifies_edge_case_and_duplicate_urls(spark):
    pages = with_conflicting_columns(
        local_table(spark, [row[:1] for row in URL_CASES * 2], "url string")
    )
    classified = classify_urls(pages, jobs.URL_RULES)
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), URL_CASES * 2
    )
    assert classified.columns == [*pages.columns, "path", "verdict"]


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule("allow", "ads?.*", "/a"),
        UrlRule("block", "ads?.*", "/*"),
        UrlRule("allow", "Example.net"),
        *[UrlRule("allow", f"site{i}.example", "/**.pdf") for i in range(500)],
    ]
    expected = [
        ("http://x.ads1.example/a", "ads?.*/*", "block"),
        ("http://example.net", "Example.net", "allow"),
        ("http://example.network", None, "block"),
        ("http://site499.example/a/b.pdf", "site499.example/**.pdf", "allow"),
    ]
    pages = local_table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(
        classify_urls(pages, rules, "block").select("url", "rule", "verdict"), expected
    )
    assert {row.verdict for row in classify_urls(pages, []).collect()} == {"allow"}
    assert classify_urls(pages.limit(0), rules).isEmpty()
