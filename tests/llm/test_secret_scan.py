"""Tests for trigram queries and secret scanning. All credentials here are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.llm.reports import report_leaked_secrets
from pannier.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
)
from pannier.llm.trigram_query import MATCH_ALL, build_trigram_query

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
PATTERNS = [
    *(rule.pattern for rule in BASE_RULES + FORMAT_RULES),
    *(
        "ab+c",
        "a(bc)*d",
        "x(abc|)y",
        "(ab){2,5}c",
        "[ab]{4}z",
        "ab.cd|éab",
        "a(b[^c]d|efg)+h",
    ),
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def matches_query(text, query):
    hits = (
        t in text.lower() if isinstance(t, str) else matches_query(text, t)
        for t in query.terms
    )
    return all(hits) if query.needs_all else any(hits)


def secrets_by_id(scanned_df):
    return {
        row["doc_id"]: list(map(tuple, row["secrets"])) for row in scanned_df.collect()
    }


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(text, build_trigram_query(pattern))


def test_query_requires_all_trigrams_of_one_alternative():
    query = build_trigram_query(r"(?i)(Token|api_?key)\s*=")
    assert matches_query("api ike pik key", query) and matches_query(
        "ken oke tok", query
    )
    assert not matches_query("api key tok oke", query)


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "abc|d", "(abc)?", r"\Qabc\E", "[a[b]]cde"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL
