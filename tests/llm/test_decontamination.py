"""Tests for the suffix automaton and benchmark overlap, checked against brute force."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pannier.llm.reports import report_benchmark_overlap
from pannier.llm.suffix_automaton import SuffixAutomaton
from pannier.runtime.frames import create_small_dataframe

TOKENS = st.text("abc", max_size=12).map(str.encode)


def make_item_table(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    automaton = SuffixAutomaton(sequences)
    assert len(automaton.link) <= 1 + 2 * sum(map(len, sequences))
    actual = {
        end: n for end, _, n in automaton.matches(text, [1] * len(automaton.link))
    }
    spans = [(end, n) for end in range(len(text) + 1) for n in range(1, end + 1)]
    assert actual == {
        e: n for e, n in spans if any(text[e - n : e] in seq for seq in sequences)
    }
