"""Tests for temperature mixing: the exponent, token budgets and sampling order."""

import math
from collections import Counter

import numpy as np
import pytest

from pannier.llm.mixing import MixingPolicy
from pannier.llm.reports import report_source_mixture

SCHEMA = "doc_id long, source string, n long"
SOURCES = ["hot"] * 16 + ["small"] * 3 + [None]
ROWS = [(doc_id, SOURCES[doc_id % 20], 1 + doc_id % 29) for doc_id in range(9_000)]


def totals(pairs):
    tokens_by_source = Counter()
    for source, n_tokens in pairs:
        tokens_by_source[source] += n_tokens
    return tokens_by_source


def weights_for(policy, sizes):
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    raw_weights = np.array(sizes) ** policy.exponent(unique_sizes, counts)
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    weights = weights_for(
        MixingPolicy(target_entropy=1.5, max_epochs=99), [900, 40, 40, 20]
    )
    assert -sum(weight * math.log2(weight) for weight in weights) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    policy = MixingPolicy(target_entropy=1.0, max_epochs=3, budget=0.5)
    assert weights_for(policy, [990, 10])[1] * 500 == pytest.approx(3 * 10)


@pytest.mark.parametrize("target, expected", [(0.1, [0.75, 0.25]), (9.0, [0.5, 0.5])])
def test_unreachable_target_entropy_uses_nearest_mixture(target, expected):
    assert weights_for(MixingPolicy(target), [30, 10]) == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixingPolicy(max_epochs=2, budget=3)
