"""Test compression's incremental pair counts against a full recount in every pass."""

import random

import pytest

from pannier.mining import compression
from pannier.runtime.settings import LONG_BASKET_ITEMS
from tests.support import create_baskets_df, collect_by_itemset


def test_incremental_pair_counts_match_full_recount(spark, configure, monkeypatch):
    rng = random.Random(31)
    bundles = [(1, 2, 3), (1, 2), (3, 4), (2, 5), (6, 7), (4, 7)]
    baskets = [
        [item for bundle in bundles if rng.random() < 0.05 for item in bundle]
        + [10 + index % 50]
        for index in range(2_000)
    ]
    baskets_df = create_baskets_df(spark, baskets, "long")
    with monkeypatch.context() as patch:
        patch.setattr(
            compression, "grow", lambda *_: pytest.fail("all pairs were mined")
        )
        incremental_usages = collect_by_itemset(
            compression.mine_compressing_patterns(baskets_df), "usage"
        )
    configure({LONG_BASKET_ITEMS.key: 0})
    monkeypatch.setattr(
        compression.RankedBaskets,
        "from_stored",
        lambda df: compression.RankedBaskets(df, 1, 0),
    )
    assert incremental_usages == collect_by_itemset(
        compression.mine_compressing_patterns(baskets_df), "usage"
    )
    assert incremental_usages.keys() >= set(bundles)


def test_returns_no_patterns_without_repeated_items(spark):
    baskets_df = create_baskets_df(spark, [[1], [], None], "long")
    assert compression.mine_compressing_patterns(baskets_df).collect() == []
