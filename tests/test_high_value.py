"""Tests for high-value itemset mining, covering edge-case entries and shuffle behaviour."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from pannier import Threshold
from pannier.mining import constrained
from pannier.mining.constrained import mine_high_value_itemsets
from pannier.runtime.settings import HOT_KEY_ROWS
from tests.support import (
    LONG_BASKETS_CONF,
    NO_BROADCAST_CONF,
    brute_force_supports,
    collect_by_itemset,
    generate_random_baskets,
    get_shuffle_partition_counts,
)

ENTRY_SCHEMA = "receipt long, item long, value long"
HOT_BASKETS_CONF = {HOT_KEY_ROWS.key: 1_000}
PAIR_ENTRIES = [(receipt, item, 5) for receipt in range(55) for item in (1, 2)]


def brute_force_itemset_metrics(entries, threshold, min_value_share):
    baskets = defaultdict(lambda: defaultdict(int))
    for receipt, item, value in entries:
        baskets[receipt][item] += (value or 0) * (item is not None)
    min_value = min_value_share * sum(
        sum(basket.values()) for basket in baskets.values()
    )
    min_count = threshold.min_count(len(baskets))
    valid_baskets = [
        basket for receipt, basket in baskets.items() if receipt is not None
    ]
    metrics = [
        (
            list(items),
            support,
            sum(
                basket[x]
                for basket in valid_baskets
                if {*basket} >= {*items}
                for x in items
            ),
        )
        for items, support in brute_force_supports(valid_baskets, min_count).items()
    ]
    return sorted(row for row in metrics if row[2] >= min_value)


@pytest.mark.parametrize(
    "limits",
    [{}, HOT_BASKETS_CONF, NO_BROADCAST_CONF | LONG_BASKETS_CONF],
    ids=["small", "hot", "large"],
)
def test_matches_brute_force_with_nulls_duplicates_and_skew(spark, configure, limits):
    configure(limits)
    rng = random.Random(32)
    entries = [
        (receipt, item, rng.choice([None, 0, 1, 5, 9]))
        for receipt, items in enumerate(generate_random_baskets(32))
        for item in (items or [None])
    ]
    entries += entries[:50] + [(receipt, 100 + receipt, 2) for receipt in range(60)]
    entries += [(None, 0, 40), (None, 1, 40), (None, None, 7)]
    entries += [(500, n % 3 or None, int(n < 30)) for n in range(3_000)]
    threshold = Threshold(4 / 122)
    min_value_share = Fraction(1, 40)
    result_df = mine_high_value_itemsets(
        spark.createDataFrame(entries, ENTRY_SCHEMA),
        "receipt",
        threshold,
        min_value_share,
    )
    assert (
        sorted(result_df.collect())
        == brute_force_itemset_metrics(entries, threshold, min_value_share)
        != []
    )


@pytest.mark.parametrize(
    ("entries", "values"),
    [([], {}), ([(1, 1, 0), (1, 2, 0), (2, 3, None), (2, 4, None)], {(1, 2): 0})],
    ids=["empty", "worthless"],
)
def test_handles_empty_input_and_zero_total_value(spark, entries, values):
    result_df = mine_high_value_itemsets(
        spark.createDataFrame(entries, ENTRY_SCHEMA), "receipt", 1, Fraction(1, 2)
    )
    assert collect_by_itemset(result_df, "value") == values


def test_short_baskets_skip_bounds_join(spark, monkeypatch):
    lookup_row_counts = []
    join_lookup = constrained.join_lookup

    def spy_join_lookup(facts, lookup, keys, *args, **kwargs):
        if keys == ["basket"]:
            lookup_row_counts.append(lookup.n_rows)
        return join_lookup(facts, lookup, keys, *args, **kwargs)

    monkeypatch.setattr(constrained, "join_lookup", spy_join_lookup)
    result_df = mine_high_value_itemsets(
        spark.createDataFrame(PAIR_ENTRIES, ENTRY_SCHEMA), "receipt", 5, Fraction(1, 2)
    )
    assert result_df.collect() == [([1, 2], 55, 550)]
    assert not any(lookup_row_counts)


def test_basket_aggregation_uses_one_shuffle_sized_by_entry_count(
    spark, checkpointed_plans, monkeypatch
):
    monkeypatch.setattr(constrained, "PARTITION_ENTRIES", 10)
    mine_high_value_itemsets(
        spark.createDataFrame(PAIR_ENTRIES, ENTRY_SCHEMA), "receipt", 5, Fraction(1, 2)
    )
    aggregation_plan = next(
        plan for plan in checkpointed_plans if "collect_list" in plan
    )
    assert get_shuffle_partition_counts("basket", [aggregation_plan]) == [11]
