"""Zone assignment tests and a brute-force reference for finding identifying itemsets."""

from collections import defaultdict
from itertools import combinations

import pytest
from pannier.models.zones import assign_zones
from tests.support import (
    create_baskets_df,
    clean,
)


def find_smallest_rare_subsets(baskets, support_threshold):
    tidsets = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in clean(items):
            tidsets[item].add(basket_id)

    def count_support(itemset):
        return len(set.intersection(*map(tidsets.get, itemset)))

    def find_smallest_subset(items):
        for size in range(
            1,
            len(items) + 1 if items and count_support(items) < support_threshold else 0,
        ):
            subsets = combinations(sorted(items, key=str), size)
            support, label = min(
                (count_support(subset), " ".join(map(str, subset)))
                for subset in subsets
            )
            if support < support_threshold:
                return label, size, support
        return None, None, None

    return [find_smallest_subset(clean(items)) for items in baskets]


def collect_sorted_results(result_df):
    return [tuple(row[1:]) for row in sorted(result_df.collect())]


def test_item_exceeding_zone_capacity_gets_dedicated_zone(spark):
    baskets = [[0, 1 + index % 30, None] for index in range(90)] + [None]
    rows = assign_zones(
        create_baskets_df(spark, baskets, "long"), 4, n_passes=2
    ).collect()
    best_seller_zone, *other_zones = (zone for _, _, zone in sorted(rows))
    assert len(other_zones) == 30 and best_seller_zone not in other_zones
