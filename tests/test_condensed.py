"""Test closed itemsets, maximal itemsets and generators against filtered brute-force results."""

import pytest

from pannier.mining import condensed
from pannier.mining.condensed import (
    closed_itemsets,
    maximal_itemsets,
    minimal_generators,
)
from tests.support import (
    HEAVY_GROUPS_CONF,
    NO_TASK_MINING_CONF,
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    clean,
    generate_random_baskets,
)

#: Item 20 occurs if and only if 1 does, 21 is implied by 3 or 4, and 22 is in every basket.
BASKETS = [
    [*items, 22, *[20] * (1 in items), *[21] * bool(items & {3, 4})]
    for items in map(clean, generate_random_baskets(70, n_baskets=90, n_items=8))
]
SUPPORTS = brute_force_supports(BASKETS, 4, min_size=1)


def get_superset_supports(itemset):
    return [n for other, n in SUPPORTS.items() if set(other) > set(itemset)]


def subsets(itemset):
    return [
        len(BASKETS),
        *(n for other, n in SUPPORTS.items() if set(other) < set(itemset)),
    ]


CONDITIONS = {
    closed_itemsets: lambda itemset, n: len(itemset) > 1
    and n not in get_superset_supports(itemset),
    maximal_itemsets: lambda itemset, n: len(itemset) > 1
    and not get_superset_supports(itemset),
    minimal_generators: lambda itemset, n: n not in subsets(itemset),
}


def expected(search):
    return {
        itemset: n for itemset, n in SUPPORTS.items() if CONDITIONS[search](itemset, n)
    }


@pytest.mark.parametrize("limits", [{}, HEAVY_GROUPS_CONF], ids=["light", "heavy"])
@pytest.mark.parametrize("search", CONDITIONS)
def test_search_matches_brute_force(spark, configure, limits, search):
    configure(limits)
    assert collect_by_itemset(
        search(create_baskets_df(spark, BASKETS, "long"), 4)
    ) == expected(search)


@pytest.mark.parametrize("limits", [{}, NO_TASK_MINING_CONF], ids=["light", "heavy"])
def test_duplicate_long_baskets_avoid_subset_enumeration(spark, configure, limits):
    configure(limits)
    baskets_df = create_baskets_df(spark, [list(range(40))] * 100 + [None], "long")
    assert collect_by_itemset(closed_itemsets(baskets_df, 5)) == {tuple(range(40)): 100}
    assert collect_by_itemset(maximal_itemsets(baskets_df, 5)) == {
        tuple(range(40)): 100
    }
    assert collect_by_itemset(minimal_generators(baskets_df, 5)) == {
        (item,): 100 for item in range(40)
    }


@pytest.mark.parametrize("limits", [{}, NO_TASK_MINING_CONF], ids=["light", "heavy"])
def test_lookahead_prunes_closed_subsets(spark, configure, limits):
    configure(limits)
    baskets = [[item for item in range(40) if item != missing] for missing in range(45)]
    result_df = maximal_itemsets(create_baskets_df(spark, baskets, "long"), 5)
    assert collect_by_itemset(result_df) == {tuple(range(40)): 5}


def test_checksum_collisions_do_not_merge_closed_itemsets(spark, monkeypatch):
    monkeypatch.setattr(condensed, "CHECKSUM_RANGE", 1)
    result_df = closed_itemsets(
        create_baskets_df(spark, [[1, 2, 3], [4, 5]] * 2, "long"), 2
    )
    assert collect_by_itemset(result_df) == {(1, 2, 3): 2, (4, 5): 2}
