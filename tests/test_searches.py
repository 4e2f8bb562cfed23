"""Test the mining searches against pure-Python reference implementations and on edge-case data."""

import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations, product

import pytest

from pannier import ItemsetIndex, anchored_itemsets, dedupe_items, frequent_itemsets
from pannier.mining.border import audit_patterns, find_negative_border
from pannier.mining.constrained import mine_cohesive_itemsets, mine_high_value_itemsets
from pannier.mining.cover import greedy_cover
from pannier.mining.hierarchy import mine_cross_level_itemsets
from pannier.mining.pairs import find_substitute_pairs
from pannier.mining.top import top_itemsets
from pannier.operators.graph import ancestor_closure, connected_components
from pannier.plans.summaries import greedy_pattern_cover
from pannier.runtime.settings import HOT_KEY_ROWS
from pannier.sources.tables import Tables
from tests.support import (
    LONG_BASKETS_CONF,
    NO_BROADCAST_CONF,
    TEXTBOOK_BASKETS,
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    clean,
    collect_ordered_column,
    generate_random_baskets,
)


def label(itemset):
    return " ".join(sorted(map(str, itemset)))


def select_greedily(item_lists, min_count, k):
    supports = brute_force_supports(item_lists, min_count)
    cells = {
        itemset: set(
            product(
                (n for n, b in enumerate(item_lists) if clean(b) >= set(itemset)),
                itemset,
            )
        )
        for itemset in supports
    }
    covered, selected = set(), []
    while len(selected) < k:
        best = min(
            cells, key=lambda itemset: (-len(cells[itemset] - covered), label(itemset))
        )
        if cells[best] <= covered:
            break
        selected.append(
            (len(selected) + 1, label(best), supports[best], len(cells[best] - covered))
        )
        covered |= cells[best]
    return selected


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF | LONG_BASKETS_CONF], ids=["small", "large"]
)
def test_itemset_index_matches_brute_force_subset_checks(spark, configure, limits):
    configure(limits)
    item_lists = [*generate_random_baskets(20, 200), list(range(21)), [*range(19), 20]]
    itemsets = [*generate_random_baskets(21, 30), list(range(20)), [0], [0]]
    index = ItemsetIndex(
        create_baskets_df(spark, itemsets, "long").toDF("number", "items")
    )
    matches_df = index.match(create_baskets_df(spark, item_lists, "long"))
    assert sorted(matches_df.select("basket_id", "number").collect()) == [
        (basket_id, itemset_id)
        for basket_id, items in enumerate(item_lists)
        for itemset_id, itemset in enumerate(itemsets)
        if clean(itemset) and clean(itemset) <= clean(items)
    ]


def test_anchored_itemsets_returns_strict_supersets(spark):
    anchors_df = create_baskets_df(spark, [["p"], ["p"], [], ["z"], [*"maf"]]).toDF(
        "set_id", "items"
    )
    result_df = anchored_itemsets(
        create_baskets_df(spark, TEXTBOOK_BASKETS), anchors_df, 3
    )
    rows = result_df.select("set_id", "items", "support", "anchor_support").collect()
    assert sorted(rows) == [
        (0, [*"cp"], 3, 3),
        (1, [*"cp"], 3, 3),
        (4, [*"acfm"], 3, 3),
    ]


@pytest.mark.parametrize("k", [40, 5_000])
def test_top_itemsets_matches_brute_force_ranking(spark, k):
    item_lists = generate_random_baskets(22) + [[20, 21, 22, 23]] * 9
    ranking = sorted(
        (-n, len(items), label(items))
        for items, n in brute_force_supports(item_lists, 1).items()
    )
    top_df = top_itemsets(create_baskets_df(spark, item_lists, "long"), k).select(
        "place", "pattern", "support"
    )
    expected = [
        (rank, pattern, -n) for rank, (n, _, pattern) in enumerate(ranking[:k], start=1)
    ]
    assert sorted(top_df.collect()) == expected


def test_top_itemsets_handles_duplicate_long_baskets(spark):
    top_df = top_itemsets(
        create_baskets_df(spark, [list(range(40))] * 30 + [[50, 51]], "long"), 800
    )
    assert Counter(len(row["items"]) for row in top_df.collect()) == {2: 780, 3: 20}


@pytest.mark.parametrize(("min_count", "k"), [(2, 1), (3, 8), (12, 50)])
def test_greedy_cover_matches_sequential_reference(spark, min_count, k):
    item_lists = generate_random_baskets(23) + [[20, 21]] * 12 + [[30, 4]] * 12
    baskets_df = create_baskets_df(spark, item_lists, "long")
    cover_df = greedy_cover(
        baskets_df, frequent_itemsets(baskets_df, min_count), k
    ).drop("items")
    assert cover_df.collect() == select_greedily(item_lists, min_count, k)


def test_greedy_pattern_cover_handles_edge_case_rows(spark, odd_dir):
    item_lists = collect_ordered_column(Tables(spark, odd_dir).product_lists())
    assert greedy_pattern_cover(spark, odd_dir).collect() == select_greedily(
        item_lists, 5, 20
    )


def test_audit_reports_missing_infrequent_and_miscounted_patterns(spark):
    claimed_supports = brute_force_supports(TEXTBOOK_BASKETS, 3) | {
        ("c", "p"): 4,
        ("c", "b"): 3,
    }
    del claimed_supports["a", "c", "f"], claimed_supports["a", "c", "f", "m"]
    patterns_df = spark.createDataFrame(
        claimed_supports.items(), "items array<string>, support long"
    )
    assert sorted(
        audit_patterns(
            create_baskets_df(spark, TEXTBOOK_BASKETS), patterns_df, 3
        ).collect()
    ) == [
        ([*"acf"], None, 3, "missing"),
        ([*"bc"], 3, 2, "infrequent"),
        ([*"cp"], 4, 3, "miscounted"),
    ]


def test_finds_rare_cohesive_itemset_among_high_support_items(spark):
    item_lists = [[100, 101, *range(40)]] * 2 + [[item] for item in range(40)] * 9
    result_df = mine_cohesive_itemsets(
        create_baskets_df(spark, item_lists, "long"), 2, Fraction(3, 10)
    )
    assert result_df.collect() == [([100, 101], 2, 1.0)]


def test_finds_high_value_itemset_with_low_value_subsets(spark):
    rows = [(basket, item, 10) for basket in (1, 2) for item in "abc"] + [
        (3, "z", 40),
        (3, None, 99),
    ]
    entries_df = spark.createDataFrame(rows, "basket int, item string, value long")
    result_df = mine_high_value_itemsets(entries_df, "basket", 2, Fraction(3, 5))
    assert collect_by_itemset(result_df, "value") == {("a", "b", "c"): 60}


def test_itemset_values_are_exact_with_long_baskets_and_hot_keys(spark, configure):
    configure(LONG_BASKETS_CONF | {HOT_KEY_ROWS.key: 1_000})
    baskets = [*map(clean, generate_random_baskets(28)), set(range(2, 5_000))]
    rows = [
        (n, item, (n + item) % 7 * (item < 12))
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    values = {
        items: sum(
            (n + x) % 7
            for n, basket in enumerate(baskets)
            if basket >= {*items}
            for x in items
        )
        for items in brute_force_supports(
            [basket & {*range(12)} for basket in baskets], 3
        )
    }
    entries_df = spark.createDataFrame(rows, "receipt long, item long, value long")
    result_df = mine_high_value_itemsets(entries_df, "receipt", 3, Fraction(1, 25))
    total = sum(value for _, _, value in rows)
    assert (
        collect_by_itemset(result_df, "value")
        == {s: v for s, v in values.items() if 25 * v >= total}
        != {}
    )


def test_border_pairs_are_counted_without_containment_join(spark, monkeypatch):
    indexed_sizes = set()
    original_init = ItemsetIndex.__init__

    def spy_init(index, itemsets):
        indexed_sizes.update(len(row["items"]) for row in itemsets.collect())
        original_init(index, itemsets)

    monkeypatch.setattr(ItemsetIndex, "__init__", spy_init)
    baskets_df = create_baskets_df(
        spark, [[*"ab"], [*"ac"], [*"bc"], ["d"]] * 2 + [[*"ad"]]
    )
    expected_border = {(*"abc",): 0, (*"ad",): 1, (*"bd",): 0, (*"cd",): 0}
    assert collect_by_itemset(find_negative_border(baskets_df, 2)) == expected_border
    assert audit_patterns(baskets_df, frequent_itemsets(baskets_df, 2), 2).isEmpty()
    assert indexed_sizes == {3}


def test_substitute_pairs_match_brute_force(spark):
    item_lists = generate_random_baskets(24, n_baskets=400, n_items=40, longest=3)
    supports = Counter(brute_force_supports(item_lists, 1, min_size=1, max_size=2))
    categories_df = spark.range(40).selectExpr(
        "id AS item", "nullif(id % 3, 2) AS category"
    )
    baskets_df = dedupe_items(create_baskets_df(spark, item_lists, "long"))
    result_df = find_substitute_pairs(baskets_df, categories_df, 1, Fraction(3, 4))
    assert sorted(result_df.select("item_a", "item_b", "support").collect()) == [
        (a, b, supports[a, b])
        for a, b in combinations(range(40), 2)
        if a % 3 == b % 3 != 2
        and (expected_support := Fraction(supports[a,] * supports[b,], 400)) >= 1
        and supports[a, b] <= expected_support * Fraction(3, 4)
    ]


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(25).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 701),
        (701, 700),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = {0: chain, 200: [500, *range(200, 260)], 700: [700, 701]}
    assert sorted(components) == sorted(
        (n, root) for root, nodes in expected.items() for n in nodes
    )


def test_connected_components_with_hubs_at_min_and_max_node_ids(spark, configure):
    configure(NO_BROADCAST_CONF)
    edges = [(0, n) for n in range(1, 1_500)] + [
        (9_999, n) for n in range(1_499, 3_000)
    ]
    edges_df = spark.createDataFrame([*edges, (5_000, 5_001)], "a long, b long")
    expected = dict.fromkeys([*range(3_000), 9_999], 0) | {5_000: 5_000, 5_001: 5_000}
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_ancestor_closure_terminates_on_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (9, 9)]
    closure_df = ancestor_closure(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert sorted(closure_df.collect()) == [
        (n, a) for n in (1, 2, 3, 4) for a in (2, 3, 4) if n != a
    ]


def test_deep_hierarchy_does_not_cause_combinatorial_explosion(spark):
    parents_df = spark.range(40).selectExpr("id AS node", "id + 1 AS parent")
    result_df = mine_cross_level_itemsets(
        create_baskets_df(spark, [[0, 99]] * 2, "long"), parents_df, 2
    )
    assert collect_by_itemset(result_df) == {(level, 99): 2 for level in range(41)}
