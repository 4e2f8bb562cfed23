"""Test each mining execution path against known results, brute force and set intersection."""

from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, lit

from pannier import Threshold, frequent_itemsets, itemsets_by_key, label_patterns
from pannier.mining import growth, itemsets
from pannier.mining.projection import to_conditional_rows, project_long_baskets
from pannier.runtime.settings import HOT_KEY_ROWS, TASK_CELLS
from pannier.sources.tables import Tables
from tests.support import (
    LONG_BASKETS_CONF,
    HEAVY_GROUPS_CONF,
    NO_BROADCAST_CONF,
    NO_TASK_MINING_CONF,
    TEXTBOOK_BASKETS,
    SMALL_BATCHES_CONF,
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    clean,
    collect_ordered_column,
    generate_random_baskets,
)

PARAMETRIZE_MINING_PATHS = pytest.mark.parametrize(
    "limits", [{}, HEAVY_GROUPS_CONF], ids=["light", "heavy"]
)


def collect_labelled_patterns(patterns_df):
    return sorted(
        map(tuple, label_patterns(patterns_df).select("pattern", "support").collect())
    )


def test_textbook_example(spark):
    expected = "a c,a f,a m,c f,c m,c p,f m,a c f,a c m,a f m,c f m,a c f m".split(",")
    result_df = frequent_itemsets(create_baskets_df(spark, TEXTBOOK_BASKETS), 3)
    assert collect_labelled_patterns(result_df) == [
        (label, 3) for label in sorted(expected)
    ]


@pytest.mark.parametrize(
    ("lists", "threshold", "expected"),
    [
        pytest.param([["a"], ["a"]], 1, [], id="single items are not reported"),
        pytest.param([[*"aab"], [*"abb"]], 2, [("a b", 2)], id="repeats count once"),
        pytest.param([[*"aabb"], ["c"]], 2, [], id="frequent only by repeats"),
        pytest.param([["a", "b", None], None, [*"ab"]], 2, [("a b", 2)], id="nulls"),
        pytest.param([[*"ab"], ["c"]], 0, [("a b", 1)], id="a count of 0 acts as 1"),
        pytest.param([[*"ab"]], 2, [], id="count above the number of baskets"),
        pytest.param([], Threshold(0.1), [], id="no baskets"),
        pytest.param(
            [[*"ab"]] * 7 + [["z"]] * 93, 7, [("a b", 7)], id="exactly at the count"
        ),
        pytest.param(
            [[*"ab"], [*"ab"], [*"cd"], None],
            Threshold(0.5),
            [("a b", 2)],
            id="empty counts",
        ),
        pytest.param(
            [["a b", "c"], ["a", "b c"]], 1, [("a b c", 1)] * 2, id="equal labels"
        ),
        pytest.param(
            [["a\0b", "x"], ["a\0c", "x"]], 2, [], id="items differ after a NUL"
        ),
    ],
)
def test_edge_cases(spark, lists, threshold, expected):
    assert (
        collect_labelled_patterns(
            frequent_itemsets(create_baskets_df(spark, lists), threshold)
        )
        == expected
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        SMALL_BATCHES_CONF,
        HEAVY_GROUPS_CONF,
        NO_TASK_MINING_CONF,
        LONG_BASKETS_CONF,
        HEAVY_GROUPS_CONF | NO_BROADCAST_CONF,
    ],
    ids=[
        "default",
        "tiny batches",
        "heavy",
        "no task mining",
        "giants",
        "no broadcast",
    ],
)
def test_every_execution_path_matches_brute_force(spark, configure, limits):
    configure(limits)
    baskets = [
        *generate_random_baskets(1, n_baskets=300),
        list(range(12)),
        list(range(1, 12)),
    ]
    result_df = frequent_itemsets(
        create_baskets_df(spark, baskets, "int"), 8, min_size=1
    )
    assert collect_by_itemset(result_df) == brute_force_supports(baskets, 8, min_size=1)


@pytest.mark.parametrize("num_groups", [1, 17])
def test_result_is_independent_of_input_order_and_group_count(spark, num_groups):
    baskets = generate_random_baskets(2)
    reversed_baskets = [items and items[::-1] for items in reversed(baskets)]
    result_df = frequent_itemsets(
        create_baskets_df(spark, reversed_baskets, "long"), 2, num_groups=num_groups
    )
    assert collect_by_itemset(result_df) == brute_force_supports(baskets, 2)


def mine_by_intersection(prefix, tidsets, min_count):
    """Yield frequent extensions of ``prefix`` with their supports (Eclat).

    ``tidsets`` maps each item to the IDs of the baskets containing both it and ``prefix``.
    """
    frequent_items = sorted(item for item in tidsets if len(tidsets[item]) >= min_count)
    for index, item in enumerate(frequent_items):
        yield (*prefix, item), len(tidsets[item])
        intersections = {
            other: tidsets[item] & tidsets[other]
            for other in frequent_items[index + 1 :]
        }
        yield from mine_by_intersection((*prefix, item), intersections, min_count)


def test_result_matches_tidset_intersection(spark, medium_dir):
    purchases_df = Tables(spark, medium_dir).purchases()
    tidsets = defaultdict(set)
    for basket_id, items in enumerate(collect_ordered_column(purchases_df)):
        for item in items:
            tidsets[item].add(basket_id)
    result_df = frequent_itemsets(purchases_df, 10, min_size=1)
    assert collect_by_itemset(result_df) == dict(mine_by_intersection((), tidsets, 10))


@PARAMETRIZE_MINING_PATHS
@pytest.mark.parametrize("size", [1, 2, 3])
def test_size_limits(spark, configure, limits, size):
    configure(limits)
    baskets = generate_random_baskets(3)
    result_df = frequent_itemsets(
        create_baskets_df(spark, baskets, "long"), 2, min_size=size, max_size=size
    )
    assert collect_by_itemset(result_df) == brute_force_supports(baskets, 2, size, size)


@PARAMETRIZE_MINING_PATHS
def test_threshold_is_applied_per_segment(spark, configure, limits):
    configure(limits)
    segments = {
        "big": generate_random_baskets(4, 200),
        "small": generate_random_baskets(5, 40),
        None: generate_random_baskets(6, 60),
    }
    rows = [(name, items) for name, baskets in segments.items() for items in baskets]
    baskets_df = spark.createDataFrame(rows, "shop string, items array<long>")
    result_rows = frequent_itemsets(baskets_df, Threshold(0.05), by=["shop"]).collect()
    assert {
        (row["shop"], tuple(row["items"]), row["support"]) for row in result_rows
    } == {
        (name, *pattern)
        for name, baskets in segments.items()
        for pattern in brute_force_supports(baskets, len(baskets) // 20).items()
    }


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
def test_items_are_pruned_and_ranked_per_segment(spark, configure, limits):
    configure(limits)
    baskets = [
        (0, "ab"),
        (0, "abc"),
        (0, "a"),
        (2**40, "abc"),
        (2**40, "bc"),
        (2**40, "c"),
        (7, "a"),
    ]
    baskets_df = spark.createDataFrame(
        [(segment, name, [*name, None], 1, 2) for segment, name in baskets],
        "segment long, name string, items array<string>, support long, min_count long",
    )
    dictionary = itemsets.frequent_dictionary(baskets_df, scope="segment")
    ranked_df = dictionary.to_ranks(baskets_df).selectExpr(
        "segment", "name", "sort_array(items) AS items"
    )
    retained_items = {
        row[:2]: "".join(row["items"])
        for row in dictionary.to_items(ranked_df).collect()
    }
    assert [retained_items[basket] for basket in baskets] == [
        "ab",
        "ab",
        "a",
        "cb",
        "cb",
        "c",
        "",
    ]


def test_itemsets_by_key_mines_each_key_independently(spark):
    rows = [(1, [*"ab"]), (2, [*"ab"]), (2, [*"cd"]), (2, [*"cd"])]
    result_df = itemsets_by_key(
        spark.createDataFrame(rows, "key int, items array<string>"), "key", 2
    )
    assert [tuple(row) for row in result_df.collect()] == [(2, ["c", "d"], 2)]


@PARAMETRIZE_MINING_PATHS
def test_weights_and_totals(spark, configure, limits):
    configure(limits)
    rows = [
        (items, 1 + n % 3, n % 5 or None)
        for n, items in enumerate(generate_random_baskets(7))
    ]
    baskets_df = spark.createDataFrame(rows, "items array<long>, copies int, spent int")
    result_df = frequent_itemsets(
        baskets_df, Threshold(0.025), weight="copies", totals={"spent": 9}
    )
    supports = brute_force_supports(
        [items for items, copies, _ in rows for _ in range(copies)], 6
    )
    spend_totals = {
        s: sum(spent or 0 for items, _, spent in rows if clean(items) >= set(s))
        for s in supports
    }
    assert {tuple(row["items"]): row[1:] for row in result_df.collect()} == {
        itemset: (supports[itemset], total)
        for itemset, total in spend_totals.items()
        if total >= 9
    }


@PARAMETRIZE_MINING_PATHS
@pytest.mark.parametrize(
    ("option", "pick"), [("rarest_share", min), ("commonest_share", max)]
)
def test_filters_by_ratio_of_itemset_support_to_item_support(
    spark, configure, limits, option, pick
):
    configure(limits)
    # Duplicates give item 20 more occurrences than item 21, although its support is much lower.
    baskets = [*generate_random_baskets(8), *[[20] * 30 + [21]] * 2, *[[21]] * 20]
    supports = brute_force_supports(baskets, 2, min_size=1)
    result_df = frequent_itemsets(
        create_baskets_df(spark, baskets, "long"), 2, **{option: Fraction(1, 3)}
    )
    assert collect_by_itemset(result_df) == {
        itemset: support
        for itemset, support in brute_force_supports(baskets, 2).items()
        if 3 * support >= pick(supports[item,] for item in itemset)
    }


@pytest.mark.parametrize(
    "limits",
    [{}, HEAVY_GROUPS_CONF, NO_BROADCAST_CONF],
    ids=["light", "heavy", "large"],
)
def test_itemsets_with_excluded_pairs_are_dropped(spark, configure, limits):
    configure(limits)
    baskets = generate_random_baskets(9)
    pairs = [(0, 1), (4, 2), (3, 0), (0, 99)]
    excluded_pairs_df = spark.createDataFrame(pairs, "item long, other long")
    assert collect_by_itemset(
        frequent_itemsets(
            create_baskets_df(spark, baskets, "long"), 4, apart=excluded_pairs_df
        )
    ) == {
        itemset: support
        for itemset, support in brute_force_supports(baskets, 4).items()
        if not any(set(pair) <= set(itemset) for pair in pairs)
    }


def test_group_size_stays_within_task_limit(spark, configure, monkeypatch):
    configure(HEAVY_GROUPS_CONF)
    max_group_sizes = []
    original_finish = growth._finish

    def spy_finish(df, *args):
        sizes_df = df.groupBy("segment", "prefix").agg(
            F.sum(F.size("rest") + 1).alias("cells")
        )
        max_group_sizes.append(sizes_df.agg(F.max("cells")).first()[0])
        return original_finish(df, *args)

    monkeypatch.setattr(growth, "_finish", spy_finish)
    baskets = [
        [0, 1, *(items or [])] for items in generate_random_baskets(10, n_baskets=600)
    ]
    result_df = frequent_itemsets(create_baskets_df(spark, baskets, "long"), 20)
    assert collect_by_itemset(result_df) == brute_force_supports(baskets, 20)
    assert 0 < max(max_group_sizes) <= HEAVY_GROUPS_CONF[TASK_CELLS.key]


def test_long_basket_is_not_expanded_into_all_pairs(spark):
    baskets = [list(range(5_000)), [1, 2, 3], [7, 4_000]]
    baskets_df = create_baskets_df(spark, baskets, "long")
    weighted_df = itemsets.assign_single_segment(
        baskets_df.withColumn("support", lit(1)), 2
    )
    conditional_df = to_conditional_rows(weighted_df, ["support"])
    assert (
        project_long_baskets(conditional_df, ["support"], 100)
        .agg(F.sum("cells"))
        .first()[0]
        < 5_020
    )
    assert collect_by_itemset(frequent_itemsets(baskets_df, 2)) == dict.fromkeys(
        brute_force_supports(baskets[1:], 1), 2
    )


@pytest.mark.parametrize("n_giants", [2, 10])
def test_long_basket_projection_expands_only_shared_items(spark, n_giants):
    """Adjacent long baskets share three items, and every item is frequent."""
    long_baskets_df = spark.range(n_giants).selectExpr(
        "sequence(id * 11997, id * 11997 + 11999) AS items"
    )
    baskets_df = long_baskets_df.union(
        spark.range(12_000 * n_giants).select(array("id"))
    )
    weighted_df = itemsets.assign_single_segment(
        baskets_df.withColumn("support", lit(1)), 2
    )
    projected_df = project_long_baskets(
        to_conditional_rows(weighted_df, ["support"]), ["support"], 2_000
    )
    assert projected_df.agg(F.sum("cells")).first()[0] < 24_010 * n_giants
    overlaps = [
        range(11_997 * index, 11_997 * index + 3) for index in range(1, n_giants)
    ]
    assert collect_by_itemset(frequent_itemsets(baskets_df, 2)) == brute_force_supports(
        overlaps * 2, 2
    )


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_overlapping_and_duplicate_long_baskets_match_brute_force(
    spark, configure, min_count
):
    configure(LONG_BASKETS_CONF)
    baskets = [list(range(start, start + 8)) for start in (0, 0, 5, 6, 12, 30)] + [
        [6, 7, 31, 32]
    ]
    result_df = frequent_itemsets(create_baskets_df(spark, baskets, "long"), min_count)
    assert collect_by_itemset(result_df) == brute_force_supports(baskets, min_count)


@PARAMETRIZE_MINING_PATHS
def test_cost_budget_prunes_search_of_long_patterns(spark, configure, limits):
    configure(limits)
    cost_by_item = {item: 1_300 + 10 * item for item in range(40)}
    costs_df = spark.createDataFrame(cost_by_item.items(), "item long, cost long")
    result_df = frequent_itemsets(
        create_baskets_df(spark, [list(range(41))] * 2, "long"), 2, costs=costs_df
    )
    assert collect_by_itemset(result_df) == {
        itemset: 2
        for itemset in brute_force_supports([range(40)], 1, max_size=3)
        if sum(map(cost_by_item.get, itemset)) <= itemsets.COST_BUDGET
    }


def test_hot_key_entries_are_not_collected_into_arrays(spark, configure, monkeypatch):
    configure({HOT_KEY_ROWS.key: 1_000})
    max_basket_sizes = []
    original_frequent_dictionary = itemsets.frequent_dictionary

    def spy_frequent_dictionary(df):
        max_basket_sizes.append(df.agg(F.max(F.size("items"))).first()[0])
        return original_frequent_dictionary(df)

    monkeypatch.setattr(itemsets, "frequent_dictionary", spy_frequent_dictionary)
    baskets = generate_random_baskets(15)
    regular_df = create_baskets_df(spark, baskets, "long").select(
        "basket_id", explode_outer("items")
    )
    hot_key_df = spark.range(9_000).selectExpr("-1L AS basket", "3 + id DIV 2 AS item")
    other_hot_key_df = spark.range(4_500, 12_000).selectExpr(
        "-2L AS basket", "id AS item"
    )
    result_df = itemsets.mine_itemsets_from_entries(
        hot_key_df.union(other_hot_key_df).union(regular_df), "basket", "item", 2
    )
    assert collect_by_itemset(result_df) == brute_force_supports(
        [*baskets, range(3, 12), *[range(4_500, 4_503)] * 2], 2
    )
    assert max_basket_sizes == [max(len(clean(items)) for items in baskets)]


@pytest.mark.parametrize(
    "options",
    [
        {"num_groups": 0},
        {"min_size": 0},
        {"max_size": 1},
        {"rarest_share": Fraction(3, 2)},
        {"rarest_share": Fraction(1, 2), "by": ["basket_id"]},
        {"rarest_share": Fraction(1, 2), "commonest_share": Fraction(1, 3)},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        frequent_itemsets(create_baskets_df(spark, TEXTBOOK_BASKETS), 3, **options)


def test_rejects_plain_float_threshold(spark):
    with pytest.raises(TypeError):
        frequent_itemsets(create_baskets_df(spark, TEXTBOOK_BASKETS), 0.5)
