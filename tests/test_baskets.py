"""Tests for support thresholds, item tables, and basket pruning, encoding and sharding."""

import math

import pytest

from pannier import (
    ItemDictionary,
    Threshold,
    conditional_baskets,
    count_patterns,
    decode_baskets,
    dedupe_items,
    encode_baskets,
    frequent_items,
    item_counts,
    label_patterns,
    prune_baskets,
    rank_items,
    shard_baskets,
    support_threshold,
)
from pannier.mining.core import find_dense_core
from pannier.mining.shards import mine_shards
from tests.support import (
    NO_BROADCAST_CONF,
    TEXTBOOK_BASKETS,
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    collect_ordered_column,
    generate_random_baskets,
)


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "joined"])
def dictionary(request, spark, configure):
    configure(request.param)
    return ItemDictionary.from_baskets(create_baskets_df(spark, TEXTBOOK_BASKETS), 3)


@pytest.mark.parametrize(
    ("threshold", "n_baskets", "min_count"),
    [
        (Threshold(0.5), 5, 2),
        (Threshold(0.29), 100, 28),
        (Threshold(0.1), 0, 1),
        (Threshold(0.1, 5), 9, 5),
    ],
)
def test_min_count_is_truncated_in_double_precision(
    spark, threshold, n_baskets, min_count
):
    assert threshold.min_count(n_baskets) == min_count
    assert support_threshold(spark.range(n_baskets), threshold).first() == (
        n_baskets,
        min_count,
    )


@pytest.mark.parametrize("arguments", [(-0.1,), (math.nan,), (math.inf,), (0.1, -1)])
def test_rejects_invalid_thresholds(arguments):
    with pytest.raises(ValueError):
        Threshold(*arguments)


def test_dedupe_items_preserves_all_baskets(spark):
    baskets_df = create_baskets_df(spark, [["b", None, "a", "b"], None, [], [None]])
    assert collect_ordered_column(dedupe_items(baskets_df)) == [["b", "a"], [], [], []]


def test_item_counts_include_duplicates(spark):
    counts_df = item_counts(
        create_baskets_df(spark, [["a", "a", None], None, ["a", "b"]])
    )
    assert dict(counts_df.collect()) == {"a": 3, "b": 1}


def test_ranks_break_ties_by_item(spark):
    ranks_df = rank_items(
        frequent_items(item_counts(create_baskets_df(spark, TEXTBOOK_BASKETS)), 3)
    )
    assert ranks_df.orderBy("rank").collect() == list(
        zip("cfabmp", [4, 4, 3, 3, 3, 3], range(6))
    )


def test_prune_preserves_emptied_baskets(spark, dictionary):
    baskets_df = create_baskets_df(
        spark, [*TEXTBOOK_BASKETS, ["z"], None, ["p", None, "c", "p"]]
    )
    pruned = [
        "".join(items)
        for items in collect_ordered_column(prune_baskets(baskets_df, dictionary))
    ]
    assert pruned == ["cfamp", "cfabm", "fb", "cbp", "cfamp", "", "", "cp"]


def test_encode_and_decode_preserve_duplicates(spark, dictionary):
    encoded_df = encode_baskets(
        create_baskets_df(spark, [[*"pzcp"], None, [None, "b"]]), dictionary
    )
    assert collect_ordered_column(encoded_df, "item_ranks") == [[0, 5, 5], [], [3]]
    assert collect_ordered_column(decode_baskets(encoded_df, dictionary)) == [
        [*"cpp"],
        [],
        ["b"],
    ]


def test_decode_preserves_item_order(spark, dictionary):
    encoded_df = create_baskets_df(spark, [[5, 0, 3, 0]], "long").withColumnRenamed(
        "items", "item_ranks"
    )
    assert collect_ordered_column(decode_baskets(encoded_df, dictionary)) == [[*"pcbc"]]


def test_conditional_baskets(spark, dictionary):
    rows = conditional_baskets(
        create_baskets_df(spark, TEXTBOOK_BASKETS), dictionary
    ).collect()
    actual = sorted(
        f"{item}:{''.join(prefix)}:{weight}" for item, prefix, weight in rows
    )
    expected = (
        "a:cf:3 b:c:1 b:cfa:1 b:f:1 c::4 f::1 f:c:3 m:cfa:2 m:cfab:1 p:cb:1 p:cfam:2"
    )
    assert actual == expected.split()


@pytest.mark.parametrize("num_groups", [3, 4])
def test_six_items_are_split_into_three_shards(spark, num_groups):
    baskets_df = create_baskets_df(spark, TEXTBOOK_BASKETS)
    shards_df = shard_baskets(
        baskets_df, ItemDictionary.from_baskets(baskets_df, 3), num_groups
    )
    actual = sorted(
        f"{r['basket_id']}/{r['group_id']}{''.join(r['items'])}"
        for r in shards_df.collect()
    )
    assert " ".join(actual) == (
        "0/0cf 0/1cfa 0/2cfamp 1/0cf 1/1cfab 1/2cfabm 2/0f 2/1fb "
        "3/0c 3/1cb 3/2cbp 4/0cf 4/1cfa 4/2cfamp"
    )


def test_sharding_rejects_zero_groups(spark, dictionary):
    with pytest.raises(ValueError):
        shard_baskets(create_baskets_df(spark, TEXTBOOK_BASKETS), dictionary, 0)


def test_merge_corrects_undercounted_shard_support(spark):
    baskets_df = create_baskets_df(spark, [[1, 2, 3], [1, 2, 3], [1, 2], [1]], "long")
    merged_df = mine_shards(
        shard_baskets(baskets_df, ItemDictionary.from_baskets(baskets_df, 2), 2), 2
    )
    assert count_patterns(merged_df).first()["n_patterns"] == 4
    assert merged_df.orderBy("items").first() == ([1, 2], 3, 2, 2)


def test_merged_shards_match_brute_force(spark):
    baskets = generate_random_baskets(11)
    baskets_df = create_baskets_df(spark, baskets, "long")
    shards_df = shard_baskets(baskets_df, ItemDictionary.from_baskets(baskets_df, 3), 5)
    assert collect_by_itemset(mine_shards(shards_df, 3)) == brute_force_supports(
        baskets, 3
    )


def test_labels_sort_as_utf16_text(spark):
    emoji = "\N{SLICE OF PIZZA}"
    full_width = "\N{FULLWIDTH TILDE}"
    string_labels_df = label_patterns(
        create_baskets_df(spark, [[full_width, emoji, "b", ""]])
    )
    numeric_labels_df = label_patterns(create_baskets_df(spark, [[2, 10, -1]], "long"))
    assert string_labels_df.first()["pattern"] == f" b {emoji} {full_width}"
    assert numeric_labels_df.first()["pattern"] == "-1 10 2"


def test_dense_core_handles_cascading_pruning(spark):
    chain = [[n, n + 1] for n in range(10, 18)]
    baskets_df = create_baskets_df(spark, [[1, 2, 10], [1, 2, 2], None, *chain], "long")
    assert collect_ordered_column(
        find_dense_core(baskets_df, min_count=2, min_size=2)
    ) == [[1, 2], [1, 2]]
