"""Test that Python operators are not chained in a stage, as each uses a worker process per core."""

import re

from pannier import Threshold, frequent_itemsets, shard_baskets
from pannier.models import completion
from pannier.operators.items import ItemDictionary
from pannier.runtime.settings import TASK_CELLS
from tests.support import TEXTBOOK_BASKETS, create_baskets_df


def count_python_operators(df, capsys):
    df.explain()
    return len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out))


def test_itemset_decoding_is_not_chained_with_mining(spark, configure, capsys):
    configure({TASK_CELLS.key: 15})
    result_df = frequent_itemsets(
        create_baskets_df(spark, TEXTBOOK_BASKETS), Threshold(0.6)
    )
    assert count_python_operators(result_df, capsys) == 1
    assert result_df.count() == 12


def test_shard_decoding_is_not_chained_with_encoding(spark, capsys):
    baskets_df = create_baskets_df(spark, TEXTBOOK_BASKETS)
    shards_df = shard_baskets(
        baskets_df, ItemDictionary.from_baskets(baskets_df, 3), num_groups=3
    )
    assert count_python_operators(shards_df, capsys) == 1
    assert shards_df.count() == 14


def test_completion_delegates_rank_encoding_to_miner(spark, capsys, monkeypatch):
    operator_counts = []
    original_frequent_pairs = completion.frequent_pairs

    def spy_frequent_pairs(baskets_df, *args, **kwargs):
        operator_counts.append(count_python_operators(baskets_df, capsys))
        return original_frequent_pairs(baskets_df, *args, **kwargs)

    monkeypatch.setattr(completion, "frequent_pairs", spy_frequent_pairs)
    model = completion.train_completion(create_baskets_df(spark, [[*"ab"]] * 5))
    assert operator_counts == [0]
    assert sorted(model.votes.frame.collect()) == [(0, 1, 200_000), (1, 0, 200_000)]


def test_weighted_window_decoding_is_not_chained_with_mining(spark, configure, capsys):
    configure({TASK_CELLS.key: 3})
    windows_df = spark.range(2).selectExpr(
        "id AS start", "array(1, 2) AS items", "id + 5 AS weight"
    )
    result_df = frequent_itemsets(
        windows_df, Threshold(0.5), by=["start"], weight="weight"
    )
    assert count_python_operators(result_df, capsys) == 1
    assert sorted(result_df.collect()) == [(0, [1, 2], 5), (1, [1, 2], 6)]
