"""Tests for column pruning, predicate pushdown and shuffle avoidance in report query plans."""

import pytest

from pannier.plans import (
    itemsets,
    lines,
    preparation,
    rules,
    summaries,
)
from tests.support import get_physical_plan

#: Cross joins and row-at-a-time Python UDFs.
UNWANTED_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def test_mining_reads_only_item_column(spark, small_dir, checkpointed_plans):
    result_df = summaries.purchase_threshold_sweep(spark, small_dir)
    for plan in [*checkpointed_plans, get_physical_plan(result_df)]:
        assert "ReadSchema: struct<product_ids:array<bigint>>" in plan


def test_training_period_filter_is_pushed_down(spark, small_dir, checkpointed_plans):
    rules.rule_recommender_holdout(spark, small_dir)
    assert (
        "PushedFilters: [IsNotNull(bought_at), LessThan(bought_at,"
        in checkpointed_plans[0]
    )


def test_pruning_with_small_dictionary_avoids_shuffle(spark, small_dir):
    assert "Exchange" not in get_physical_plan(
        preparation.pruned_purchases(spark, small_dir)
    )
