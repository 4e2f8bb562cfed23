"""Test sampling, sketches, randomization and compression against exact and planted results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if

from pannier import Threshold, frequent_itemsets
from pannier.mining.census import estimate_pattern_counts
from pannier.mining.chance import evaluate_itemset_significance, randomize_baskets
from pannier.mining.compression import mine_compressing_patterns
from pannier.mining.sampling import sample_baskets, sampled_itemsets
from pannier.operators.pattern_stats import estimated_quantiles, estimated_reach
from pannier.plans import estimates, summaries
from pannier.sources.tables import Tables
from tests.support import (
    create_baskets_df,
    brute_force_supports,
    collect_by_itemset,
    clean,
    collect_ordered_column,
    generate_random_baskets,
)

PLANTED_ITEMSETS = [(100, 101, 102), (110, 111)]


@pytest.fixture(scope="module")
def planted_lists():
    """Generate baskets of independent items, one very frequent, plus two planted itemsets."""
    rng = random.Random(30)
    probabilities = {
        (0,): 0.6,
        **{(item,): 0.12 for item in range(1, 30)},
        **dict.fromkeys(PLANTED_ITEMSETS, 0.08),
    }
    baskets = [
        [
            item
            for items, probability in probabilities.items()
            if rng.random() < probability
            for item in items
        ]
        for _ in range(2_000)
    ]
    return [*baskets, None, [], [0, 0, None]]


def members(row):
    return set(map(int, row["pattern"].split()))


def test_sample_is_independent_of_partitioning(spark):
    ids_df = spark.range(4_000)
    sample, repartitioned_sample = (
        set(sample_baskets(df, "id", 0.25).collect())
        for df in (ids_df, ids_df.repartition(7))
    )
    assert sample == repartitioned_sample
    assert 900 < len(sample) < 1_100


def test_large_table_preview_is_within_error_bound(spark):
    items_expr = (
        "CASE WHEN id % 80 = 0 THEN array(1, 2) WHEN id % 160 = 1 THEN array(3, 4) END"
    )
    baskets_df = spark.range(800_000).selectExpr("id", f"{items_expr} AS items")
    preview = sampled_itemsets(baskets_df, "id", min_share=0.01, error=0.0025)
    assert preview.n_sampled < preview.n_baskets / 8
    assert collect_by_itemset(preview.patterns, "est_share") == {
        (1, 2): pytest.approx(0.0125, abs=0.0025)
    }


def test_small_table_preview_uses_all_rows(spark, odd_dir, caplog):
    caplog.set_level("INFO", "pannier")
    baskets = collect_ordered_column(Tables(spark, odd_dir).product_lists())
    rows = estimates.purchase_preview(spark, odd_dir).collect()
    assert "a sample of 300 out of 300 baskets" in caplog.text
    assert {tuple(sorted(members(row))): row["est_share"] for row in rows} == {
        itemset: support / 300
        for itemset, support in brute_force_supports(baskets, 3).items()
    }


def test_estimates_pattern_counts_on_dense_data(spark, medium_dir):
    forecast = estimates.trait_pattern_forecast(spark, medium_dir).collect()
    exact_df = frequent_itemsets(
        Tables(spark, medium_dir).trait_lists(), forecast[-1]["min_count"]
    )
    counts_df = exact_df.agg(
        *(count_if(col("support") >= row["min_count"]) for row in forecast)
    )
    assert [row["est_patterns"] for row in forecast] == pytest.approx(
        counts_df.first(), rel=0.15
    )


def test_estimates_small_pattern_counts_exactly(spark, odd_dir):
    baskets = [row["items"] for row in Tables(spark, odd_dir).trait_lists().collect()]
    for row in estimates.trait_pattern_forecast(spark, odd_dir).collect():
        assert row["est_patterns"] == len(
            brute_force_supports(baskets, row["min_count"])
        )


def test_estimates_pattern_explosion_without_enumeration(spark):
    baskets_df = create_baskets_df(
        spark, [list(range(100, 122))] * 3 + generate_random_baskets(31), "long"
    )
    thresholds = {
        "low": Threshold(0.0, 3),
        "high": Threshold(0.0, 4),
        "none": Threshold(2.0),
    }
    forecast_df = estimate_pattern_counts(baskets_df, thresholds).select(
        "threshold", "est_patterns"
    )
    assert dict(forecast_df.collect()) == {
        "low": pytest.approx(2**22, rel=0.15),
        "high": len(brute_force_supports(generate_random_baskets(31), 4)),
        "none": 0,
    }


def test_approx_reach_on_edge_case_rows(spark, odd_dir):
    purchases = Tables(spark, odd_dir).purchases().collect()
    rows = estimates.approx_pattern_reach(spark, odd_dir).collect()
    assert len(rows) == len(
        brute_force_supports([row["items"] for row in purchases], 5)
    )
    for row in rows:
        shoppers = [
            p["shopper_id"] for p in purchases if members(row) <= set(p["items"])
        ]
        assert row["support"] == len(shoppers)
        assert row["est_shoppers"] == pytest.approx(len(clean(shoppers)), abs=1)


def test_approx_spend_on_edge_case_rows(spark, odd_dir):
    totals, products = Counter(), {}
    for scan in set(Tables(spark, odd_dir).read("till_scans").collect()):
        totals[scan["receipt_id"]] += scan["amount_cents"] or 0
        products.setdefault(scan["receipt_id"], set()).add(scan["product_id"])
    rows = estimates.approx_pattern_spend(spark, odd_dir).collect()
    assert len(rows) == len(brute_force_supports(products.values(), 5))
    for row in rows:
        amounts = sorted(
            totals[receipt]
            for receipt, items in products.items()
            if members(row) <= items
        )
        assert row[1:] == (
            len(amounts),
            *(amounts[math.ceil(q * len(amounts)) - 1] for q in (0.5, 0.9)),
        )


def test_sketches_are_within_tolerance_for_high_support_pattern(spark):
    baskets_df = spark.range(200_000).selectExpr(
        "array(1L, 2L) AS items", "id DIV 2 AS who", "id"
    )
    patterns_df = spark.sql("SELECT array(1L, 2L) AS items")
    reach = estimated_reach(baskets_df, patterns_df, "who").first()["reach"]
    assert reach == pytest.approx(100_000, rel=0.04)
    p90 = estimated_quantiles(baskets_df, patterns_df, "id", {"high": 0.9}).first()[
        "high"
    ]
    assert p90 == pytest.approx(180_000, abs=400)


def test_randomization_preserves_basket_sizes_and_item_counts(spark, planted_lists):
    basket_sets = list(map(clean, planted_lists))
    rows = randomize_baskets(
        create_baskets_df(spark, planted_lists, "long"), "basket_id", 2
    ).collect()
    for copy in range(2):
        randomized = [row["items"] for row in rows if row["copy"] == copy]
        assert sorted(len(set(items)) for items in randomized) == sorted(
            map(len, basket_sets)
        )
        assert Counter(x for items in randomized for x in items) == Counter(
            x for s in basket_sets for x in s
        )
        assert sum(set(PLANTED_ITEMSETS[0]) <= set(items) for items in randomized) < 15


def test_randomization_is_independent_of_batch_size_and_partitioning(
    spark, configure, monkeypatch, planted_lists
):
    monkeypatch.setattr("pannier.mining.chance.CIRCLE_BASKETS", 300)
    baskets_df = create_baskets_df(spark, planted_lists, "long")
    baseline = sorted(randomize_baskets(baskets_df, "basket_id", 2).collect())
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        sorted(randomize_baskets(baskets_df.repartition(7), "basket_id", 2).collect())
        == baseline
    )


def test_only_planted_patterns_are_significant(spark, planted_lists):
    result_df = evaluate_itemset_significance(
        create_baskets_df(spark, planted_lists, "long"), "basket_id", 60
    )
    significance = collect_by_itemset(result_df, "significant")
    assert (
        significance.keys()
        == brute_force_supports(planted_lists, 60, max_size=5).keys()
    )
    assert significance == {
        s: any(len(set(s) & set(p)) > 1 for p in PLANTED_ITEMSETS) for s in significance
    }


def test_compression_finds_exactly_the_planted_itemsets(spark, planted_lists):
    rows = mine_compressing_patterns(
        create_baskets_df(spark, planted_lists, "long")
    ).collect()
    supports = brute_force_supports(planted_lists, 1, max_size=3)
    assert sorted(tuple(row["items"]) for row in rows) == PLANTED_ITEMSETS
    for row in rows:
        assert row["usage"] == row["support"] == supports[tuple(row["items"])]
        assert row["bits_saved"] > 0


def test_compression_finds_both_rare_and_common_itemsets(spark):
    items_expr = "CASE WHEN id < 4 THEN array(-1L, -2L, -3L) WHEN id % 2 = 0 THEN array(-8L, -9L) END"
    baskets_df = spark.range(400_000).selectExpr(
        f"coalesce({items_expr}, array(id % 999)) AS items"
    )
    usages = collect_by_itemset(mine_compressing_patterns(baskets_df), "usage")
    assert usages == {(-3, -2, -1): 4, (-9, -8): 199_998}


def test_overlapping_patterns_do_not_cover_an_item_twice(spark):
    noise = [[item] for item in range(100, 900)]
    baskets = (
        [[1, 2, 3]] * 60 + [[1, 2]] * 90 + [[3, 4]] * 80 + [[1, 2, 3, 4]] * 5 + noise
    )
    usages = collect_by_itemset(
        mine_compressing_patterns(create_baskets_df(spark, baskets, "long")), "usage"
    )
    assert usages == {(1, 2): 95, (3, 4): 85, (1, 2, 3): 60}


@pytest.mark.parametrize(
    "report", [estimates.patterns_beyond_chance, summaries.purchase_code_table]
)
def test_reported_supports_are_exact_on_edge_case_rows(spark, odd_dir, report):
    supports = brute_force_supports(
        collect_ordered_column(Tables(spark, odd_dir).product_lists()), 1
    )
    reported = {
        tuple(sorted(members(r))): r["support"]
        for r in report(spark, odd_dir).collect()
    }
    assert (33, 34) in reported
    assert reported.items() <= supports.items()
