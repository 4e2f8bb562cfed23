"""Contrast pattern mining: itemsets that distinguish outcomes, periods or segments."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from pannier.functions.ratios import to_exact_decimal, ratio_at_least
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.matching import ItemsetIndex
from pannier.operators.pattern_stats import supports_by_segment
from pannier.operators.thresholds import Threshold


def mine_outcome_subgroups(
    baskets: DataFrame, outcome: str, threshold: Threshold, min_lift: Fraction
) -> DataFrame:
    """Return frequent itemsets of any size that reach ``min_lift`` for a boolean ``outcome``.

    Baskets with a null outcome are ignored. ``n_positive`` counts an itemset's baskets with a true
    outcome, and ``lift`` is its positive rate divided by the base rate. The search prunes on the
    minimum ``n_positive`` needed to reach ``min_lift``.
    """
    labelled = baskets.filter(col(outcome).isNotNull()).withColumn(
        "n_positive", col(outcome)
    )
    n_baskets, n_positive = labelled.agg(count("*"), count_if(outcome)).first()
    min_count = threshold.min_count(n_baskets)
    base_rate = Fraction(n_positive, max(1, n_baskets))
    min_positive = max(1, math.ceil(min_lift * base_rate * min_count))
    return (
        frequent_itemsets(
            labelled, min_count, min_size=1, totals={"n_positive": min_positive}
        )
        .filter(ratio_at_least("n_positive", "support", min_lift * base_rate))
        .withColumn("lift", col("n_positive") / col("support") / float(base_rate))
    )


def mine_emerging_itemsets(
    baskets: DataFrame, is_late: Column, threshold: Threshold, min_growth: Fraction
) -> DataFrame:
    """Return itemsets whose relative support changed by a factor of at least ``min_growth``.

    An itemset must be frequent in at least one period. Baskets where ``is_late`` is null are
    ignored. The result has ``early_support``, ``late_support`` and ``trend`` (rising or falling),
    and is empty if either period has no baskets.
    """
    late = col("late")
    period_baskets = baskets.select("items", is_late.alias("late")).filter(
        late.isNotNull()
    )
    n_early, n_late = period_baskets.agg(count_if(~late), count_if(late)).first()
    candidates = (
        frequent_itemsets(period_baskets, threshold, by=["late"])
        .select("items")
        .distinct()
    )
    supports = ItemsetIndex(candidates).summarize(
        period_baskets,
        count_if(~late).alias("early_support"),
        count_if(late).alias("late_support"),
    )
    # Cross-multiply: scale both relative supports by the product of the period sizes.
    early_scaled = to_exact_decimal("early_support") * n_late
    late_scaled = to_exact_decimal("late_support") * n_early
    has_changed = ratio_at_least(
        late_scaled, early_scaled, min_growth
    ) | ratio_at_least(early_scaled, late_scaled, min_growth)
    trend = when(late_scaled > early_scaled, "rising").otherwise("falling")
    return supports.filter(has_changed & lit(n_early > 0 and n_late > 0)).withColumn(
        "trend", trend
    )


def compare_segments(
    baskets: DataFrame, segment: str, threshold: Threshold
) -> DataFrame:
    """Return the exact per-segment ``support`` of every itemset that is frequent in any segment.

    ``total_support`` is the sum over all segments, and ``ratio`` is the itemset's relative support
    in the segment divided by its overall relative support. Baskets with a null segment are ignored.
    """
    segmented_baskets = baskets.filter(col(segment).isNotNull())
    candidates = (
        frequent_itemsets(segmented_baskets, threshold, by=[segment])
        .select("items")
        .distinct()
    )
    itemset_window = Window.partitionBy("items")
    total_support = F.sum("support").over(itemset_window)
    overall_share = total_support / F.sum("n_baskets").over(itemset_window)
    ratio = col("support") / col("n_baskets") / overall_share
    supports = supports_by_segment(segmented_baskets, candidates, segment)
    return supports.withColumns({"total_support": total_support, "ratio": ratio})
