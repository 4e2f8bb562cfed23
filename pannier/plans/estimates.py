"""Reports based on samples, sketches or randomized data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from pannier.mining.census import estimate_pattern_counts
from pannier.mining.chance import evaluate_itemset_significance
from pannier.mining.itemsets import frequent_itemsets
from pannier.mining.sampling import sampled_itemsets
from pannier.operators.baskets import group_into_baskets
from pannier.operators.pattern_stats import estimated_quantiles, estimated_reach
from pannier.operators.thresholds import Threshold
from pannier.plans.common import MIN_COUNT_FLOOR, STANDARD_THRESHOLD, format_patterns
from pannier.runtime.scratch import materialize
from pannier.sources.tables import Tables

LOW_SHARES = ("0.05", "0.02", "0.01", "0.005")


def purchase_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate itemsets with at least 1% support from a sample, within 0.25 percentage points."""
    purchases = Tables(spark, data_dir).product_lists()
    preview = sampled_itemsets(purchases, "basket_id", min_share=0.01, error=0.0025)
    return format_patterns(preview.patterns, "est_share")


def trait_pattern_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trait pattern counts at four low thresholds to anticipate pattern explosion."""
    thresholds = {
        share: Threshold(float(share), MIN_COUNT_FLOOR) for share in LOW_SHARES
    }
    return estimate_pattern_counts(Tables(spark, data_dir).trait_lists(), thresholds)


def approx_pattern_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per pattern to separate broad demand from a few heavy buyers."""
    purchases = Tables(spark, data_dir).purchases()
    pattern_reach = estimated_reach(
        purchases, frequent_itemsets(purchases, STANDARD_THRESHOLD), "shopper_id"
    )
    return format_patterns(pattern_reach, "support", col("reach").alias("est_shoppers"))


def approx_pattern_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile receipt total for each pattern."""
    scans = Tables(spark, data_dir).distinct_scans()
    total = coalesce(F.sum("amount_cents"), lit(0)).alias("total")
    receipts = materialize(
        group_into_baskets(scans, ["receipt_id"], "product_id", total)
    )
    quantiles = {"median_cents": 0.5, "p90_cents": 0.9}
    pattern_spend = estimated_quantiles(
        receipts, frequent_itemsets(receipts, STANDARD_THRESHOLD), "total", quantiles
    )
    return format_patterns(pattern_spend, "support", *quantiles)


def patterns_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for higher pattern support than in randomized purchases at a 5% false discovery rate."""
    results = evaluate_itemset_significance(
        Tables(spark, data_dir).purchases(), "basket_id", STANDARD_THRESHOLD
    )
    return format_patterns(
        results, "support", "expected_support", "p_value", "significant"
    )
