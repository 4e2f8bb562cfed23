"""Reports that compare patterns across outcomes, weeks, seasons and sales areas."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.functions.dates import is_before_date, week_start
from pannier.mining.contrast import (
    mine_emerging_itemsets,
    mine_outcome_subgroups,
    compare_segments,
)
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.joins import join_lookup
from pannier.operators.pattern_stats import supports_by_segment
from pannier.operators.thresholds import Threshold
from pannier.plans.common import (
    MIN_COUNT_FLOOR,
    SPRING_START,
    STANDARD_THRESHOLD,
    format_patterns,
)
from pannier.runtime.scratch import measure
from pannier.sources.tables import Tables


def lapse_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shopper trait combinations with at least 1.5 times the overall card lapse rate."""
    profiles = Tables(spark, data_dir).trait_lists()
    subgroups = mine_outcome_subgroups(
        profiles, "lapsed", Threshold(0.05, MIN_COUNT_FLOOR), Fraction(3, 2)
    )
    return format_patterns(
        subgroups, "support", col("n_positive").alias("n_lapsed"), "lift"
    )


def weekly_pattern_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly support per frequent itemset, including weeks where it is rare or absent."""
    purchases = (
        Tables(spark, data_dir)
        .purchases()
        .withColumn("week_start", week_start("bought_at"))
    )
    weekly_supports = supports_by_segment(
        purchases, frequent_itemsets(purchases, STANDARD_THRESHOLD), "week_start"
    )
    share = col("support") / col("n_baskets")
    return format_patterns(
        weekly_supports,
        "week_start",
        col("support").alias("week_support"),
        share.alias("share"),
    )


def seasonal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets whose relative support at least doubled or halved from winter to spring."""
    purchases = Tables(spark, data_dir).purchases()
    itemsets = mine_emerging_itemsets(
        purchases,
        ~is_before_date("bought_at", SPRING_START),
        STANDARD_THRESHOLD,
        Fraction(2),
    )
    return format_patterns(itemsets, "early_support", "late_support", "trend")


def area_pattern_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patterns across sales areas, with exact support even where they are infrequent."""
    tables = Tables(spark, data_dir)
    areas = measure(tables.read("outlets").select("outlet_id", "area"))
    purchases = join_lookup(tables.purchases(), areas, ["outlet_id"])
    contrast = compare_segments(purchases, "area", Threshold(0.005, MIN_COUNT_FLOOR))
    return format_patterns(contrast, "area", "support", "total_support", "ratio")
