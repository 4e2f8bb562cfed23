"""Reports that summarize frequent itemsets: condensed representations, rankings and borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.mining import condensed
from pannier.mining.border import find_negative_border, sweep_thresholds
from pannier.mining.compression import mine_compressing_patterns
from pannier.mining.cover import greedy_cover
from pannier.mining.itemsets import frequent_itemsets
from pannier.mining.top import top_itemsets, top_patterns_per_item
from pannier.operators.thresholds import Threshold
from pannier.plans.common import (
    MIN_COUNT_FLOOR,
    STANDARD_THRESHOLD,
    format_patterns,
    n_items,
)
from pannier.sources.tables import Tables

SWEPT_SHARES = ("0.005", "0.01", "0.02", "0.05", "0.1", "0.5")


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed trait itemsets, which determine the support of every frequent itemset."""
    profiles = Tables(spark, data_dir).trait_lists()
    itemsets = condensed.closed_itemsets(profiles, Threshold(0.05, MIN_COUNT_FLOOR))
    return format_patterns(itemsets, n_items(), "support")


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent trait itemsets that have no frequent superset."""
    profiles = Tables(spark, data_dir).trait_lists()
    itemsets = condensed.maximal_itemsets(profiles, Threshold(0.02, MIN_COUNT_FLOOR))
    return format_patterns(itemsets, n_items(), "support")


def trait_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal generators: trait itemsets with no proper subset of equal support."""
    profiles = Tables(spark, data_dir).trait_lists()
    generators = condensed.minimal_generators(
        profiles, Threshold(0.05, MIN_COUNT_FLOOR)
    )
    return format_patterns(generators, n_items(), "support")


def top_purchase_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent product itemsets, without requiring a support threshold."""
    itemsets = top_itemsets(Tables(spark, data_dir).product_lists(), 500)
    return itemsets.select("place", "pattern", "support")


def top_patterns_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's top five patterns by support, as a lookup table for tag suggestions."""
    itemsets = frequent_itemsets(
        Tables(spark, data_dir).tag_lists(), Threshold(0.0005, MIN_COUNT_FLOOR)
    )
    return top_patterns_per_item(itemsets, 5).select(
        "item", "place", "pattern", "support"
    )


def purchase_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum count and number of patterns at six candidate support thresholds."""
    thresholds = {
        min_support: Threshold(float(min_support)) for min_support in SWEPT_SHARES
    }
    return sweep_thresholds(Tables(spark, data_dir).product_lists(), thresholds)


def purchase_negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal infrequent itemsets, which can be monitored to detect new patterns."""
    border = find_negative_border(
        Tables(spark, data_dir).purchases(), Threshold(0.005, MIN_COUNT_FLOOR)
    )
    return format_patterns(border, n_items(), "support")


def greedy_pattern_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 patterns that cover the most purchased items, avoiding near duplicates."""
    purchases = Tables(spark, data_dir).product_lists()
    cover = greedy_cover(
        purchases, frequent_itemsets(purchases, STANDARD_THRESHOLD), 20
    )
    return cover.select("pick_no", "pattern", "support", "gain")


def purchase_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets that best compress the purchases, with the bits saved by each."""
    code_table = mine_compressing_patterns(Tables(spark, data_dir).purchases())
    return format_patterns(code_table, n_items(), "support", "usage", "bits_saved")
