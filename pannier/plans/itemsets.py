"""Frequent itemset reports for the shop's purchases, receipts and shopper profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.jobs.restartable import RestartableMining
from pannier.jobs.till_scans import mine_scans
from pannier.mining.anchored import anchored_itemsets
from pannier.mining.itemsets import frequent_itemsets, itemsets_by_key
from pannier.mining.shards import mine_shards, shard_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.patterns import count_patterns, label_patterns
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.plans.common import (
    MIN_COUNT_FLOOR,
    STANDARD_THRESHOLD,
    format_patterns,
    n_items,
)
from pannier.plans.preparation import N_SHARDS
from pannier.runtime.scratch import materialize, new_scratch_path
from pannier.sources.tables import Tables
from pannier.sources.text import (
    PLAIN_FORMAT,
    TUPLE_FORMAT,
    read_patterns,
    write_patterns_plain,
    write_patterns_tuple,
)


def mine_string_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine shopper traits at 10% minimum support. The data is dense and yields long patterns."""
    profiles = Tables(spark, data_dir).trait_lists()
    min_count = resolve_min_count(Threshold(0.1, MIN_COUNT_FLOOR), profiles)
    return format_patterns(frequent_itemsets(profiles, min_count), n_items(), "support")


def short_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine trait pairs and triples at a support threshold too low to enumerate all sizes."""
    profiles = Tables(spark, data_dir).trait_lists()
    itemsets = frequent_itemsets(
        profiles, Threshold(0.0002, MIN_COUNT_FLOOR), max_size=3
    )
    return format_patterns(itemsets, n_items(), "support")


def mine_till_scans(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group till scans into receipts, quarantine malformed scans, and write the mined patterns."""
    scans = Tables(spark, data_dir).read("till_scans")
    folder = folder or new_scratch_path(spark, "till-scans")
    patterns = mine_scans(scans, STANDARD_THRESHOLD, folder)
    return format_patterns(patterns, n_items(), "support", "share")


def mine_with_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Mine purchases in two runs, with the second resuming from the first run's checkpoint."""
    purchases = Tables(spark, data_dir).product_lists()
    folder = folder or new_scratch_path(spark, "restartable")
    threshold = Threshold(0.001, MIN_COUNT_FLOOR)
    RestartableMining(purchases, threshold, folder, n_parts=2).run(max_steps=3)
    resumed_job = RestartableMining(purchases, threshold, folder, n_parts=2)
    resumed_job.run()
    return format_patterns(resumed_job.patterns.read(), n_items(), "support")


def merge_shard_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each purchase shard independently and merge the overlapping results."""
    baskets = Tables(spark, data_dir).product_lists().select("items")
    min_count = resolve_min_count(STANDARD_THRESHOLD, baskets)
    shards = shard_baskets(
        baskets, ItemDictionary.from_baskets(baskets, min_count), N_SHARDS
    )
    return format_patterns(
        mine_shards(materialize(shards), min_count),
        "support",
        "least_support",
        "n_reports",
    )


def watched_set_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent proper supersets of each itemset on the buyers' watchlist."""
    tables = Tables(spark, data_dir)
    purchases = tables.purchases()
    min_count = resolve_min_count(Threshold(0.001, MIN_COUNT_FLOOR), purchases)
    patterns = label_patterns(
        anchored_itemsets(purchases, tables.watched_sets(), min_count)
    )
    return patterns.select("set_id", "pattern", "support", "anchor_support")


def itemsets_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each outlet with the same minimum count; null outlets form a separate group."""
    purchases = Tables(spark, data_dir).product_lists()
    min_count = resolve_min_count(Threshold(0.0002, at_least=3), purchases)
    patterns = label_patterns(itemsets_by_key(purchases, "outlet_id", min_count))
    return patterns.select("outlet_id", "pattern", "support")


def count_tag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tag patterns in recipe posts at the standard support threshold."""
    return count_patterns(
        frequent_itemsets(Tables(spark, data_dir).tag_lists(), STANDARD_THRESHOLD)
    )


def purchase_pattern_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write purchase patterns as ``(pattern,support)`` lines and read them back."""
    itemsets = frequent_itemsets(
        Tables(spark, data_dir).product_lists(), STANDARD_THRESHOLD
    )
    folder = folder or new_scratch_path(spark, "purchase-patterns")
    write_patterns_tuple(label_patterns(itemsets), folder)
    return read_patterns(spark, folder, TUPLE_FORMAT)


def tag_pattern_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write recipe tag patterns as ``pattern support`` lines and read them back."""
    itemsets = frequent_itemsets(
        Tables(spark, data_dir).tag_lists(), STANDARD_THRESHOLD
    )
    folder = folder or new_scratch_path(spark, "tag-patterns")
    write_patterns_plain(label_patterns(itemsets), folder)
    return read_patterns(spark, folder, PLAIN_FORMAT)
