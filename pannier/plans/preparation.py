"""Reports that clean, rank, prune, encode and shard the shop's baskets before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, size, sort_array

from pannier.functions.items import join_with_spaces
from pannier.jobs.exports import export_encoded, export_shards
from pannier.mining.core import find_dense_core
from pannier.operators.baskets import (
    explode_baskets,
    collapse_baskets,
    conditional_baskets,
    dedupe_items,
    prune_baskets,
)
from pannier.operators.items import ItemDictionary
from pannier.operators.thresholds import resolve_min_count
from pannier.plans.common import STANDARD_THRESHOLD, n_items
from pannier.runtime.scratch import new_scratch_path
from pannier.sources.tables import Tables

N_SHARDS = 8


def frequency_list(baskets: DataFrame) -> ItemDictionary:
    """Build a rank dictionary of items whose occurrence count meets the standard threshold."""
    return ItemDictionary.from_baskets(
        baskets, resolve_min_count(STANDARD_THRESHOLD, baskets)
    )


def dedupe_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort each basket's items, counting the nulls and duplicates removed."""
    baskets = Tables(spark, data_dir).product_lists()
    deduped = dedupe_items(
        baskets.withColumn("n_entries", coalesce(array_size("items"), lit(0)))
    )
    return deduped.select(
        "basket_id",
        join_with_spaces(sort_array("items")).alias("products"),
        n_items(),
        (col("n_entries") - size("items")).alias("n_removed"),
    )


def distinct_shopper_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shopper and trait, dropping null and duplicate traits."""
    traits = explode_baskets(
        dedupe_items(Tables(spark, data_dir).trait_lists()), "shopper_id"
    )
    return traits.select("shopper_id", col("item").alias("trait"))


def rank_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frequent products by descending occurrence count."""
    ranks = frequency_list(Tables(spark, data_dir).product_lists()).ranks
    return ranks.withColumnsRenamed({"item": "product_id", "rank": "item_rank"})


def pruned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each basket to its frequent products, ordered by descending frequency."""
    baskets = Tables(spark, data_dir).product_lists().select("basket_id", "items")
    pruned = prune_baskets(baskets, frequency_list(baskets))
    return pruned.select(
        "basket_id", join_with_spaces("items").alias("products"), n_items()
    )


def collapse_equal_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate identical pruned baskets into fewer, weighted rows that yield the same patterns."""
    purchases = Tables(spark, data_dir).purchases().select("items")
    dictionary = frequency_list(purchases)
    collapsed = dictionary.to_items(collapse_baskets(dictionary.to_ranks(purchases)))
    return collapsed.select(
        join_with_spaces(sort_array("items")).alias("products"), "weight"
    )


def encoded_purchases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write baskets as ascending arrays of item ranks, along with the item dictionary."""
    baskets = Tables(spark, data_dir).product_lists().select("basket_id", "items")
    folder = folder or new_scratch_path(spark, "encoded")
    encoded = export_encoded(baskets, frequency_list(baskets), folder)
    return encoded.select(
        "basket_id", join_with_spaces("item_ranks").alias("item_ranks")
    )


def product_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent product's conditional pattern base (weighted prefix paths)."""
    baskets = Tables(spark, data_dir).product_lists()
    return conditional_baskets(baskets, frequency_list(baskets)).select(
        col("item").alias("product_id"),
        join_with_spaces("prefix").alias("prefix"),
        "weight",
    )


def purchase_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write baskets as overlapping shards that can be read and mined independently."""
    baskets = Tables(spark, data_dir).product_lists().select("basket_id", "items")
    folder = folder or new_scratch_path(spark, "shards")
    shards = export_shards(baskets, frequency_list(baskets), N_SHARDS, folder)
    return shards.select(
        "basket_id", "group_id", join_with_spaces("items").alias("products")
    )


def dense_basket_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune baskets to the dense core needed to mine patterns of four or more products."""
    baskets = Tables(spark, data_dir).product_lists().select("basket_id", "items")
    core = find_dense_core(
        baskets, resolve_min_count(STANDARD_THRESHOLD, baskets), min_size=4
    )
    return core.select(
        "basket_id", join_with_spaces(sort_array("items")).alias("products")
    )
