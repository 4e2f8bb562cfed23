"""Reports that build baskets from warehouse tables: orders, line items and an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from pannier.mining.itemsets import (
    frequent_itemsets,
    itemsets_by_key,
    mine_itemsets_from_entries,
)
from pannier.mining.shards import mine_shards, shard_baskets
from pannier.operators.baskets import attribute_baskets, group_into_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import join_lookup
from pannier.operators.ordering import quantile_bin
from pannier.operators.patterns import label_patterns
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.plans.common import MIN_COUNT_FLOOR, format_patterns
from pannier.runtime.scratch import materialize, measure
from pannier.sources.tables import Tables

BRAND_THRESHOLD = Threshold(0.003)


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand itemsets that occur in at least 0.3% of the orders with line items."""
    baskets = _order_baskets(Tables(spark, data_dir), "p_brand")
    return format_patterns(frequent_itemsets(baskets, BRAND_THRESHOLD), "support")


def order_size_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part size itemsets that occur in at least 0.5% of the orders with line items."""
    baskets = _order_baskets(Tables(spark, data_dir), "p_size")
    return format_patterns(frequent_itemsets(baskets, Threshold(0.005)), "support")


def order_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return part itemsets that occur in at least two orders."""
    line_items = Tables(spark, data_dir).read("lineitem")
    return format_patterns(
        mine_itemsets_from_entries(line_items, "l_orderkey", "l_partkey", min_count=2),
        "support",
    )


def brand_itemsets_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand itemsets per order status, at a threshold of 0.1% of all orders with line items."""
    tables = Tables(spark, data_dir)
    baskets = _order_baskets(tables, "p_brand")
    statuses = tables.read("orders").select("o_orderkey", "o_orderstatus")
    status_baskets = materialize(
        baskets.join(statuses.toDF("l_orderkey", "status"), "l_orderkey", "left")
    )
    itemsets = itemsets_by_key(
        status_baskets, "status", resolve_min_count(Threshold(0.001, 2), status_baskets)
    )
    return label_patterns(itemsets).select("status", "pattern", "support")


def sharded_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine brand itemsets in four independent shards and merge them into exact results."""
    baskets = _order_baskets(Tables(spark, data_dir), "p_brand").select("items")
    min_count = resolve_min_count(BRAND_THRESHOLD, baskets)
    shards = shard_baskets(
        baskets, ItemDictionary.from_baskets(baskets, min_count), num_groups=4
    )
    return format_patterns(
        mine_shards(materialize(shards), min_count), "support", "n_reports"
    )


def daily_event_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event type itemsets that occur in at least 1% of active user-days."""
    events = Tables(spark, data_dir).read("events").dropna(subset=["user_id", "ts"])
    group_keys = ["user_id", col("ts").cast("date").alias("day")]
    baskets = materialize(
        group_into_baskets(events, group_keys, "event_type").select("items")
    )
    return format_patterns(frequent_itemsets(baskets, Threshold(0.01)), "support")


def order_attribute_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets over order status, priority, year, market segment and price quartile."""
    tables = Tables(spark, data_dir)
    orders = tables.read("orders")
    customers = tables.read("customer").withColumnRenamed("c_custkey", "o_custkey")
    segments = measure(customers.select("o_custkey", "c_mktsegment"))
    attributes = {
        "status": col("o_orderstatus"),
        "priority": col("o_orderpriority"),
        "year": year("o_orderdate"),
        "segment": col("c_mktsegment"),
        "price": quantile_bin(orders, "o_totalprice", 4),
    }
    baskets = attribute_baskets(
        join_lookup(orders, segments, ["o_custkey"], "left"), attributes
    )
    itemsets = frequent_itemsets(
        materialize(baskets), Threshold(0.005, MIN_COUNT_FLOOR), weight="weight"
    )
    return format_patterns(itemsets, "support")


def _order_baskets(tables: Tables, attribute_col: str) -> DataFrame:
    """Build one basket per order with line items, from ``attribute_col`` of its matched parts."""
    parts = measure(
        tables.read("part").select(col("p_partkey").alias("l_partkey"), attribute_col)
    )
    line_items = tables.read("lineitem").select("l_orderkey", "l_partkey")
    enriched_line_items = join_lookup(line_items, parts, ["l_partkey"], "left")
    return materialize(
        group_into_baskets(enriched_line_items, ["l_orderkey"], attribute_col)
    )
