"""Mine frequent supersets of given anchor itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, concat, count, sort_array

from pannier.functions.items import distinct_items
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import join_lookup
from pannier.operators.matching import ItemsetIndex
from pannier.runtime.scratch import materialize, measure


def anchored_itemsets(
    baskets: DataFrame, anchors: DataFrame, min_count: int
) -> DataFrame:
    """Find the frequent proper supersets of ``items`` for each row of ``anchors``.

    Only baskets containing an anchor are mined, after removing the anchor's own items and any
    infrequent items. Duplicate anchors are mined once. An empty anchor produces no rows.

    Returns the other columns of ``anchors``, plus ``items`` (including the anchor), ``support`` and
    ``anchor_support``.
    """
    anchors = anchors.withColumn("anchor", sort_array(distinct_items("items"))).drop(
        "items"
    )
    index = ItemsetIndex(anchors.select(col("anchor").alias("items")).distinct())
    pruned = ItemDictionary.from_baskets(baskets, min_count).keep_ranked(
        baskets.select("items")
    )
    conditional_baskets = materialize(
        index.match(pruned).select(
            "itemset_id", array_except("items", "itemset").alias("items")
        )
    )
    frequent_anchors = measure(
        conditional_baskets.groupBy("itemset_id")
        .agg(count("*").alias("anchor_support"))
        .join(index.itemsets.withColumnRenamed("items", "anchor"), "itemset_id")
        .join(anchors, "anchor")
    )
    extensions = frequent_itemsets(
        conditional_baskets, min_count, by=["itemset_id"], min_size=1
    )
    return (
        join_lookup(extensions, frequent_anchors, ["itemset_id"])
        .withColumn("items", sort_array(concat("anchor", "items")))
        .drop("itemset_id", "anchor")
    )
