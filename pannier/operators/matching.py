"""Containment join between baskets and the itemsets they contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_divide,
    when,
)

from pannier.operators.baskets import dedupe_items
from pannier.operators.joins import join_lookup
from pannier.runtime.scratch import materialize, measure
from pannier.runtime.settings import LONG_BASKET_ITEMS

#: Maximum number of items checked individually, short-circuiting on the first missing item.
#: A much higher value would make the generated method too large for the JVM to compile.
SINGLE_CHECKS = 6


class ItemsetIndex:
    """Reusable index for matching itemsets against basket DataFrames.

    Each itemset is keyed by its item that appears in the fewest itemsets, a heuristic for its
    rarest item. Baskets are equi-joined to the index on their items, so each candidate
    basket-itemset pair is generated once. Null and duplicate items are ignored on both sides.
    """

    def __init__(self, itemsets: DataFrame) -> None:
        with_ids = dedupe_items(itemsets).withColumn(
            "itemset_id", monotonically_increasing_id()
        )
        self.itemsets = materialize(with_ids)
        exploded = self.itemsets.withColumn("_member", explode("items"))
        item_counts = exploded.groupBy("_member").agg(count("*").alias("_n_itemsets"))
        rarest_first = sort_array(collect_list(struct("_n_itemsets", "_member")))[
            "_member"
        ]
        self._filed = measure(
            exploded.join(item_counts, "_member")
            .groupBy(*self.itemsets.columns)
            .agg(rarest_first.alias("_members"))
            .withColumnRenamed("items", "itemset")
            .withColumn("_filed_under", col("_members")[0])
        )

    def match(self, baskets: DataFrame) -> DataFrame:
        """Return one row for each basket and non-empty itemset it contains.

        The result has the columns of both inputs plus ``itemset_id``, with the itemset's ``items``
        renamed to ``itemset``. To stop Spark from copying a basket's arrays for every match, reduce
        them to the values you need in the next ``select``, without using lambda functions.
        """
        if self._filed.is_small or baskets.isStreaming:
            candidates = self._candidates(baskets)
        else:
            is_long = F.size("items") > LONG_BASKET_ITEMS.of(baskets.sparkSession)
            candidates = self._candidates(baskets.filter(~is_long)).unionByName(
                self._candidates_of_long(baskets.filter(is_long))
            )
        return candidates.filter(self._holds_the_others()).drop(
            "_filed_under", "_members"
        )

    def summarize(self, baskets: DataFrame, *aggregates: Column) -> DataFrame:
        """Return every itemset with ``aggregates`` over its matching baskets, or null if none."""
        stats = self.match(baskets).groupBy("itemset_id").agg(*aggregates)
        return self.itemsets.join(stats, "itemset_id", "left").drop("itemset_id")

    def _candidates(self, baskets: DataFrame) -> DataFrame:
        exploded = baskets.withColumn(
            "_filed_under", explode_outer(array_distinct("items"))
        )
        return join_lookup(exploded, self._filed, ["_filed_under"])

    def _candidates_of_long(self, baskets: DataFrame) -> DataFrame:
        """Join through a surrogate key to avoid shuffling a long basket once per item."""
        with_ids = measure(baskets.withColumn("_basket", monotonically_increasing_id()))
        join_key = explode(array_distinct("items")).alias("_filed_under")
        exploded = measure(with_ids.frame.select("_basket", join_key))
        candidates = join_lookup(self._filed.frame, exploded, ["_filed_under"])
        return join_lookup(candidates, with_ids, ["_basket"]).drop("_basket")

    def _holds_the_others(self) -> Column:
        size, has_items = F.size("_members"), lit(True)
        for i in range(1, SINGLE_CHECKS):
            has_items &= (size <= i) | array_contains("items", get("_members", i))
        n_matched = F.size(array_intersect("items", "_members"))
        return has_items & ((size <= SINGLE_CHECKS) | (n_matched == size))


def count_supports(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add each non-empty itemset's exact ``support`` in ``baskets``, or 0 if it never occurs."""
    index = ItemsetIndex(itemsets)
    supports = index.summarize(baskets.select("items"), count("*").alias("support"))
    return supports.fillna({"support": 0})


def support_shares(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add ``support`` and relative support (``share``). The empty itemset matches every basket."""
    n_baskets = baskets.count()
    support = when(F.size("items") == 0, n_baskets).otherwise(col("support"))
    return (
        count_supports(baskets, itemsets)
        .withColumn("support", support)
        .withColumn("share", try_divide("support", lit(n_baskets)))
    )
