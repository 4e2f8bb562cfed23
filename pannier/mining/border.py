"""Support threshold sweeps, negative border computation and pattern table audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from pannier.functions.items import immediate_subsets
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.elements import ElementLookup
from pannier.operators.items import ItemDictionary, frequent_items, item_counts
from pannier.operators.joins import join_lookup
from pannier.operators.matching import count_supports
from pannier.operators.thresholds import Threshold
from pannier.runtime.scratch import MeasuredTable, measure


def sweep_thresholds(
    baskets: DataFrame, thresholds: Mapping[str, Threshold]
) -> DataFrame:
    """Return one row per named threshold with its frequent item and pattern counts.

    The baskets are mined once, at the lowest threshold; the others are filters on that result.
    """
    n_baskets = baskets.count()
    min_counts = {
        name: threshold.min_count(n_baskets) for name, threshold in thresholds.items()
    }
    size = F.size("items")
    rows = []
    for name, min_count in min_counts.items():
        is_frequent = col("support") >= min_count
        max_size = F.max(when(is_frequent & (size > 1), size))
        rows.append(
            struct(
                lit(name).alias("threshold"),
                lit(n_baskets).cast("long").alias("n_baskets"),
                lit(min_count).cast("long").alias("min_count"),
                count_if(is_frequent & (size == 1)).alias("n_frequent_items"),
                count_if(is_frequent & (size > 1)).alias("n_patterns"),
                coalesce(max_size, lit(0)).alias("max_size"),
            )
        )
    frequent = frequent_itemsets(baskets, min(min_counts.values()), min_size=1)
    return frequent.agg(array(*rows).alias("rows")).select(inline("rows"))


def find_negative_border(baskets: DataFrame, threshold: Threshold | int) -> DataFrame:
    """Find the infrequent itemsets of two or more items whose proper subsets are all frequent.

    Each row includes the exact ``support``, which may be 0. No other itemset can become frequent
    unless a border itemset or another single item does. Baskets must not contain duplicate items.
    """
    frequent = measure(frequent_itemsets(baskets, threshold, min_size=1))
    singletons = frequent.frame.filter(F.size("items") == 1)
    pairs = _generate_candidate_pairs(singletons).join(
        _count_pair_supports(baskets, singletons), "items", "left"
    )
    infrequent_pairs = pairs.join(frequent.frame, "items", "anti").fillna(
        {"support": 0}
    )
    return infrequent_pairs.unionByName(
        count_supports(baskets, _generate_border_candidates(frequent))
    )


def audit_patterns(
    baskets: DataFrame, patterns: DataFrame, min_count: int
) -> DataFrame:
    """Validate a pattern table against ``baskets`` by recounting supports, without mining again.

    Returns the itemsets that fail validation, with ``stored_support``, the actual ``support`` and a
    ``finding`` of miscounted, infrequent or missing. Only minimal missing itemsets are reported.
    Any larger one implies a minimal one, so an empty result proves the table correct and complete.
    """
    stored = patterns.select(sort_array("items").alias("items"), "support")
    singletons = frequent_items(item_counts(baskets), min_count).select(
        array("item"), "occurrences"
    )
    expected_table = measure(stored.union(singletons))
    expected = expected_table.frame.withColumnRenamed("support", "stored_support")
    size = F.size("items")
    observed_pairs = _count_pair_supports(baskets, expected.filter(size <= 2))
    pairs = (
        expected.filter(size == 2)
        .join(observed_pairs, "items", "full")
        .fillna({"support": 0})
    )
    larger_itemsets = expected.filter(size > 2).unionByName(
        _generate_border_candidates(expected_table), allowMissingColumns=True
    )
    supports = pairs.unionByName(count_supports(baskets, larger_itemsets))
    is_frequent = col("support") >= min_count
    finding = (
        when(isnull("stored_support"), when(is_frequent, "missing"))
        .when(~is_frequent, "infrequent")
        .when(col("stored_support") != col("support"), "miscounted")
    )
    return supports.withColumn("finding", finding).dropna(subset="finding")


def _count_pair_supports(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Count co-occurring pairs of the items in ``itemsets`` directly from the baskets."""
    items = measure(itemsets.select(explode("items").alias("item")).distinct())
    pruned = ElementLookup(items).translate(
        baskets.select("items"), "items", "item", "item"
    )
    return frequent_itemsets(pruned, 1, max_size=2)


def _generate_candidate_pairs(singletons: DataFrame) -> DataFrame:
    """Generate all pairs of frequent items. Each is frequent or on the border, so all are needed."""
    dictionary = ItemDictionary.from_counts(
        singletons.select(
            col("items")[0].alias("item"), col("support").alias("occurrences")
        )
    )
    lower_rank = explode(sequence(lit(0), col("rank") - 1))
    pairs = dictionary.ranks.filter(col("rank") > 0).repartition("rank")
    pairs = pairs.select(col("item").alias("later"), lower_rank.alias("rank"))
    decoded_pairs = join_lookup(pairs, dictionary.table, ["rank"])
    return decoded_pairs.select(sort_array(array("item", "later")).alias("items"))


def _generate_border_candidates(frequent: MeasuredTable) -> DataFrame:
    """Generate itemsets of three or more items absent from ``frequent`` whose subsets are present.

    Each itemset is extended using the frequent pairs that start with its last item. Candidates with
    a missing immediate subset are then pruned.
    """
    pairs = frequent.frame.filter(F.size("items") == 2).select(
        col("items")[0].alias("last"), col("items")[1].alias("next")
    )
    prefixes = frequent.frame.filter(F.size("items") > 1).withColumn(
        "last", element_at("items", -1)
    )
    subsets = (
        join_lookup(prefixes, frequent.narrowed(pairs), ["last"])
        .select(array_append("items", col("next")).alias("candidate"))
        .withColumn("items", explode(immediate_subsets("candidate")))
    )
    return (
        join_lookup(subsets, frequent, ["items"], "semi")
        .groupBy(col("candidate").alias("items"))
        .count()
        .filter(col("count") == F.size("items"))
        .select("items")
        .join(frequent.frame, "items", "anti")
    )
