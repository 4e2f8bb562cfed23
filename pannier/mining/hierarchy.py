"""Cross-level itemset mining over an item hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, col, collect_list, flatten

from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.elements import ElementLookup
from pannier.operators.graph import ancestor_closure
from pannier.operators.thresholds import Threshold
from pannier.runtime.scratch import materialize, measure


def mine_cross_level_itemsets(
    baskets: DataFrame, parents: DataFrame, threshold: Threshold | int
) -> DataFrame:
    """Mine frequent itemsets over items and their ancestors, excluding ancestor-descendant pairs.

    ``parents`` maps each ``node`` (an item or a category) to its ``parent``. Each basket is
    expanded with its items' ancestors. Pairing an item with its own ancestor is redundant and would
    double the output at every hierarchy level, so such pairs are excluded during the search.
    """
    closure = ancestor_closure(parents)
    ancestors = measure(
        closure.groupBy("node").agg(collect_list("ancestor").alias("ancestors"))
    )
    with_ancestors = ElementLookup(ancestors).translate(
        baskets.select("items", col("items").alias("above")),
        "above",
        "node",
        "ancestors",
    )
    expanded = materialize(
        with_ancestors.select(array_union("items", flatten("above")).alias("items"))
    )
    ancestor_pairs = closure.select(
        col("node").alias("item"), col("ancestor").alias("other")
    )
    return frequent_itemsets(expanded, threshold, apart=ancestor_pairs)
