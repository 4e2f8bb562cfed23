"""Top-k frequent itemsets, overall and per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, row_number, size

from pannier.functions.items import utf16_sort_key
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.baskets import collapse_baskets
from pannier.operators.items import ItemDictionary, item_counts
from pannier.operators.ordering import top_per_group
from pannier.operators.patterns import label_patterns
from pannier.runtime.scratch import materialize

#: Divisor applied to the support threshold when it yields too few pairs.
THRESHOLD_STEP = 4


def top_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more items, ranked by 1-based ``place``.

    Ties are broken by ascending size, then label. The top pairs set a support cutoff that larger
    itemsets must exceed, and the triples raise it. Fewer than ``k`` small itemsets exceed the new
    cutoff, preventing combinatorial explosion in the final search even on identical long baskets.
    """
    top_k, cutoff = _find_top_pairs(baskets, k)
    # A larger itemset ranks below all its pairs, so only items from the top pairs are needed.
    pruned = materialize(
        collapse_baskets(ItemDictionary.from_baskets(top_k, 1).keep_ranked(baskets))
    )
    for min_size, max_size in ((3, 3), (4, None)):
        candidates = frequent_itemsets(
            pruned, cutoff + 1, min_size=min_size, max_size=max_size, weight="weight"
        )
        top_k, cutoff = _select_top_k(
            top_k.select(candidates.columns).unionByName(candidates), k
        )
    return top_k.withColumn(
        "place", row_number().over(Window.orderBy(*_ranking_order()))
    )


def top_patterns_per_item(patterns: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` patterns per ``item``, ordered by descending support, then by label."""
    exploded = label_patterns(patterns).withColumn("item", explode("items"))
    return top_per_group(
        exploded, ["item"], [desc("support"), utf16_sort_key("pattern")], k
    )


def _find_top_pairs(baskets: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Find the top ``k`` pairs by lowering the threshold from below the ``k``-th item's count."""
    top_items = item_counts(baskets).orderBy(desc("occurrences")).limit(k)
    min_count = top_items.agg(F.min("occurrences")).first()[0] or 1
    while True:
        min_count = max(1, min_count // THRESHOLD_STEP)
        top_k, cutoff = _select_top_k(
            frequent_itemsets(baskets, min_count, max_size=2), k
        )
        if cutoff or min_count == 1:
            return top_k, cutoff


def _select_top_k(patterns: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Return the top ``k`` patterns and the ``k``-th support (0 if there are fewer than ``k``)."""
    top_k = materialize(label_patterns(patterns).orderBy(*_ranking_order()).limit(k))
    n_patterns, min_support = top_k.agg(count("*"), F.min("support")).first()
    return top_k, min_support if n_patterns == k else 0


def _ranking_order() -> list[Column]:
    return [desc("support"), size("items"), utf16_sort_key("pattern")]
