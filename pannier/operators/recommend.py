"""Generate recommendations from item rules and evaluate their precision and recall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from pannier.functions.ratios import to_exact_decimal
from pannier.operators.matching import ItemsetIndex
from pannier.operators.ordering import top_per_group


def recommend(
    baskets: DataFrame, rules: DataFrame, id_col: str, limit: int
) -> DataFrame:
    """Recommend up to ``limit`` items per basket, excluding items it already contains.

    An item's ``confidence`` is the maximum across matching rules. ``place`` is its one-based rank,
    ordered by descending confidence and then by item.
    """
    index = ItemsetIndex(
        rules.select(col("antecedent").alias("items"), "item", "confidence")
    )
    candidates = (
        index.match(baskets.select(id_col, "items"))
        .filter(~array_contains("items", col("item")))
        .groupBy(id_col, "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    return top_per_group(candidates, [id_col], [desc("confidence"), "item"], limit)


def evaluate_rules(
    baskets: DataFrame, rules: DataFrame, id_col: str, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Compute leave-one-out precision and recall at each confidence threshold, given in percent.

    Each item in a basket of two or more items is held out in turn. These test cases are counted
    without enumerating them: a rule matching the full basket applies unless part of its antecedent
    is held out, and an item in the basket can only be recommended when it is the held-out item.
    """
    test_baskets = baskets.select(id_col, "items").filter(size("items") > 1)
    n_cases = test_baskets.agg(F.sum(size("items"))).first()[0] or 0
    confidence_pct = call_function(
        "div", to_exact_decimal("support") * 100, col("antecedent_support")
    )
    index = ItemsetIndex(
        rules.select(
            col("antecedent").alias("items"), "item", confidence_pct.alias("percent")
        )
    )
    candidates = (
        index.match(test_baskets)
        .groupBy(
            id_col,
            "item",
            size("items").alias("n_items"),
            array_contains("items", col("item")).alias("held"),
        )
        .agg(
            F.max("percent").alias("best"),
            collect_list(struct("percent", "itemset")).alias("rules"),
        )
    )
    totals_expr = array(
        *(_level_totals(threshold_pct) for threshold_pct in thresholds_pct)
    )
    totals = candidates.agg(totals_expr.alias("levels")).select(inline("levels"))
    return totals.select(
        "level_pct",
        lit(n_cases).cast("long").alias("n_cases"),
        "n_suggested",
        "n_hits",
        try_divide("n_hits", "n_suggested").alias("hit_precision"),
        try_divide("n_hits", lit(n_cases)).alias("hit_recall"),
    )


def _level_totals(threshold_pct: int) -> Column:
    """Count recommendations and hits for rules with confidence of at least ``threshold_pct``."""
    meets_threshold = col("best") >= threshold_pct
    antecedents = F.filter("rules", lambda rule: rule["percent"] >= threshold_pct)[
        "itemset"
    ]
    common_items = aggregate(antecedents, get(antecedents, 0), array_intersect)
    n_cases = when(col("held"), 1).otherwise(col("n_items") - size(common_items))
    return struct(
        lit(threshold_pct).alias("level_pct"),
        coalesce(F.sum(when(meets_threshold, n_cases)), lit(0)).alias("n_suggested"),
        count_if(meets_threshold & col("held")).alias("n_hits"),
    )
