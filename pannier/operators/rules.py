"""Generate association rules from frequent itemsets.

The ``frequent`` argument must contain all frequent itemsets of a table, including singletons, with
``items`` sorted, as returned by ``frequent_itemsets`` with ``min_size=1``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_remove,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    size,
    sort_array,
)

from pannier.functions.items import proper_subsets
from pannier.functions.ratios import to_exact_decimal, ratio_at_least
from pannier.operators.joins import join_lookup
from pannier.runtime.scratch import MeasuredTable, measure


def association_rules(
    frequent: DataFrame, n_baskets: int, min_confidence: Fraction
) -> DataFrame:
    """Return all rules meeting ``min_confidence``, with any size ``antecedent`` and ``consequent``.

    The result includes the itemset's ``support`` and the rule's ``confidence`` and ``lift``.
    """
    itemsets = measure(frequent)
    candidates = itemsets.frame.withColumn(
        "antecedent", explode(proper_subsets("items"))
    )
    rules = _filter_by_confidence(
        candidates.filter(size("antecedent") > 0), itemsets, min_confidence
    )
    rules = rules.withColumn("consequent", array_except("items", "antecedent"))
    lift = col("confidence") * n_baskets / col("consequent_support")
    return _with_support(rules, itemsets, "consequent").select(
        "antecedent", "consequent", "support", "confidence", lift.alias("lift")
    )


def item_rules(frequent: DataFrame, min_confidence: Fraction) -> DataFrame:
    """Return rules meeting ``min_confidence`` from a non-empty ``antecedent`` to a single ``item``.

    The result includes the joint ``support``, ``antecedent_support`` and ``confidence``.
    """
    return _item_rules(measure(frequent), min_confidence)


def productive_rules(
    frequent: DataFrame, n_baskets: int, min_confidence: Fraction, min_gain: Fraction
) -> DataFrame:
    """Return item rules with at least ``min_gain`` times the confidence of every generalization.

    A generalization predicts the same item from a proper, possibly empty, subset of the
    antecedent. ``best_simpler`` is the highest confidence among the generalizations.
    """
    itemsets = measure(frequent)
    generalizations = (
        _item_rules(itemsets, min_confidence)
        .withColumn("simpler", explode(proper_subsets("antecedent")))
        .withColumn("joint", sort_array(array_append("simpler", col("item"))))
    )
    generalizations = _with_support(generalizations, itemsets, "joint")
    generalizations = _with_support(generalizations, itemsets, "simpler", "left")
    subset_support = coalesce("simpler_support", lit(n_baskets))
    meets_min_gain = ratio_at_least(
        to_exact_decimal("support") * subset_support,
        to_exact_decimal("joint_support") * col("antecedent_support"),
        min_gain,
    )
    return (
        generalizations.groupBy("antecedent", "item", "support", "confidence")
        .agg(
            F.max(col("joint_support") / subset_support).alias("best_simpler"),
            bool_and(meets_min_gain).alias("beats_all"),
        )
        .filter("beats_all")
        .drop("beats_all")
    )


def _item_rules(itemsets: MeasuredTable, min_confidence: Fraction) -> DataFrame:
    candidates = (
        itemsets.frame.filter(size("items") > 1)
        .withColumn("item", explode("items"))
        .select(
            array_remove("items", col("item")).alias("antecedent"), "item", "support"
        )
    )
    return _filter_by_confidence(candidates, itemsets, min_confidence)


def _filter_by_confidence(
    candidates: DataFrame, itemsets: MeasuredTable, min_confidence: Fraction
) -> DataFrame:
    return (
        _with_support(candidates, itemsets, "antecedent")
        .filter(ratio_at_least("support", "antecedent_support", min_confidence))
        .withColumn("confidence", col("support") / col("antecedent_support"))
    )


def _with_support(
    df: DataFrame, itemsets: MeasuredTable, items_col: str, how: str = "inner"
) -> DataFrame:
    """Look up the support of the itemset in ``items_col`` and add it as ``<items_col>_support``."""
    supports = itemsets.frame.select(
        col("items").alias(items_col), col("support").alias(f"{items_col}_support")
    )
    return join_lookup(df, itemsets.narrowed(supports), [items_col], how)
