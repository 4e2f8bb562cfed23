"""Reports that derive association rules from purchases and match patterns against baskets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.functions.dates import is_before_date
from pannier.functions.items import format_id_set
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.pattern_stats import basket_coverage
from pannier.operators.recommend import evaluate_rules, recommend
from pannier.operators.rules import association_rules, item_rules, productive_rules
from pannier.plans.common import SPRING_START, STANDARD_THRESHOLD
from pannier.sources.tables import Tables

MIN_CONFIDENCE = Fraction(1, 2)
CONFIDENCE_LEVELS_PCT = (10, 30, 50, 70, 90)


def purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules between product itemsets with at least 50% confidence."""
    rules = association_rules(
        *_frequent_itemsets_and_basket_count(spark, data_dir), MIN_CONFIDENCE
    )
    return rules.withColumns(
        {col_name: format_id_set(col_name) for col_name in ("antecedent", "consequent")}
    )


def productive_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules that predict a product with at least 1.05x the confidence of every subrule."""
    rules = productive_rules(
        *_frequent_itemsets_and_basket_count(spark, data_dir),
        MIN_CONFIDENCE,
        Fraction(21, 20),
    )
    labelled = rules.withColumn("antecedent", format_id_set("antecedent"))
    return labelled.withColumnRenamed("item", "product_id")


def recommend_for_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend up to three products not already in each basket."""
    purchases = Tables(spark, data_dir).purchases()
    rules = item_rules(
        frequent_itemsets(purchases, STANDARD_THRESHOLD, min_size=1), MIN_CONFIDENCE
    )
    recommendations = recommend(purchases, rules, "basket_id", limit=3)
    return recommendations.select(
        "basket_id", "place", col("item").alias("product_id"), "confidence"
    )


def rule_recommender_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules mined from winter baskets on a spring holdout at five confidence thresholds."""
    purchases = Tables(spark, data_dir).purchases()
    in_training = is_before_date("bought_at", SPRING_START)
    itemsets = frequent_itemsets(
        purchases.filter(in_training), STANDARD_THRESHOLD, min_size=1
    )
    rules = item_rules(itemsets, Fraction(min(CONFIDENCE_LEVELS_PCT), 100))
    return evaluate_rules(
        purchases.filter(~in_training), rules, "basket_id", CONFIDENCE_LEVELS_PCT
    )


def basket_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each basket's typicality and count its products not covered by any pattern."""
    purchases = Tables(spark, data_dir).purchases()
    return basket_coverage(
        purchases, frequent_itemsets(purchases, STANDARD_THRESHOLD), "basket_id"
    )


def _frequent_itemsets_and_basket_count(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """All frequent itemsets of the purchases, single products too, and the number of baskets."""
    purchases = Tables(spark, data_dir).product_lists()
    n_baskets = purchases.count()
    return (
        frequent_itemsets(
            purchases, STANDARD_THRESHOLD.min_count(n_baskets), min_size=1
        ),
        n_baskets,
    )
