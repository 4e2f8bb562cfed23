"""Weekly monitoring of whether association rules mined from history hold for new baskets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    explode,
)

from pannier.functions.dates import week_start
from pannier.functions.ratios import ratio_at_least
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.matching import ItemsetIndex
from pannier.operators.rules import item_rules
from pannier.operators.thresholds import Threshold
from pannier.sources.stored import KeyedTable, StoredTable
from pannier.streaming.job import INITIAL_VERSION, StreamJob


class RuleMonitorStream(StreamJob):
    """Joins new baskets to stored rules and counts correct predictions per rule and week."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, min_confidence: Fraction
    ) -> None:
        super().__init__(spark, folder)
        self.min_confidence = min_confidence
        self.rules = StoredTable(spark, f"{folder}/rules")
        self.weeks = KeyedTable(
            spark, f"{folder}/weeks", ["antecedent", "item", "week_start"]
        )

    def learn(self, history_df: DataFrame, threshold: Threshold) -> None:
        """Mine and store the rules unless they already exist; they must not change mid-stream."""
        if not self.rules.exists():
            frequent_df = frequent_itemsets(history_df, threshold, min_size=1)
            self.rules.replace(
                item_rules(frequent_df, self.min_confidence), INITIAL_VERSION
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Rules with the same antecedent fire together, so match each antecedent only once.
        by_antecedent = self.rules.read().groupBy(col("antecedent").alias("items"))
        index = ItemsetIndex(by_antecedent.agg(collect_list("item").alias("predicted")))
        dated_df = stream_df.filter(col("bought_at").isNotNull())
        return (
            index.match(
                dated_df.select("items", week_start("bought_at").alias("week_start"))
            )
            .withColumn("item", explode("predicted"))
            .groupBy(col("itemset").alias("antecedent"), "item", "week_start")
            .agg(
                count("*").alias("n_fired"),
                count_if(array_contains("items", col("item"))).alias("n_hit"),
            )
            .withColumn(
                "failing", ~ratio_at_least("n_hit", "n_fired", self.min_confidence)
            )
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.weeks.upsert(batch_df, version)

    def result(self) -> DataFrame:
        """Return ``n_fired``, ``n_hit`` and the ``failing`` flag per rule and ``week_start``."""
        return self.weeks.read()
