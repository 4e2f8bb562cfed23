"""Item counts and the frequency list over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.operators.items import item_counts
from pannier.operators.lines import check_item_ids, rejected_lines, split_items
from pannier.operators.thresholds import Threshold
from pannier.sources.stored import KeyedTable, StoredTable
from pannier.streaming.job import StreamJob


class ItemCountStream(StreamJob):
    """Counts the integer item ids in each ``line`` and quarantines lines with an invalid id."""

    def __init__(
        self, spark: SparkSession, folder: str, regex: str, threshold: Threshold
    ) -> None:
        super().__init__(spark, folder)
        self.regex = regex
        self.threshold = threshold
        self.counts = KeyedTable(spark, f"{folder}/counts", ["item"])
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return check_item_ids(split_items(stream_df, self.regex))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.append(rejected_lines(batch_df), version)
        n_lines = self.counts.notes(version).get("n_lines", 0) + batch_df.count()
        self.counts.add(item_counts(batch_df), version, {"n_lines": n_lines})

    def result(self) -> DataFrame:
        """Return each ``item`` with its ``occurrences`` and its current ``frequent`` flag."""
        min_count = self.threshold.min_count(self.counts.notes().get("n_lines", 0))
        return self.counts.read().withColumn(
            "frequent", col("occurrences") >= min_count
        )
