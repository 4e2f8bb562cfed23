"""Heavy-hitter item pairs of an unbounded stream, tracked in a bounded-size summary."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pannier.mining.itemsets import frequent_itemsets
from pannier.sources.stored import StoredTable
from pannier.streaming.job import StreamJob


class HeavyPairStream(StreamJob):
    """Lossy counting of pairs, undercounting each by at most a fraction ``error`` of all baskets.

    Half of the error budget lets each batch skip the pairs that are infrequent within it. The other
    half is used to evict stored pairs with low counts (Manku and Motwani, "Approximate Frequency
    Counts over Data Streams", 2002). The combined bound holds for any input order and any batch
    boundaries, and the summary size scales with ``1 / error``, not the number of distinct pairs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, share: Fraction, error: Fraction
    ) -> None:
        if not 0 < error < share:
            raise ValueError(
                f"the error must lie between 0 and the share {share}, got {error}"
            )
        super().__init__(spark, folder)
        self.share = share
        self.error = error
        self.summary = StoredTable(spark, f"{folder}/summary")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("items")

    def store(self, batch_df: DataFrame, version: int) -> None:
        n_seen = self.summary.notes(version).get("n_baskets", 0)
        n_new = batch_df.count()
        counts_df = frequent_itemsets(batch_df, self._allowance(n_new) + 1, max_size=2)
        # A newly inserted pair may have lost up to this much support in earlier evictions.
        entries_df = counts_df.withColumn(
            "evicted", lit(self._allowance(n_seen)).cast("long")
        )
        if self.summary.exists(version):
            entries_df = entries_df.unionByName(self.summary.read(version))
        retained_df = (
            entries_df.groupBy("items")
            .agg(F.sum("support").alias("support"), F.min("evicted").alias("evicted"))
            .filter(col("support") + col("evicted") > self._allowance(n_seen + n_new))
        )
        self.summary.replace(retained_df, version, {"n_baskets": n_seen + n_new})

    def result(self) -> DataFrame:
        """Return ``est_support`` for all pairs reaching ``share``, none below ``share - error``."""
        min_count = math.ceil(
            (self.share - self.error) * self.summary.notes().get("n_baskets", 0)
        )
        heavy_hitters_df = self.summary.read().filter(col("support") >= min_count)
        return heavy_hitters_df.select("items", col("support").alias("est_support"))

    def _allowance(self, n_baskets: int) -> int:
        return math.floor(self.error * n_baskets / 2)
