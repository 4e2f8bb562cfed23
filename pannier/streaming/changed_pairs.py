"""Exact pair supports over a change stream of updates and deletes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from pannier.jobs.basket_store import BasketStore
from pannier.jobs.pattern_store import TrackedSupports
from pannier.operators.thresholds import Threshold
from pannier.streaming.job import StreamJob


class ChangedPairStream(StreamJob):
    """Incrementally maintains the frequent pairs of a basket table from its change stream.

    Storing every observed pair would be quadratic in the vocabulary size, so only pairs that reach
    half the threshold are tracked. Each batch subtracts the contribution of the previous versions
    of its baskets and adds that of the new versions.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: Threshold) -> None:
        super().__init__(spark, folder)
        self.baskets = BasketStore(spark, folder)
        self.pairs = TrackedSupports(
            self.baskets,
            f"{folder}/pairs",
            threshold,
            reserve=Fraction(1, 2),
            max_size=2,
        )

    def load(self, baskets_df: DataFrame) -> None:
        """Load and count the initial snapshot, skipping steps that an earlier run completed."""
        if not self.baskets.table.exists():
            self.baskets.load(baskets_df)
        self.pairs.update()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("change_id", "basket_id", "kind", "changed_at", "items")

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.baskets.apply(batch_df, version)
        self.pairs.update()

    def result(self) -> DataFrame:
        """Return the currently frequent pairs as sorted ``items`` with their ``support``."""
        return self.pairs.frequent()
