"""Daily support for a watchlist of itemsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from pannier.operators.matching import ItemsetIndex
from pannier.sources.stored import KeyedTable, StoredTable
from pannier.streaming.job import StreamJob


class WatchedSupportStream(StreamJob):
    """Counts the baskets that contain each watched ``set_id``, per day of ``bought_at``.

    A basket whose ``arrived_at`` is more than ``max_delay`` after its purchase is routed to the
    ``refused`` table, so daily metrics are final once that delay has passed. Lateness is evaluated
    per basket; a watermark would make the result depend on the batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watchlist_df: DataFrame,
        max_delay: timedelta,
    ) -> None:
        super().__init__(spark, folder)
        self.watched = ItemsetIndex(watchlist_df.select("set_id", "items"))
        self.max_delay = max_delay
        self.supports = KeyedTable(spark, f"{folder}/supports", ["set_id", "bought_on"])
        self.days = KeyedTable(spark, f"{folder}/days", ["bought_on"])
        self.refused = StoredTable(spark, f"{folder}/refused")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_on_time = col("arrived_at") <= col("bought_at") + lit(self.max_delay)
        return stream_df.withColumn("accepted", coalesce(is_on_time, lit(False)))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.refused.append(batch_df.filter(~col("accepted")).drop("accepted"), version)
        bought_on = col("bought_at").cast("date").alias("bought_on")
        valid_df = batch_df.filter("accepted").select(bought_on, "items")
        self.days.add(
            valid_df.groupBy("bought_on").agg(count("*").alias("n_baskets")), version
        )
        grouped_matches = self.watched.match(valid_df).groupBy(*self.supports.key)
        self.supports.add(grouped_matches.agg(count("*").alias("support")), version)

    def result(self) -> DataFrame:
        """Return ``set_id``, ``bought_on``, ``support`` and its ``share`` of that day's baskets."""
        share = col("support") / col("n_baskets")
        daily_counts_df = self.supports.read().join(self.days.read(), "bought_on")
        return daily_counts_df.select(
            "set_id", "bought_on", "support", share.alias("share")
        )
