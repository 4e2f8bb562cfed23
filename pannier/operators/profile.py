"""Profile basket data before mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode_outer, when

PROFILE_METRICS = [
    "n_baskets",
    "n_empty",
    "n_items",
    "n_rare_items",
    "mean_size",
    "p99_size",
    "max_size",
]


def profile_baskets(baskets: DataFrame, by: str) -> DataFrame:
    """Compute basket counts, item counts and basket size statistics for each value of ``by``.

    ``items`` must be deduplicated. A rare item appears in exactly one basket. ``p99_size`` is the
    smallest size that at least 99% of baskets do not exceed. It is computed from a size histogram,
    so it is exact without sorting the baskets in each segment.
    """
    size, count = col("size"), col("count")
    window = Window.partitionBy(by)
    reaches_p99 = (
        F.sum(count).over(window.orderBy(size)) * 100 >= F.sum(count).over(window) * 99
    )
    size_stats = (
        baskets.groupBy(by, F.size("items").alias("size"))
        .count()
        .withColumn("covers_99", reaches_p99)
        .groupBy(by)
        .agg(
            F.sum(count).alias("n_baskets"),
            F.sum(when(size == 0, count).otherwise(0)).alias("n_empty"),
            (F.sum(size * count) / F.sum(count)).alias("mean_size"),
            F.min(when(col("covers_99"), size)).alias("p99_size"),
            F.max(size).alias("max_size"),
        )
    )
    item_stats = (
        baskets.select(col(by).alias("_segment"), explode_outer("items").alias("item"))
        .filter(col("item").isNotNull())
        .groupBy("_segment", "item")
        .count()
        .groupBy("_segment")
        .agg(F.count("*").alias("n_items"), count_if(count == 1).alias("n_rare_items"))
    )
    return (
        size_stats.join(item_stats, col(by).eqNullSafe(col("_segment")), "left")
        .fillna({"n_items": 0, "n_rare_items": 0})
        .select(by, *PROFILE_METRICS)
    )
