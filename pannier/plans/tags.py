"""Reports on pairs of recipe tags, over the whole vocabulary."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pannier.mining.pairs import find_significant_pairs, find_similar_pairs
from pannier.plans.common import MIN_COUNT_FLOOR
from pannier.sources.tables import Tables


def significant_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur significantly more often than expected by chance."""
    return find_significant_pairs(
        Tables(spark, data_dir).tag_lists(), MIN_COUNT_FLOOR, min_chi_square=30
    )


def similar_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs with Jaccard similarity of at least 0.5 among tags with five or more posts.

    A per-tag threshold makes exact computation feasible, so ``est_similarity`` is exact.
    """
    pairs = find_similar_pairs(
        Tables(spark, data_dir).tag_lists(),
        Fraction(1, 2),
        min_item_count=MIN_COUNT_FLOOR,
    )
    return pairs.select("item_a", "item_b", col("similarity").alias("est_similarity"))
