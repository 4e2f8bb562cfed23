"""Label, merge, count and compare pattern tables with ``items`` and ``support`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sort_array, when
from pyspark.sql.types import IntegralType

from pannier.functions.items import format_id_set, format_string_set


def label_patterns(
    patterns: DataFrame, items_col: str = "items", output_col: str = "pattern"
) -> DataFrame:
    """Add a canonical label for each itemset: its items sorted as strings and joined by spaces.

    Labels can collide when items contain spaces, so use the array as the key.
    """
    is_integral = isinstance(
        patterns.schema[items_col].dataType.elementType, IntegralType
    )
    return patterns.withColumn(
        output_col,
        format_id_set(items_col) if is_integral else format_string_set(items_col),
    )


def merge_patterns(shard_patterns: DataFrame) -> DataFrame:
    """Return one row per itemset with its maximum ``support``, ``least_support`` and ``n_reports``.

    The maximum is the exact support for the overlapping shards from ``shard_baskets``, because one
    shard contains all of an itemset's baskets. It is incorrect for disjoint partitions.
    """
    return shard_patterns.groupBy(sort_array("items").alias("items")).agg(
        F.max("support").alias("support"),
        F.min("support").alias("least_support"),
        count("*").alias("n_reports"),
    )


def count_patterns(patterns: DataFrame) -> DataFrame:
    """Return a single row with the pattern count in ``n_patterns``."""
    return patterns.agg(count("*").alias("n_patterns"))


def compare_patterns(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_support``, ``new_support`` and ``change_kind`` per itemset in either table."""
    old_support = col("old_support")
    new_support = col("new_support")
    change_kind = (
        when(old_support.isNull(), "insert")
        .when(new_support.isNull(), "delete")
        .when(old_support != new_support, "update")
        .otherwise("same")
    )
    return (
        old.select("items", col("support").alias("old_support"))
        .join(new.select("items", col("support").alias("new_support")), "items", "full")
        .withColumn("change_kind", change_kind)
    )
