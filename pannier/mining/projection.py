"""Conditional basket projection: an itemset's candidate extensions in each basket containing it.

A conditional row has a ``segment``, its ``min_count``, an itemset ``prefix``, the ascending ranks
``rest`` that may still extend it, and one or more summed columns. An itemset is only extended by
items more frequent than all its members. Each itemset is therefore generated once, and a very
frequent item has few candidate extensions regardless of how many baskets contain it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from pannier.operators.joins import join_lookup
from pannier.runtime.scratch import MeasuredTable, materialize, measure


def to_conditional_rows(baskets: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Convert rank-encoded baskets to the distinct conditional rows of the empty itemset."""
    prefix = array().cast("array<long>")
    rest = sort_array(array_distinct("items"))
    non_empty = baskets.filter(size("items") > 0)
    return merge_duplicate_rows(
        non_empty.withColumns({"prefix": prefix, "rest": rest}), sum_cols
    )


def project(rows: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``prefix`` and keeping the preceding items.

    ``cells`` is the size of the new row: the appended item plus the items left in ``rest``.
    """
    return rows.select("*", posexplode("rest").alias("position", "item")).select(
        "segment",
        "min_count",
        concat("prefix", array("item")).alias("prefix"),
        F.slice("rest", 1, col("position")).alias("rest"),
        (col("position") + 1).alias("cells"),
        *sum_cols,
    )


def merge_duplicate_rows(rows: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Merge duplicate conditional rows by summing ``sum_cols``."""
    return rows.groupBy("segment", "min_count", "prefix", "rest").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def project_long_baskets(
    baskets: DataFrame,
    sum_cols: Sequence[str],
    length_threshold: int,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Project whole baskets like ``project``, avoiding quadratic cost on long baskets.

    A pair that occurs in only one basket cannot be frequent unless that basket's weight meets the
    minimum count. All long baskets are therefore exploded into single items and pruned to the pairs
    they share with other baskets. Supports are unaffected. ``chunks`` holds additional long
    baskets, each split across any number of rows that share a negative ``giant`` ID.
    """
    is_long = size("rest") > length_threshold
    columns = [
        "giant",
        "segment",
        "min_count",
        explode("rest").alias("item"),
        *sum_cols,
    ]
    long_baskets = baskets.filter(is_long).withColumn(
        "giant", monotonically_increasing_id()
    )
    exploded = long_baskets.select(columns)
    entries = measure(
        exploded if chunks is None else exploded.union(chunks.select(columns))
    )
    regular_rows = project(baskets.filter(~is_long), sum_cols)
    if not entries.n_rows:
        return regular_rows

    extensions = (
        _pairs_shared_with_regular_baskets(regular_rows, entries)
        .unionByName(_pairs_among_long_baskets(entries.frame))
        .groupBy("giant", "item")
        .agg(sort_array(collect_set("other")).alias("rest"))
    )
    rest = coalesce("rest", array())
    pruned = entries.frame.join(extensions, ["giant", "item"], "left").withColumns(
        {"prefix": array("item"), "rest": rest, "cells": size(rest) + 1}
    )
    return regular_rows.union(materialize(pruned.select(*regular_rows.columns)))


def _pairs_shared_with_regular_baskets(
    regular_rows: DataFrame, entries: MeasuredTable
) -> DataFrame:
    """Return each long basket's (``item``, ``other``) pairs that also occur in a regular basket."""
    pairs = regular_rows.select(
        "segment", col("prefix")[0].alias("item"), explode("rest").alias("other")
    )
    other_items = entries.narrowed(
        entries.frame.select("giant", col("item").alias("other"))
    )
    candidates = join_lookup(pairs.distinct(), entries, ["segment", "item"])
    return join_lookup(candidates, other_items, ["giant", "other"], "semi").select(
        "giant", "item", "other"
    )


def _pairs_among_long_baskets(entries: DataFrame) -> DataFrame:
    """Return each long basket's pairs that could be frequent among the long baskets alone.

    These lie in the pairwise basket intersections, found by a self-join on item. Falls back to
    enumerating each basket's pairs when the baskets are so numerous or similar that it is cheaper.
    """
    key = ["segment", "item"]
    item_stats = entries.groupBy(*key, "min_count").agg(F.sum("support"), count("*"))
    item_stats = item_stats.toDF(*key, "least", "weight", "n").filter(
        col("weight") >= col("least")
    )
    frequent_items = measure(item_stats, cost=F.sum(col("n") ** 2))
    frequent_entries = join_lookup(entries, frequent_items, key, "semi", load="n")

    def estimate_cost(df: DataFrame) -> float:
        sizes = df.groupBy("giant", "partner").count()
        return sizes.agg(F.sum(col("count") ** 2)).first()[0] or 0

    candidates = frequent_entries.withColumn("partner", col("giant"))
    if frequent_items.n_rows and frequent_items.figures["cost"] < (
        enumeration_cost := estimate_cost(candidates)
    ):
        is_shared = (col("giant") != col("partner")) | (
            col("support") >= col("min_count")
        )
        overlaps = materialize(
            frequent_entries.join(candidates.select(*key, "partner"), key).filter(
                is_shared
            )
        )
        candidates = (
            overlaps if estimate_cost(overlaps) < enumeration_cost else candidates
        )
    return (
        candidates.groupBy("giant", "partner")
        .agg(sort_array(collect_list("item")).alias("part"))
        .select("giant", "part", posexplode("part").alias("position", "item"))
        .select(
            "giant", "item", explode(F.slice("part", 1, col("position"))).alias("other")
        )
    )
