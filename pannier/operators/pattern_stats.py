"""Per-pattern basket statistics and per-basket pattern coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    when,
)

from pannier.operators.joins import join_lookup
from pannier.operators.matching import ItemsetIndex
from pannier.operators.ordering import add_row_numbers
from pannier.runtime.scratch import measure

#: 2**13 registers per sketch give a standard error of about 1.2%.
SKETCH_BITS = 13

#: Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def supports_by_segment(
    baskets: DataFrame, itemsets: DataFrame, segment_col: str
) -> DataFrame:
    """Return ``support`` and the segment's ``n_baskets`` for each itemset and non-empty segment.

    Segments where the itemset never occurs get a row with support 0. Baskets with a null
    ``segment_col`` are excluded.
    """
    segmented = baskets.select(segment_col, "items").filter(
        col(segment_col).isNotNull()
    )
    segment_sizes = measure(
        segmented.groupBy(segment_col).agg(count("*").alias("n_baskets"))
    )
    segments = add_row_numbers(segment_sizes, [segment_col], "segment_no")
    index = ItemsetIndex(itemsets.select("items"))
    supports = (
        index.match(segmented)
        .groupBy("itemset_id", segment_col)
        .agg(count("*").alias("support"))
    )
    segment_numbers = sequence(lit(0), lit(segments.n_rows - 1).cast("long"))
    itemset_segments = index.itemsets.withColumn("segment_no", explode(segment_numbers))
    return (
        join_lookup(itemset_segments, segments, ["segment_no"])
        .join(supports, ["itemset_id", segment_col], "left")
        .select(
            "items",
            segment_col,
            coalesce("support", lit(0)).alias("support"),
            "n_baskets",
        )
    )


def basket_coverage(baskets: DataFrame, patterns: DataFrame, id_col: str) -> DataFrame:
    """Compute how well ``patterns`` cover each basket.

    ``n_patterns`` counts the matching patterns and ``n_unexplained`` counts the items they do not
    cover. ``typicality`` is their total support divided by the total support of all patterns.
    """
    index = ItemsetIndex(patterns.select("items", "support"))
    total_support = index.itemsets.agg(F.sum("support")).first()[0]
    covered_items = (
        index.match(baskets.select(id_col, "items"))
        .select(id_col, "support", posexplode("itemset").alias("position", "member"))
        .groupBy(id_col, "member")
        .agg(
            count_if(col("position") == 0).alias("n_patterns"),
            F.sum(when(col("position") == 0, col("support"))).alias("support"),
        )
        .select(id_col, "n_patterns", "support", lit(-1).alias("n_unexplained"))
    )
    initial_counts = baskets.select(
        id_col,
        lit(0).alias("n_patterns"),
        lit(0).alias("support"),
        size("items").alias("n_unexplained"),
    )
    return (
        initial_counts.unionByName(covered_items)
        .groupBy(id_col)
        .agg(
            F.sum("n_patterns").alias("n_patterns"),
            F.sum("n_unexplained").cast("int").alias("n_unexplained"),
            (F.sum("support") / (total_support or 1)).alias("typicality"),
        )
    )


def exact_reach(baskets: DataFrame, patterns: DataFrame, entity_col: str) -> DataFrame:
    """Add ``reach``, the distinct count of non-null ``entity_col`` in each pattern's baskets."""
    return _with_reach(
        baskets.select(entity_col, "items"), patterns, count_distinct(entity_col)
    )


def estimated_reach(
    baskets: DataFrame, patterns: DataFrame, entity_col: str
) -> DataFrame:
    """Approximate ``exact_reach`` using bounded-size HyperLogLog sketches."""
    reach = hll_sketch_estimate(hll_sketch_agg(entity_col, SKETCH_BITS))
    return _with_reach(baskets.select(entity_col, "items"), patterns, reach)


def estimated_quantiles(
    baskets: DataFrame,
    patterns: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Add one column per named quantile of ``value_col``, estimated over each pattern's baskets."""
    percentiles = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        ItemsetIndex(patterns)
        .summarize(baskets.select(value_col, "items"), percentiles.alias("_quantiles"))
        .withColumns({name: col("_quantiles")[i] for i, name in enumerate(quantiles)})
        .drop("_quantiles")
    )


def _with_reach(baskets: DataFrame, patterns: DataFrame, reach: Column) -> DataFrame:
    return (
        ItemsetIndex(patterns)
        .summarize(baskets, reach.alias("reach"))
        .fillna({"reach": 0})
    )
