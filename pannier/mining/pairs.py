"""Pairwise item analysis: similarity, significance, substitutes and item families.

Pair supports come from the itemset miner with ``max_size=2``, so they are counted per item after
pruning. The shuffle contains one row per basket item, with an array element for each of its pairs;
long baskets contribute only the pairs they share with other baskets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    struct,
    try_divide,
)

from pannier.functions.ratios import to_exact_decimal, ratio_at_least
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.graph import connected_components
from pannier.operators.items import item_counts
from pannier.operators.joins import join_lookup
from pannier.operators.matching import count_supports
from pannier.operators.ordering import top_per_group
from pannier.runtime.scratch import materialize, measure


def frequent_pairs(
    baskets: DataFrame, min_count: int, rarest_share: Fraction = Fraction(0)
) -> DataFrame:
    """Return frequent pairs ``item_a < item_b`` with ``support`` and counts ``n_a``, ``n_b``."""
    return pairs_with_counts(
        frequent_itemsets(
            baskets, min_count, min_size=1, max_size=2, rarest_share=rarest_share
        )
    )


def pairs_with_counts(frequent: DataFrame) -> DataFrame:
    """Extract the pairs from frequent 1- and 2-itemsets and join each item's support."""
    itemsets = materialize(frequent)
    first = col("items")[0]
    second = col("items")[1]
    singletons = measure(
        itemsets.filter(size("items") == 1).select(first.alias("item"), "support")
    )
    pairs = itemsets.filter(size("items") == 2).select(
        first.alias("item_a"), second.alias("item_b"), "support"
    )
    for side in "ab":
        item_supports = singletons.narrowed(
            singletons.frame.toDF(f"item_{side}", f"n_{side}")
        )
        pairs = join_lookup(pairs, item_supports, [f"item_{side}"])
    return pairs.select("item_a", "item_b", "support", "n_a", "n_b")


def find_similar_pairs(
    baskets: DataFrame,
    min_similarity: Fraction,
    min_count: int = 1,
    min_item_count: int = 1,
) -> DataFrame:
    """Find item pairs whose basket sets have a Jaccard ``similarity`` meeting ``min_similarity``.

    A qualifying pair occurs in at least that fraction of its less frequent item's baskets, so each
    item gets its own support threshold. This gives exact results for very rare items without the
    many low-similarity candidates that a single low threshold would generate.
    """
    min_count = max(min_count, math.ceil(min_similarity * min_item_count))
    union_count = col("n_a") + col("n_b") - col("support")
    return (
        frequent_pairs(baskets, min_count, min_similarity)
        .filter(least("n_a", "n_b") >= min_item_count)
        .filter(ratio_at_least("support", union_count, min_similarity))
        .withColumn("similarity", col("support") / union_count)
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``item``, its support ``n_item`` and ``related``."""
    directions = (
        struct(
            col(f"item_{src}").alias("item"),
            col(f"n_{src}").alias("n_item"),
            col(f"item_{dst}").alias("related"),
        )
        for src, dst in ("ab", "ba")
    )
    return pairs.select("*", inline(array(*directions))).drop(
        "item_a", "item_b", "n_a", "n_b"
    )


def find_related_items(baskets: DataFrame, min_count: int, k: int) -> DataFrame:
    """Return the ``k`` most similar ``related`` items per ``item``, ranked by 1-based ``place``."""
    pairs = symmetrize_pairs(find_similar_pairs(baskets, Fraction(0), min_count))
    top_k = top_per_group(pairs, ["item"], [desc("similarity"), "related"], k)
    return top_k.select("item", "place", "related", "support", "similarity")


def find_significant_pairs(
    baskets: DataFrame, min_count: int, min_chi_square: float
) -> DataFrame:
    """Find pairs with a significant positive association, with ``lift`` and ``chi_square``.

    An item present in every basket has a lift of exactly 1 with all others, so it never appears.
    """
    n = baskets.count()
    a = col("n_a").cast("double")
    b = col("n_b").cast("double")
    excess = (
        to_exact_decimal("support") * n - to_exact_decimal("n_a") * col("n_b")
    ).cast("double")
    chi_square = try_divide(n * excess * excess, a * b * (n - a) * (n - b))
    lift = col("support").cast("double") * n / (a * b)
    return (
        frequent_pairs(baskets, min_count)
        .filter((excess > 0) & (chi_square >= min_chi_square))
        .select(
            "item_a",
            "item_b",
            "support",
            lift.alias("lift"),
            chi_square.alias("chi_square"),
        )
    )


def find_substitute_pairs(
    baskets: DataFrame, categories: DataFrame, min_expected: int, max_ratio: Fraction
) -> DataFrame:
    """Find same-category pairs that co-occur far less often than expected, or never.

    ``categories`` maps each ``item`` to its ``category``; basket items must be deduplicated. A
    pair's ``expected`` support under independence must be at least ``min_expected``, and its
    observed ``support`` must not exceed ``max_ratio`` times ``expected``.
    """
    n_baskets = baskets.count()
    counts = item_counts(baskets).join(
        categories.filter(col("category").isNotNull()), "item"
    )
    candidates = _pairs_with_min_product(
        materialize(counts), max(1, min_expected * n_baskets)
    )
    supports = count_supports(
        baskets, candidates.withColumn("items", array("item_a", "item_b"))
    )
    expected = col("product").cast("double") / n_baskets
    return supports.filter(
        ratio_at_least(
            "product", to_exact_decimal("support") * n_baskets, 1 / max_ratio
        )
    ).select("item_a", "item_b", "category", "support", expected.alias("expected"))


def find_item_families(
    baskets: DataFrame, min_count: int, min_similarity: Fraction
) -> DataFrame:
    """Group items into families, the connected components of the similarity graph.

    Returns each ``item`` that has an edge, with its component's smallest item as ``family_id``, the
    ``family_size`` and its degree as ``n_links``.
    """
    similar = find_similar_pairs(baskets, min_similarity, min_count)
    edges = materialize(
        similar.select(col("item_a").alias("a"), col("item_b").alias("b"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n_links"))
    )
    components = connected_components(edges).toDF("item", "family_id")
    sizes = measure(
        components.groupBy("family_id").agg(count("*").alias("family_size"))
    )
    return join_lookup(components, sizes, ["family_id"]).join(degrees, "item")


def _pairs_with_min_product(counts: DataFrame, min_product: int) -> DataFrame:
    """Return same-category pairs whose counts have a ``product`` of at least ``min_product``.

    Items are bucketed by the logarithm of their count and joined only to buckets that can contain a
    match. This avoids self-joining the long tail of a category.
    """
    bucket = floor(log2("occurrences"))
    # The epsilon prevents rounding from skipping a bucket when the quotient is on its boundary.
    min_bucket = greatest(lit(0), floor(log2(min_product / col("occurrences")) - 1e-9))
    left = counts.filter(min_bucket <= bucket).select(
        "category",
        struct("occurrences", "item").alias("leader"),
        explode(sequence(min_bucket, bucket)).alias("band"),
    )
    right = counts.select(
        "category",
        struct("occurrences", "item").alias("follower"),
        bucket.alias("band"),
    )
    product = to_exact_decimal("leader.occurrences") * col("follower.occurrences")
    return (
        left.join(right, ["category", "band"])
        .filter((col("follower") < col("leader")) & (product >= min_product))
        .select(
            least("leader.item", "follower.item").alias("item_a"),
            greatest("leader.item", "follower.item").alias("item_b"),
            "category",
            product.alias("product"),
        )
    )
