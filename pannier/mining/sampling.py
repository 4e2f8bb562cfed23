"""Approximate frequent itemset mining on a random sample sized by the error tolerance."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pannier.functions.hashing import uniform_hash
from pannier.mining.itemsets import frequent_itemsets
from pannier.runtime.scratch import measure

logger = logging.getLogger(__name__)

#: Allowed probability that one itemset's estimation error exceeds the tolerance. With a million
#: itemsets near the threshold, the overall failure probability is at most 0.001.
FAILURE_PROB_PER_ITEMSET = 1e-9


@dataclass(frozen=True)
class SampledPatterns:
    """Patterns with estimated relative support (``est_share``), plus the sample and input sizes."""

    patterns: DataFrame
    n_sampled: int
    n_baskets: int


def sample_size(min_share: float, error: float) -> int:
    """Compute the sample size needed to estimate relative supports up to ``min_share + error``.

    Uses Bernstein's inequality. For larger supports, the error grows with their square root.
    """
    return math.ceil(
        2
        * (min_share + 4 * error / 3)
        * math.log(2 / FAILURE_PROB_PER_ITEMSET)
        / error**2
    )


def sample_baskets(
    baskets: DataFrame, id_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample baskets uniformly by ID hash, independent of row order and partitioning."""
    return baskets.filter(uniform_hash(id_col, seed) <= fraction)


def sampled_itemsets(
    baskets: DataFrame, id_col: str, min_share: float, error: float, seed: int = 0
) -> SampledPatterns:
    """Mine the itemsets that reach ``min_share`` in a sample. Small inputs are used in full.

    Itemsets with a true relative support of at least ``min_share + error`` are returned and those
    below ``min_share - error`` are not, except with probability ``FAILURE_PROB_PER_ITEMSET`` each.
    """
    n_baskets = baskets.count()
    fraction = min(1.0, sample_size(min_share, error) / max(1, n_baskets))
    sample = measure(sample_baskets(baskets, id_col, fraction, seed).select("items"))
    logger.info("mining a sample of %d out of %d baskets", sample.n_rows, n_baskets)
    itemsets = frequent_itemsets(sample.frame, math.ceil(min_share * sample.n_rows))
    estimates = itemsets.select(
        "items", (col("support") / max(1, sample.n_rows)).alias("est_share")
    )
    return SampledPatterns(estimates, sample.n_rows, n_baskets)
