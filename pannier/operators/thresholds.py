"""Minimum support thresholds for frequent itemsets."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit


@dataclass(frozen=True)
class Threshold:
    """Minimum support as a share of all baskets, with a lower bound of ``at_least`` baskets.

    The count is computed in double precision and rounded down, so 0.29 of 100 baskets is 28. Empty
    baskets are included. A count of 0 is treated as 1, since only itemsets that occur are reported.
    """

    share: float
    at_least: int = 1

    def __post_init__(self) -> None:
        if not math.isfinite(self.share) or self.share < 0:
            raise ValueError(
                f"the share must be finite and not negative, got {self.share}"
            )
        if self.at_least < 0:
            raise ValueError(
                f"the minimum count must not be negative, got {self.at_least}"
            )

    def min_count(self, n_baskets: int) -> int:
        """Return the minimum support count for ``n_baskets`` baskets."""
        return max(1, self.at_least, math.floor(n_baskets * float(self.share)))

    def min_count_column(self, n_baskets: Column) -> Column:
        """Return ``min_count`` as a column expression over a per-row basket count."""
        count_from_share = floor(n_baskets.cast("double") * float(self.share))
        return greatest(lit(max(1, self.at_least)), count_from_share)


def as_threshold(threshold: Threshold | int) -> Threshold:
    """Convert a count to a ``Threshold``. Reject floats, which could mean a count or a share."""
    return (
        threshold
        if isinstance(threshold, Threshold)
        else Threshold(0.0, operator.index(threshold))
    )


def resolve_min_count(
    threshold: Threshold | int, baskets: DataFrame, weight_col: str | None = None
) -> int:
    """Resolve ``threshold`` to a minimum support count, scanning ``baskets`` only if needed."""
    threshold = as_threshold(threshold)
    if not threshold.share:
        return threshold.min_count(0)
    n_baskets = (
        baskets.agg(F.sum(weight_col)).first()[0] if weight_col else baskets.count()
    )
    return threshold.min_count(n_baskets or 0)


def support_threshold(
    baskets: DataFrame, threshold: Threshold, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_baskets`` and ``min_count`` for the whole table or for each segment in ``by``."""
    return (
        baskets.groupBy(*by)
        .agg(count("*").alias("n_baskets"))
        .withColumn("min_count", threshold.min_count_column(col("n_baskets")))
    )
