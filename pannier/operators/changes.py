"""Change data capture (CDC) feeds for baskets, with at-least-once, out-of-order delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from pannier.operators.ordering import top_per_group

PUT = "put"
DELETE = "delete"


def is_valid_change() -> Column:
    """Return a null-safe predicate that checks whether ``kind`` is exactly a put or a delete."""
    return coalesce(col("kind").isin(PUT, DELETE), lit(False))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each basket's latest valid change by ``changed_at``, then highest ``change_id``."""
    latest_first = [desc("changed_at"), desc("change_id")]
    return top_per_group(
        changes.filter(is_valid_change()), ["basket_id"], latest_first, 1
    ).drop("place")
