"""Shared report parameters and output formatting helpers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from pannier.operators.patterns import label_patterns
from pannier.operators.thresholds import Threshold

#: Support counts below this value are treated as noise, regardless of table size.
MIN_COUNT_FLOOR = 5

#: Default minimum support for reports on the retail data.
STANDARD_THRESHOLD = Threshold(0.002, MIN_COUNT_FLOOR)

#: Cutoff date: earlier purchases are training data, and the rest are used for comparison.
SPRING_START = datetime.date(2024, 3, 1)


def format_patterns(patterns: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each itemset's label as ``pattern``, followed by ``columns``."""
    return label_patterns(patterns).select("pattern", *columns)


def n_items() -> Column:
    """Return the size of the ``items`` array as ``n_items``."""
    return size("items").alias("n_items")
