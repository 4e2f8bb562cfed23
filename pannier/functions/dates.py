"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def week_start(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the Monday of its week."""
    return trunc(col(timestamp_col).cast("date"), "week")


def is_before_date(timestamp_col: str, cutoff_date: datetime.date) -> Column:
    """Check whether ``timestamp_col`` is before 00:00 on ``cutoff_date``."""
    return col(timestamp_col) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")
