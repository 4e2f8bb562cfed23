"""Row numbering, ranking and binning without single-task sorts of unbounded tables or groups."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnan,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from pannier.runtime.scratch import WORD_BYTES, MeasuredTable, materialize, measure


def add_row_numbers(
    table: MeasuredTable, order_by: Sequence[Column | str], output_col: str
) -> MeasuredTable:
    """Add ``output_col`` with zero-based row numbers in the given sort order.

    Small tables are sorted in a single task. Large tables are range-partitioned, and each
    partition's row numbers are offset by the row count of the preceding partitions.
    """
    row_id = monotonically_increasing_id()
    if table.is_small:
        numbered = (
            table.frame.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, row_id)
        )
    else:
        partitioned = materialize(
            table.frame.orderBy(*order_by).withColumns(
                {"_range": spark_partition_id(), output_col: row_id}
            )
        )
        preceding_rows = F.sum("n_rows").over(Window.orderBy("_range")) - col("n_rows")
        # One row per partition, regardless of table size.
        offsets = (
            partitioned.groupBy("_range")
            .agg(count("*").alias("n_rows"), F.min(output_col).alias("first"))
            .select("_range", (preceding_rows - col("first")).alias("_shift"))
        )
        numbered = partitioned.join(broadcast(offsets), "_range").select(
            *table.frame.columns, (col(output_col) + col("_shift")).alias(output_col)
        )
    return replace(
        table, frame=numbered, n_bytes=table.n_bytes + WORD_BYTES * table.n_rows
    )


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def quantile_bin(df: DataFrame, column: str, n_bins: int) -> Column:
    """Return an expression for a numeric column's exact equal-frequency bin, 1 to ``n_bins``.

    A value's bin is ``1 + floor(n_bins * L / M)``, where L of the M valid values are strictly
    smaller, so ties share a bin. Null and NaN values get a null bin.
    """
    value = col(column)
    is_valid = value.isNotNull() & ~isnan(value)
    ranked = add_row_numbers(
        measure(df.filter(is_valid).select(column)), [column], "_position"
    )
    edge_positions = [
        math.ceil(Fraction(k * ranked.n_rows, n_bins)) - 1 for k in range(1, n_bins)
    ]
    edge_rows = ranked.frame.filter(col("_position").isin(edge_positions))
    edges = dict(edge_rows.select("_position", column).collect())
    above_edges = [
        (value > edges[pos]).cast("int") for pos in edge_positions if pos in edges
    ]
    return when(is_valid, sum(above_edges, lit(1)))
