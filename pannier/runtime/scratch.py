"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from pannier.runtime.settings import BROADCAST_BYTES

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORD_BYTES = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder. A cluster without it is refused,
    because its executors could not see a folder on the machine that submits the job.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pannier-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(
    spark: SparkSession, prefix: str, within: str | None = None
) -> str:
    """Return a unique path under ``within``, which defaults to the checkpoint directory."""
    return f"{(within or get_checkpoint_dir(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and return a reliable checkpoint of it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_table(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    A checkpoint inherits its plan's size estimate, which repeated self-joins square on every
    iteration until planning stalls. Writing a table resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with the size statistics used to decide whether to broadcast it."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold and so fits in a single task."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def narrowed(self, subset_df: DataFrame) -> MeasuredTable:
        """Wrap a subset of this table's rows or columns, reusing its size as an upper bound."""
        return MeasuredTable(subset_df, self.n_rows, self.n_bytes)


def measure(frame: DataFrame, **figures: Column) -> MeasuredTable:
    """Materialize ``frame`` and compute its size statistics; see ``measure_stored``."""
    materialized_df = materialize(frame)
    # coalesce(1) tells the planner there is a single partition, so the aggregate needs no shuffle.
    agg_input_df = (
        materialized_df.coalesce(1)
        if materialized_df.rdd.getNumPartitions() == 1
        else materialized_df
    )
    return replace(measure_stored(agg_input_df, **figures), frame=materialized_df)


def measure_stored(materialized_df: DataFrame, **figures: Column) -> MeasuredTable:
    """Count the rows and uncompressed bytes of an already materialized table in one aggregation.

    ``figures`` are extra numeric aggregates computed in the same pass; each is 0 for an empty table.
    """
    row_bytes = sum(
        _estimate_bytes(col(column.name), column.dataType)
        for column in materialized_df.schema
    )
    aggregates = {"n_rows": count("*"), "n_bytes": F.sum(row_bytes), **figures}
    (row,) = materialized_df.agg(*aggregates.values()).collect()
    stats = {key: value or 0 for key, value in zip(aggregates, row, strict=True)}
    return MeasuredTable(
        materialized_df, stats.pop("n_rows"), stats.pop("n_bytes"), stats
    )


def measure_and_release(frame: DataFrame) -> MeasuredTable:
    """Materialize and measure ``frame``, then delete its upstream shuffle files.

    This limits a multi-step job's shuffle disk usage to that of its largest step.
    """
    measured_table = measure(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return measured_table


def materialize_and_release(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and delete its upstream shuffle files; see ``measure_and_release``."""
    materialized_df = materialize(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Estimate the size of ``column`` in a Spark row: one word plus any variable-length payload."""
    word_bytes = lit(WORD_BYTES).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(column)
        case StructType():
            payload_bytes = sum(
                _estimate_bytes(column[subfield.name], subfield.dataType)
                for subfield in data_type
            )
        case ArrayType(elementType=NumericType()):
            payload_bytes = array_size(column) * word_bytes
        case ArrayType(elementType=element_type):
            payload_bytes = aggregate(
                column,
                word_bytes,
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            payload_bytes = _estimate_bytes(map_keys(column), ArrayType(key_type))
            payload_bytes += _estimate_bytes(map_values(column), ArrayType(value_type))
        case _:
            return word_bytes
    return word_bytes + coalesce(payload_bytes, lit(0))
