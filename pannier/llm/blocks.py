"""Run vectorized functions on size-limited blocks of text to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

#: Target bytes of text per block. Individual texts are never split, so a block may exceed this.
BLOCK_BYTES = 1024 * 1024

#: Arrow batch size limit, unless the session sets one. With Spark's default, document batches can
#: use several times as much off-heap memory in both the JVM and the Python worker.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 1024 * 1024


def map_blocks_to_column(
    block_fn: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *extra_cols: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` as an Arrow UDF to blocks of non-null ``text`` and any ``extra_cols``."""
    _set_default_batch_limit(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        blocks = _block_slices(columns[0], block_bytes)
        results = [block_fn(*(column[block] for column in columns)) for block in blocks]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(r.cast(arrow_type) for r in results)]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(text, *extra_cols)


def map_blocks_to_rows(
    df: DataFrame, block_fn: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map blocks of non-null ``text`` with ``block_fn``, which yields name-to-array dicts."""
    _set_default_batch_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _block_slices(batch["text"], BLOCK_BYTES):
                for columns in block_fn(batch[block]):
                    yield pa.record_batch(columns).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    return df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def _block_slices(texts: pa.Array, block_bytes: int) -> list[slice]:
    block_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // block_bytes
    )
    boundaries = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
    return [slice(start, end) for start, end in pairwise(boundaries)]
