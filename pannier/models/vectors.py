"""Conversion of feature index arrays to MLlib sparse vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, sort_array
from pyspark.sql.pandas.types import to_arrow_type

#: Value of the ``type`` field that marks an MLlib vector as sparse.
SPARSE_VECTOR_TYPE = 0


def with_indicator_vectors(
    df: DataFrame, indices_col: str, n_dims: int, output_col: str
) -> DataFrame:
    """Add a multi-hot vector of size ``n_dims`` from the indices in ``indices_col``.

    Indices must be distinct. Vectors are built directly in MLlib's sparse storage format, so
    nothing of size ``n_dims`` is serialized.
    """
    vector_type = to_arrow_type(VectorUDT.sqlType())

    @arrow_udf(VectorUDT())
    def to_sparse_vectors(indices: pa.Array) -> pa.Array:
        offsets = np.cumulative_sum(
            indices.value_lengths().to_numpy(), include_initial=True
        )
        values = pa.ListArray.from_arrays(offsets, np.ones(offsets[-1]))
        fields = [
            np.full(len(indices), SPARSE_VECTOR_TYPE),
            np.full(len(indices), n_dims),
            indices,
            values,
        ]
        return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)

    sorted_indices = sort_array(coalesce(indices_col, array()).cast("array<int>"))
    return df.withColumn(output_col, to_sparse_vectors(sorted_indices))
