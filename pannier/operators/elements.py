"""Element-wise mapping of array columns through a lookup table."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from pannier.operators.joins import join_lookup
from pannier.runtime.scratch import MeasuredTable, materialize


class ElementLookup:
    """Maps array elements from one column of a lookup table to another.

    A small table is broadcast and applied to Arrow batches, which avoids a shuffle; Spark's native
    map type would need a linear scan for every element. A large table is joined to the exploded
    elements, which are then regrouped.
    """

    def __init__(self, table: MeasuredTable) -> None:
        self.table = table

    def translate(
        self, df: DataFrame, column: str, key: str, value: str, scope: str | None = None
    ) -> DataFrame:
        """Replace each ``key`` in the array ``column`` with its ``value``; keys must be unique.

        ``scope`` names a non-null integer column in both tables that acts as an additional join
        key. Keys then only need to be unique within a scope.

        Element order and duplicates are preserved, null and unmatched elements are dropped, and a
        null array becomes empty. All input rows are retained.
        """
        key_type = self.table.frame.schema[key].dataType
        scope_cols = [scope] if scope else []
        if self.table.is_small and isinstance(key_type, IntegralType | StringType):
            return self._through_broadcast(df, column, key, value, scope_cols)
        return self._through_join(df, column, key, value, scope_cols)

    @cached_property
    def _entries(self) -> pa.Table:
        return self.table.frame.toArrow()

    def _through_broadcast(
        self, df: DataFrame, column: str, key: str, value: str, scope_cols: list[str]
    ) -> DataFrame:
        key_codes, unique_keys = pd.Index(self._entries[key].to_numpy()).factorize()
        scope_ids = [self._entries[name].to_numpy() for name in scope_cols]
        scoped_index = (
            pd.MultiIndex.from_arrays([*scope_ids, key_codes]) if scope_cols else None
        )
        broadcast_lookup = df.sparkSession.sparkContext.broadcast(
            (unique_keys, scoped_index, self._entries[value].combine_chunks())
        )

        @arrow_udf(ArrayType(self.table.frame.schema[value].dataType))
        def look_up(arrays: pa.Array, *row_scopes: pa.Array) -> pa.Array:
            keys, scoped_keys, values = broadcast_lookup.value
            lengths = arrays.value_lengths().fill_null(0).to_numpy()
            elements = arrays.flatten().dictionary_encode()
            indices = keys.get_indexer(
                elements.dictionary.to_numpy(zero_copy_only=False)
            )
            indices = pa.array(indices).take(elements.indices).fill_null(-1).to_numpy()
            if element_scopes := [
                np.repeat(ids.to_numpy(), lengths) for ids in row_scopes
            ]:
                indices = scoped_keys.get_indexer(
                    pd.MultiIndex.from_arrays([*element_scopes, indices])
                )
            cumulative_matches = np.cumulative_sum(indices >= 0, include_initial=True)
            offsets = cumulative_matches[
                np.cumulative_sum(lengths, include_initial=True)
            ]
            return pa.ListArray.from_arrays(offsets, values.take(indices[indices >= 0]))

        # Mark the UDF nondeterministic, or Spark re-evaluates it in every filter on its result.
        return df.withColumn(column, look_up.asNondeterministic()(column, *scope_cols))

    def _through_join(
        self, df: DataFrame, column: str, key: str, value: str, scope_cols: list[str]
    ) -> DataFrame:
        indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
        exploded = indexed.select(
            "_row", *scope_cols, posexplode(column).alias("_position", key)
        )
        translated = (
            join_lookup(exploded, self.table, [*scope_cols, key])
            .groupBy("_row")
            .agg(
                sort_array(collect_list(struct("_position", value)))[value].alias(
                    "_values"
                )
            )
        )
        return (
            indexed.join(translated, "_row", "left")
            .withColumn(column, coalesce("_values", array()))
            .select(*df.columns)
        )
