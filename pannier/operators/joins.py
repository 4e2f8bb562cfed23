"""Skew-aware joins of a large fact table to a lookup table whose size is only known at runtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from pannier.runtime.scratch import MeasuredTable, materialize
from pannier.runtime.settings import HOT_KEY_ROWS

MAX_HOT_KEYS = 1_000

#: Fraction of fact rows sampled to detect hot keys. Affects the query plan, never the result.
SAMPLE_FRACTION = 0.01


def join_lookup(
    facts: DataFrame,
    lookup: MeasuredTable,
    keys: Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` without sending all rows of a hot key to one task.

    A small lookup is broadcast. For a large one, hot keys are salted: their lookup rows are
    replicated and their fact rows spread across partitions. ``how`` is inner, left, semi or anti.
    ``facts`` is computed only once. Hot keys are detected from the lookup column named by ``load``,
    which holds each key's fact row count, or else from a sample of the materialized facts.
    """
    keys = list(keys)
    if lookup.is_small or facts.isStreaming:
        return facts.join(broadcast_if_small(lookup), keys, how)

    fact_hash = xxhash64(*keys)
    # Cast first because equal keys of different numeric types hash differently.
    lookup_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    if load is None:
        facts = materialize(facts)
        hot_hashes = find_hot_keys(facts, fact_hash)
    else:
        hot_hashes = _collect_hot_keys(
            lookup.frame.select(lookup_hash, load), share_counted=1
        )
    if not hot_hashes:
        return facts.join(broadcast_if_small(lookup), keys, how)

    n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = when(fact_hash.isin(hot_hashes), spark_partition_id() % n_salts).otherwise(0)
    max_salt = when(lookup_hash.isin(hot_hashes), n_salts - 1).otherwise(0)
    salted_lookup = lookup.frame.withColumn(
        "_salt", explode(sequence(lit(0), max_salt))
    )
    joined = facts.withColumn("_salt", salt).join(
        salted_lookup.hint("merge"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def broadcast_if_small(table: MeasuredTable) -> DataFrame:
    """Hint a broadcast join for a small table, or else a sort-merge join that AQE can split."""
    return broadcast(table.frame) if table.is_small else table.frame.hint("merge")


def find_hot_keys(facts: DataFrame, key: Column) -> list:
    """Sample ``facts`` and return up to ``MAX_HOT_KEYS`` hot keys, most frequent first."""
    return _collect_hot_keys(
        facts.sample(SAMPLE_FRACTION, seed=0).groupBy(key).count(), SAMPLE_FRACTION
    )


def _collect_hot_keys(counts: DataFrame, share_counted: float) -> list:
    threshold = share_counted * HOT_KEY_ROWS.of(counts.sparkSession)
    hot_keys = counts.toDF("value", "count").filter(col("count") >= threshold)
    return [row["value"] for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)]
