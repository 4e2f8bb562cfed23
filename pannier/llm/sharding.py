"""Assign records to shards by weighted rendezvous hashing, using only DataFrame expressions.

Each key and shard pair is scored as ``ln(u) / weight``, where ``u`` is a uniform hash of the pair,
and the key goes to the highest-scoring shard (Thaler and Ravishankar, 1998; weighted variant by
Schindelhauer and Schomaker, 2005). Scores are independent across shards, so adding or upweighting a
shard only moves records into it, and draining or downweighting one only moves records out of it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pannier.functions.hashing import uniform_hash
from pannier.llm.columns import pack_row, unpack_row
from pannier.runtime.scratch import materialize

#: Shards are split into about ``2 ** SECTION_BITS`` hash ranges (sections) in total, each sorted
#: independently to assign slots.
SECTION_BITS = 16

#: A section is skewed by a hot key if it exceeds both this row count and this fraction of all rows.
SKEW_MIN_ROWS = 1_000
SKEW_MIN_FRACTION = 0.002

#: Number of salt buckets used to split a large group of identical rows within its section.
N_SALT_BUCKETS = 256

#: Window partition key: rows that share these columns are numbered by one task.
RANGE_KEY = ["shard", "section", "lane"]


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard index for ``key``, chosen with probability proportional to ``weights``.

    Keys are hashed as strings, so widening an id column does not change assignments. Null is a
    valid key. A shard with weight 0 stays empty and preserves the indices of the other shards.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            f"weights must be finite, at least 0 and not all 0, got {weights}"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        u = uniform_hash(struct(key.cast("string"), shard), seed)
        return struct(try_divide(log(u), weight).alias("bid"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, so each shard has a pseudorandom but deterministic order. To
    avoid numbering a whole shard in one task, rows are first counted per hash range, which reads
    only the key column. Each range is then numbered from the cumulative count of the preceding
    ranges. ``records`` is read twice.

    Rows with the same key, including null, share a shard and get distinct slots. If they skew a
    range, its rows are redistributed across the shard's ranges by content hash, and large groups of
    identical rows are salted. Other columns may hold any data. Empty input returns an empty result.
    """
    key = col(key_col)
    key_hash = xxhash64(key.cast("string"), lit(seed))
    bits = max(1, SECTION_BITS - (len(weights) - 1).bit_length())
    sharded = pack_row(
        records,
        shard=rendezvous_shard(key, weights, seed),
        section=shiftright(key_hash, 64 - bits),
        lane=lit(0),
        order=key_hash,
    )
    # One row per section, regardless of input size.
    counts = materialize(sharded.groupBy(RANGE_KEY).count())
    n_records = counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(SKEW_MIN_ROWS, SKEW_MIN_FRACTION * n_records)
    if skewed := [
        row["section"] for row in counts.filter(col("count") > threshold).collect()
    ]:
        sharded = _salt_skewed_rows(
            sharded, col("section").isin(skewed), bits, threshold
        )
        counts = sharded.groupBy(RANGE_KEY).count()

    by_shard = Window.partitionBy("shard").orderBy("section", "lane")
    offsets = counts.withColumn("offset", F.sum("count").over(by_shard) - col("count"))
    by_range = Window.partitionBy(RANGE_KEY).orderBy("order", _row_hash())
    numbered = sharded.withColumn("place", row_number().over(by_range) - 1)
    return unpack_row(
        numbered.join(broadcast(offsets), RANGE_KEY),
        shard=col("shard"),
        slot=col("offset") + col("place"),
    )


def _row_hash() -> Column:
    """Hash the row's content into a sort key, so the sort does not carry the full row twice."""
    return xxhash64(col("row").cast("string"))


def _salt_skewed_rows(
    sharded: DataFrame, is_skewed: Column, bits: int, threshold: float
) -> DataFrame:
    """Redistribute skewed rows across sections by content hash, and salt large duplicate groups.

    Groups of more than ``threshold`` identical rows get a salt in ``lane``. The salt is
    nondeterministic, so it is materialized. It cannot affect the output, because the duplicates
    are identical and their salt buckets are adjacent.
    """
    row_hash = _row_hash()
    duplicates = (
        sharded.filter(is_skewed)
        .groupBy(row_hash)
        .count()
        .filter(col("count") > threshold)
    )
    new_section = when(is_skewed, shiftright(row_hash, 64 - bits)).otherwise(
        col("section")
    )
    sharded = sharded.withColumn("section", new_section)
    if not (hot_hashes := [row[0] for row in duplicates.collect()]):
        return sharded
    salt = (
        row_hash
        - pmod(row_hash, lit(N_SALT_BUCKETS))
        + monotonically_increasing_id() % N_SALT_BUCKETS
    )
    return materialize(
        sharded.withColumn("lane", when(row_hash.isin(hot_hashes), salt).otherwise(0))
    )
