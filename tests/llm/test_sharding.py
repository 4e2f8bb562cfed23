"""Tests for rendezvous hashing: load balance, minimal reassignment and contiguous slots."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pannier.llm.reports import report_document_shards
from pannier.llm.sharding import assign_shards, rendezvous_shard

N_KEYS = 20_000


def collect_shard_assignments(spark, *weight_lists):
    shard_cols = [rendezvous_shard(col("id"), weights) for weights in weight_lists]
    return spark.range(N_KEYS).select(*shard_cols).collect()


def assert_contiguous_slots(rows):
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 3, 4])
    )
    assert [counts[shard] / N_KEYS for shard in range(4)] == pytest.approx(
        [1 / 8, 0, 3 / 8, 4 / 8], rel=0.05
    )


def test_keys_move_only_to_or_from_changed_shard(spark):
    rows = collect_shard_assignments(
        spark, [1] * 8, [1] * 9, [1, 1, 0, 1, 1, 1, 1, 1], [2] + [1] * 7
    )
    assert {after for before, after, _, _ in rows if after != before} == {8}
    assert sum(after == 8 for _, after, _, _ in rows) / N_KEYS == pytest.approx(
        1 / 9, rel=0.06
    )
    assert {before for before, _, after_drain, _ in rows if after_drain != before} == {
        2
    }
    assert {
        after_reweight
        for before, _, _, after_reweight in rows
        if after_reweight != before
    } == {0}


def test_hot_key_slot_assignment_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    slots_df = assign_shards(spark.range(4_000).withColumn("doc_id", lit(7)), [1, 1])
    assert (
        max(
            Counter(slots_df.select(spark_partition_id(), "slot").toArrow()[0]).values()
        )
        < 800
    )


@pytest.mark.parametrize(
    "weights", [[], [0, 0], [1, -1], [float("nan")], [float("inf")]]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)
