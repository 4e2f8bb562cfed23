"""Tests for shared scratch storage and size-aware join and ordering strategies."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from pannier.operators.joins import join_lookup
from pannier.operators.ordering import add_row_numbers, quantile_bin
from pannier.runtime.scratch import (
    CHECKPOINT_SETTING,
    measure,
    new_scratch_path,
    get_checkpoint_dir,
)
from pannier.runtime.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.support import NO_BROADCAST_CONF, get_physical_plan


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_scratch_path(spark, "any") != new_scratch_path(spark, "any")


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)


def test_few_rows_with_large_values_exceed_broadcast_threshold(spark, configure):
    configure({BROADCAST_BYTES.key: 10_000})
    nested_expr = "array(named_struct('text', map(id, repeat('x', {})))) AS value"
    assert measure(spark.range(3).selectExpr(nested_expr.format(10))).is_small
    assert not measure(spark.range(3).selectExpr(nested_expr.format(4_000))).is_small


def test_empty_table_metrics_are_zero(spark):
    table = measure(spark.range(5).filter("id > 9"), total=F.sum("id"))
    assert (table.n_rows, table.n_bytes, table.figures) == (0, 0, {"total": 0})


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure({BROADCAST_BYTES.key: 500, HOT_KEY_ROWS.key: 1_000})
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id END"
    facts_df = spark.range(9_000).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS value")
    joined_df = join_lookup(facts_df, measure(lookup_df), ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert "_salt" in get_physical_plan(joined_df)
    assert (
        joined_df.orderBy("id").collect()
        == facts_df.join(lookup_df, "key", how).orderBy("id").collect()
    )


@pytest.mark.parametrize("load", [None, "n"])
def test_join_computes_facts_once_and_spreads_hot_key_across_partitions(
    spark, configure, load
):
    configure(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    facts_df = (
        spark.range(0, 6_000, 1, 8)
        .selectExpr("7L AS key")
        .mapInArrow(count_rows, "key long")
    )
    lookup = measure(spark.sql("SELECT 7L AS key, 6000 AS n"))
    partition_ids = (
        join_lookup(facts_df, lookup, ["key"], load=load)
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == n_computed.value == 6_000
    assert len(set(partition_ids)) > 3


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = add_row_numbers(
        measure(spark.range(1_000)), [desc("id")], "place"
    ).frame
    assert numbered_df.rdd.getNumPartitions() > 1
    assert dict(numbered_df.collect()) == {n: 999 - n for n in range(1_000)}


def test_quantile_bin_assigns_ties_to_same_bin(spark):
    values = [1.0, 2.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, None, float("nan")]
    df = spark.createDataFrame(enumerate(values), "id int, value double")
    bins_df = df.orderBy("id").select(quantile_bin(df, "value", 4))
    assert [row[0] for row in bins_df.collect()] == [1, 1, 1, 1, 1, 3, 4, 4, None, None]
