"""Maintain a basket table from duplicate, late and out-of-order point-of-sale scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    flatten,
    sort_array,
)

from pannier.operators.baskets import group_into_baskets
from pannier.runtime.scratch import measure
from pannier.sources.stored import KeyedTable
from pannier.streaming.job import StreamJob


class ReceiptStream(StreamJob):
    """Maintains one basket per receipt and upserts it whenever a new scan arrives.

    Duplicate or late scans can arrive at any time, so there is no watermark and the state store
    retains every scan id. ``build_session`` configures the RocksDB state store, which is bounded by
    disk rather than memory and lets a batch access only its own keys. Receipts are not kept in that
    state: each batch is aggregated separately and merged into the stored rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.baskets = KeyedTable(spark, f"{folder}/baskets", ["receipt_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        scans_df = stream_df.select("scan_id", "receipt_id", "product_id", "scanned_at")
        return scans_df.dropDuplicates(["scan_id"])

    def store(self, batch_df: DataFrame, version: int) -> None:
        aggs = count("*").alias("n_scans"), F.min("scanned_at").alias("started_at")
        new_baskets = measure(
            group_into_baskets(batch_df, ["receipt_id"], "product_id", *aggs)
        )
        partials_df = new_baskets.frame
        if self.baskets.exists(version):
            partials_df = partials_df.unionByName(
                self.baskets.look_up(new_baskets, version)
            )
        merged_df = partials_df.groupBy("receipt_id").agg(
            sort_array(array_distinct(flatten(collect_list("items")))).alias("items"),
            F.sum("n_scans").alias("n_scans"),
            F.min("started_at").alias("started_at"),
        )
        self.baskets.upsert(merged_df, version)

    def result(self) -> DataFrame:
        """Return each ``receipt_id`` with its sorted ``items``, ``n_scans`` and ``started_at``."""
        return self.baskets.read()
