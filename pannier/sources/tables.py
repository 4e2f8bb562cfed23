"""Readers for the retail tables in a data directory and the basket views that reports mine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pannier.functions.tokens import COMMA
from pannier.operators.baskets import dedupe_items, group_into_baskets
from pannier.operators.lines import split_items
from pannier.runtime.frames import ensure_parallelism
from pannier.runtime.scratch import materialize

#: Schemas of the grocery tables. Other tables have their schema inferred from their files.
SCHEMAS = {
    "id_lines": "line_id bigint, file_name string, line string",
    "tag_lines": "line_id bigint, file_name string, line string",
    "baskets": (
        "basket_id bigint, shopper_id bigint, outlet_id bigint, bought_at timestamp_ntz, "
        "arrived_at timestamp_ntz, product_ids array<bigint>"
    ),
    "basket_changes": (
        "change_id bigint, basket_id bigint, kind string, changed_at timestamp_ntz, "
        "arrived_at timestamp_ntz, product_ids array<bigint>"
    ),
    "till_scans": (
        "scan_id bigint, receipt_id bigint, outlet_id bigint, product_id bigint, quantity int, "
        "amount_cents bigint, scanned_at timestamp_ntz, sent_at timestamp_ntz"
    ),
    "shoppers": "shopper_id bigint, joined_on date, traits array<string>, lapsed boolean",
    "products": "product_id bigint, product_name string, category_id bigint, price_cents bigint",
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "outlets": "outlet_id bigint, outlet_name string, area string",
    "watched_sets": "set_id bigint, product_ids array<bigint>",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory with one ``<table>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    data_dir: str

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(SCHEMAS[table_name])
            if table_name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.data_dir}/{table_name}.parquet")

    def lines(self, table_name: str) -> DataFrame:
        """Read a table of text lines, repartitioned if needed for parallel parsing."""
        return ensure_parallelism(self.read(table_name))

    def product_lists(self, table_name: str = "baskets") -> DataFrame:
        """Read a table with ``product_ids`` renamed to ``items``, keeping nulls and duplicates."""
        return self.read(table_name).withColumnRenamed("product_ids", "items")

    def trait_lists(self) -> DataFrame:
        """Read shoppers with ``traits`` renamed to ``items``, keeping nulls and duplicates."""
        return self.read("shoppers").withColumnRenamed("traits", "items")

    def tag_lists(self) -> DataFrame:
        """Return one row per recipe post with its non-empty tags as ``items``, keeping duplicates."""
        return split_items(self.lines("tag_lines"), COMMA)

    def purchases(self) -> DataFrame:
        """Return one row per purchase with its distinct products, partitioned for parallel matching."""
        return dedupe_items(ensure_parallelism(self.product_lists()))

    def watched_sets(self) -> DataFrame:
        """Return one row per itemset on a buyer's watchlist, with its distinct products as ``items``."""
        return dedupe_items(self.product_lists("watched_sets"))

    def posts(self) -> DataFrame:
        """Return one row per recipe post with its distinct non-empty tags as ``items``."""
        return dedupe_items(self.tag_lists())

    def receipts(self) -> DataFrame:
        """Return one row per till receipt with its distinct non-null product IDs as ``items``."""
        return materialize(
            group_into_baskets(self.read("till_scans"), ["receipt_id"], "product_id")
        )

    def distinct_scans(self) -> DataFrame:
        """Return the receipt, product and amount of each till scan, deduplicating redeliveries."""
        scans = self.read("till_scans")
        return scans.select(
            "scan_id", "receipt_id", "product_id", "amount_cents"
        ).distinct()
