"""Reports that apply the basket change feed to stored baskets and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.functions.items import join_with_spaces
from pannier.jobs.basket_store import BasketStore
from pannier.jobs.pattern_store import PatternStore
from pannier.mining.border import audit_patterns
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.plans.common import MIN_COUNT_FLOOR, STANDARD_THRESHOLD, format_patterns
from pannier.runtime.frames import ensure_parallelism
from pannier.runtime.scratch import materialize, new_scratch_path
from pannier.sources.tables import Tables


def apply_basket_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply all upserts and deletes, and return each stored basket with its latest change ID."""
    baskets = _corrected_baskets(Tables(spark, data_dir), folder)
    return baskets.select(
        "basket_id", join_with_spaces("items").alias("products"), "change_id"
    )


def refresh_pattern_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh a stored pattern table after applying basket changes, and return the differences."""
    folder = folder or new_scratch_path(spark, "pattern-store")
    tables = Tables(spark, data_dir)
    basket_store = BasketStore(spark, folder)
    pattern_store = PatternStore(basket_store, folder, STANDARD_THRESHOLD)
    basket_store.load(tables.product_lists())
    pattern_store.refresh()
    basket_store.apply(tables.product_lists("basket_changes"))
    return format_patterns(
        pattern_store.refresh(), "old_support", "new_support", "change_kind"
    )


def audit_stale_patterns(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Audit stale patterns by counting support in the corrected baskets, without mining again."""
    tables = Tables(spark, data_dir)
    threshold = Threshold(0.005, MIN_COUNT_FLOOR)
    stale_patterns = frequent_itemsets(tables.product_lists(), threshold)
    baskets = ensure_parallelism(
        materialize(_corrected_baskets(tables, folder).select("items"))
    )
    findings = audit_patterns(
        baskets, stale_patterns, resolve_min_count(threshold, baskets)
    )
    return format_patterns(findings, "stored_support", "support", "finding")


def _corrected_baskets(tables: Tables, folder: str | None) -> DataFrame:
    store = BasketStore(
        tables.spark, folder or new_scratch_path(tables.spark, "basket-store")
    )
    store.load(tables.product_lists())
    store.apply(tables.product_lists("basket_changes"))
    return store.read()
