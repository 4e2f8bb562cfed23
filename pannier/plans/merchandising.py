"""Merchandising reports on cohesion, bundle pricing, revenue, related products and substitutes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, greatest, lit, transform

from pannier.mining.constrained import (
    mine_cohesive_itemsets,
    mine_high_value_itemsets,
    mine_priced_bundles,
)
from pannier.mining.hierarchy import mine_cross_level_itemsets
from pannier.mining.pairs import (
    find_item_families,
    find_related_items,
    find_substitute_pairs,
)
from pannier.operators.matching import support_shares
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.plans.common import MIN_COUNT_FLOOR, format_patterns, n_items
from pannier.sources.tables import Tables

#: Low enough to include niche products; an additional constraint keeps the result small.
NICHE_THRESHOLD = Threshold(0.0001, MIN_COUNT_FLOOR)


def watched_set_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact support for each itemset on the buyers' watchlist, even if infrequent."""
    tables = Tables(spark, data_dir)
    supports = support_shares(tables.purchases(), tables.watched_sets())
    return supports.select("set_id", n_items(), "support", "share")


def cohesive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with cohesion (all-confidence) of at least 30%, including niche products."""
    itemsets = mine_cohesive_itemsets(
        Tables(spark, data_dir).product_lists(), NICHE_THRESHOLD, Fraction(3, 10)
    )
    return format_patterns(itemsets, "support", "cohesion")


def affordable_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent cross-category bundles costing at least 1.00 per item and at most 15.00 total."""
    tables = Tables(spark, data_dir)
    receipts = tables.receipts()
    catalogue = tables.read("products").select(
        "product_id", "price_cents", "category_id"
    )
    bundles = mine_priced_bundles(
        receipts,
        catalogue.toDF("item", "price", "category"),
        resolve_min_count(Threshold(0.001, MIN_COUNT_FLOOR), receipts),
        min_price=100,
        max_total=1500,
        min_categories=2,
    )
    return format_patterns(
        bundles, "support", col("total_price").alias("total_cents"), "n_categories"
    )


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets that generate at least 0.2% of total revenue, treating refunds as zero."""
    scans = Tables(spark, data_dir).distinct_scans()
    line_items = scans.select(
        "receipt_id",
        col("product_id").alias("item"),
        greatest("amount_cents", lit(0)).alias("value"),
    )
    itemsets = mine_high_value_itemsets(
        line_items, "receipt_id", NICHE_THRESHOLD, Fraction(1, 500)
    )
    return format_patterns(itemsets, "support", col("value").alias("revenue_cents"))


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine receipts for cross-level itemsets of products (``p42``) and categories (``c310``)."""
    tables = Tables(spark, data_dir)
    product_nodes = transform("items", lambda product_id: _node_id("p", product_id))
    receipts = tables.receipts().select(product_nodes.alias("items"))
    itemsets = mine_cross_level_itemsets(
        receipts, _parent_links(tables), Threshold(0.02, MIN_COUNT_FLOOR)
    )
    return format_patterns(itemsets, "support")


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top ten matches by Jaccard similarity, including rare products."""
    related = find_related_items(
        Tables(spark, data_dir).product_lists(), min_count=2, k=10
    )
    return related.withColumnsRenamed({"item": "product_id", "related": "related_id"})


def rival_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutes in the receipts: same-category product pairs with lift of at most 0.5."""
    tables = Tables(spark, data_dir)
    products = tables.read("products")
    categories = products.select("product_id", "category_id").toDF("item", "category")
    substitutes = find_substitute_pairs(
        tables.receipts(), categories, MIN_COUNT_FLOOR, Fraction(1, 2)
    )
    return substitutes.toDF(
        "product_a", "product_b", "category_id", "support", "expected"
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product families as connected components over high-similarity co-purchase edges."""
    families = find_item_families(
        Tables(spark, data_dir).product_lists(), MIN_COUNT_FLOOR, Fraction(1, 20)
    )
    return families.select(
        col("item").alias("product_id"), "family_id", "family_size", "n_links"
    )


def _parent_links(tables: Tables) -> DataFrame:
    """Return child-parent edges for products and categories whose parent category exists."""
    categories = tables.read("categories")
    category_edges = categories.select(_node_id("c", "category_id"), "parent_id")
    product_edges = tables.read("products").select(
        _node_id("p", "product_id"), "category_id"
    )
    return (
        category_edges.union(product_edges)
        .toDF("node", "category_id")
        .join(categories.select("category_id"), "category_id", "semi")
        .select("node", _node_id("c", "category_id").alias("parent"))
    )


def _node_id(prefix: str, id_col: Column | str) -> Column:
    return concat(lit(prefix), id_col)
