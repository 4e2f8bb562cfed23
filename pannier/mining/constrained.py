"""Constrained itemset mining, with each constraint pushed down into the search where possible."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pannier.functions.items import distinct_items, lookup_item_value
from pannier.functions.ratios import to_exact_decimal, floor_div
from pannier.mining.itemsets import (
    COST_BUDGET,
    frequent_itemsets,
    mine_itemsets_from_entries,
)
from pannier.operators.elements import ElementLookup
from pannier.operators.joins import find_hot_keys, join_lookup
from pannier.operators.matching import ItemsetIndex
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.runtime.frames import ensure_parallelism
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.runtime.settings import LONG_BASKET_ITEMS

#: Value-bound pruning repeats while a pass retains less than this fraction of the entries.
PRUNE_REPEAT_RATIO = 0.8

#: Target number of entries per partition when grouping entries into baskets.
PARTITION_ENTRIES = 250_000


def mine_cohesive_itemsets(
    baskets: DataFrame, threshold: Threshold | int, min_cohesion: Fraction
) -> DataFrame:
    """Return the frequent itemsets whose ``cohesion`` is at least ``min_cohesion``.

    Cohesion is an itemset's support divided by the support of its most frequent item. The search
    starts from that item and uses ``min_cohesion`` times its support as the threshold, so rare
    products are searched in depth and best sellers do not dominate the result.
    """
    itemsets = measure(
        frequent_itemsets(baskets, threshold, min_size=1, commonest_share=min_cohesion)
    )
    is_singleton = size("items") == 1
    item_supports = itemsets.frame.filter(is_singleton).select(
        col("items")[0].alias("item"), "support"
    )
    multi_item_sets = itemsets.frame.filter(~is_singleton).withColumn(
        "members", col("items")
    )
    return (
        ElementLookup(itemsets.narrowed(item_supports))
        .translate(multi_item_sets, "members", "item", "support")
        .select(
            "items",
            "support",
            (col("support") / array_max("members")).alias("cohesion"),
        )
    )


def mine_priced_bundles(
    baskets: DataFrame,
    catalogue: DataFrame,
    threshold: Threshold | int,
    min_price: int,
    max_total: int,
    min_categories: int,
) -> DataFrame:
    """Return the frequent itemsets that meet item price, total price and category count limits.

    ``catalogue`` has one row per ``item`` with its ``price`` and ``category``. Items that cannot be
    in any bundle are filtered out before mining, and bundles over ``max_total`` are not extended.
    Adds ``total_price`` and ``n_categories``.
    """
    eligible_items = ElementLookup(
        measure(catalogue.filter(col("price").between(min_price, max_total)))
    )
    # Rounding costs down never prunes a valid bundle; the final filter uses the exact prices.
    cost = floor_div(to_exact_decimal("price") * COST_BUDGET, max(1, max_total)).alias(
        "cost"
    )
    costs = eligible_items.table.frame.select("item", cost) if min_price >= 0 else None
    bundles = frequent_itemsets(baskets, threshold, costs=costs)
    for attribute in ("price", "category"):
        bundles = bundles.withColumn(attribute, col("items"))
        bundles = eligible_items.translate(bundles, attribute, "item", attribute)
    return bundles.select(
        "items",
        "support",
        aggregate("price", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "total_price"
        ),
        size(distinct_items("category")).alias("n_categories"),
    ).filter(
        (col("total_price") <= max_total) & (col("n_categories") >= min_categories)
    )


def mine_high_value_itemsets(
    entries: DataFrame,
    basket: str,
    threshold: Threshold | int,
    min_value_share: Fraction,
) -> DataFrame:
    """Return the frequent itemsets worth at least ``min_value_share`` of the total value.

    ``entries`` has one or more rows per ``basket`` and ``item``, each with a non-negative integer
    ``value``. An itemset's value is the sum of its items' values in the baskets that contain it.
    An itemset can qualify even if its subsets do not, so the search prunes on an anti-monotone
    upper bound: the total value of the baskets that contain it (Liu, Liao and Choudhary, "A
    Two-Phase Algorithm for Fast Discovery of High Utility Itemsets", 2005). One more pass then
    computes the exact ``value`` of the remaining candidates.

    A short basket is shuffled once into a single row, where it is pruned and its bound and values
    are computed. A long basket is exploded back into cells, one row per (basket, item). A hot-key
    basket is never collected into a single row.
    """
    measured_entries = measure(
        entries.select(col(basket).alias("basket"), "item", "value"),
        all_value=F.sum(when(col("item").isNotNull(), col("value"))),
    )
    min_value = math.ceil(measured_entries.figures["all_value"] * min_value_share)
    max_short_size = LONG_BASKET_ITEMS.of(entries.sparkSession)
    rows, cells = _split_by_basket_size(measured_entries, max_short_size)
    basket_ids = rows.select("basket").union(cells.frame.select("basket").distinct())
    min_count = resolve_min_count(threshold, basket_ids)
    rows, cells = _prune_unpromising_items(rows, cells, min_count, min_value)
    pruned_entries = _entries_with_bounds(rows, cells)
    candidates = mine_itemsets_from_entries(
        pruned_entries, "basket", "item", min_count, {"bound": min_value}
    )
    index = ItemsetIndex(candidates.drop("bound"))
    is_long = col("length") > max_short_size
    short_baskets = rows.drop("bound").union(
        _group_cells_by_basket(cells.filter(~is_long))
    )
    return (
        _short_basket_values(index, short_baskets)
        .union(_long_basket_values(index, cells.filter(is_long)))
        .groupBy("itemset_id")
        .agg(F.sum("value").alias("value"))
        .filter(col("value") >= min_value)
        .join(index.itemsets, "itemset_id")
        .select("items", "support", "value")
    )


def _split_by_basket_size(
    entries: MeasuredTable, max_short_size: int
) -> tuple[DataFrame, MeasuredTable]:
    """Return short baskets as rows of ``items`` and ``values``, and the rest as one cell per item.

    Hot-key baskets skip the repartition by basket, so their entries never end up in a single task.
    """

    def sum_item_values(df: DataFrame) -> DataFrame:
        return df.groupBy("basket", "item").agg(F.sum("value").alias("value"))

    entries_df = entries.frame
    basket_hash = xxhash64("basket")
    n_cores = entries_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(entries.n_rows / PARTITION_ENTRIES))
    is_hot_key = basket_hash.isin(find_hot_keys(entries_df, basket_hash))
    rows = materialize(
        _group_cells_by_basket(
            sum_item_values(
                entries_df.filter(~is_hot_key).repartition(n_partitions, "basket")
            )
        )
    )
    is_long = size("items") > max_short_size
    long_basket_cells = rows.filter(is_long).select(
        "basket", inline(arrays_zip("items", "values"))
    )
    return rows.filter(~is_long), measure(
        sum_item_values(entries_df.filter(is_hot_key)).union(long_basket_cells)
    )


def _group_cells_by_basket(cells: DataFrame) -> DataFrame:
    """Collect the non-null ``items`` (possibly none) and their ``values`` for each ``basket``."""
    entry = when(col("item").isNotNull(), struct("item", "value"))
    grouped = cells.groupBy("basket").agg(collect_list(entry).alias("all"))
    return grouped.select("basket", "all.item", "all.value").toDF(
        "basket", "items", "values"
    )


def _prune_unpromising_items(
    rows: DataFrame, cells: MeasuredTable, min_count: int, min_value: int
) -> tuple[DataFrame, DataFrame]:
    """Drop the items that cannot appear in any result, and add each basket's value ``bound``.

    Dropping items lowers the bounds of their baskets, which can rule out further items. The cells
    also get the ``length`` of their basket.
    """
    rows = _add_row_bounds(rows.dropna(subset="basket"))
    n_entries = (rows.agg(F.sum(size("items"))).first()[0] or 0) + cells.n_rows
    while True:
        items = measure(
            _entries_with_bounds(
                rows, _add_cell_bounds(cells.frame.dropna(subset="item"))
            )
            .groupBy("item")
            .agg(count("*").alias("n"), F.sum("bound").alias("bound"))
            .filter((col("n") >= min_count) & (col("bound") >= min_value))
        )
        pruned_rows = measure(
            _add_row_bounds(_filter_row_items(rows, items)), n=F.sum(size("items"))
        )
        cells = measure(join_lookup(cells.frame, items, ["item"], "semi", load="n"))
        rows = pruned_rows.frame
        n_remaining = pruned_rows.figures["n"] + cells.n_rows
        if n_remaining >= PRUNE_REPEAT_RATIO * n_entries:
            return rows, materialize(_add_cell_bounds(cells.frame))
        n_entries = n_remaining


def _filter_row_items(rows: DataFrame, items: MeasuredTable) -> DataFrame:
    """Filter the ``items`` and ``values`` arrays of each row to the given items."""
    with_all_items = rows.withColumn("all_items", col("items"))
    values = transform(
        "items", lambda item: lookup_item_value(item, "all_items", "values")
    )
    filtered = ElementLookup(items).translate(with_all_items, "items", "item", "item")
    return filtered.select("basket", "items", values.alias("values"))


def _add_row_bounds(rows: DataFrame) -> DataFrame:
    """Keep the rows with at least two items, and add their total value as ``bound``."""
    bound = aggregate(
        array_compact("values"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    return rows.filter(size("items") > 1).withColumn("bound", bound)


def _add_cell_bounds(cells: DataFrame) -> DataFrame:
    basket_stats = cells.groupBy("basket").agg(
        F.sum("value").alias("bound"), count("*").alias("length")
    )
    return join_lookup(cells, measure(basket_stats), ["basket"], load="length")


def _entries_with_bounds(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Union both layouts into one row per ``basket`` and ``item``, with the basket's ``bound``."""
    exploded = rows.select("basket", "bound", explode("items").alias("item"))
    return exploded.union(cells.select(*exploded.columns))


def _short_basket_values(index: ItemsetIndex, rows: DataFrame) -> DataFrame:
    """Return the ``value`` of each item of each itemset, per matching short basket."""
    baskets = ensure_parallelism(materialize(rows.select("items", "values")))
    members = index.match(baskets).withColumn("member", explode("itemset"))
    return members.select(
        "itemset_id", lookup_item_value(col("member"), "items", "values").alias("value")
    )


def _long_basket_values(index: ItemsetIndex, cells: DataFrame) -> DataFrame:
    """Return the ``value`` of each itemset per matching long basket, summed from its cells."""
    members = index.itemsets.select(
        "itemset_id", size("items").alias("size"), explode("items").alias("item")
    )
    return (
        join_lookup(members, measure(cells), ["item"])
        .groupBy("itemset_id", "size", "basket")
        .agg(count("*").alias("n_held"), F.sum("value").alias("value"))
        .filter(col("n_held") == col("size"))
        .select("itemset_id", "value")
    )
