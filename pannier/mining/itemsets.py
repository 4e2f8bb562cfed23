"""Frequent itemset mining with exact supports, over a whole table or per segment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from pannier.mining.growth import RankedBaskets, SearchConstraints, grow
from pannier.mining.projection import to_conditional_rows
from pannier.operators.baskets import dedupe_items, group_into_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import broadcast_if_small, find_hot_keys, join_lookup
from pannier.operators.ordering import add_row_numbers
from pannier.operators.thresholds import Threshold, as_threshold, resolve_min_count
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.runtime.settings import TASK_CELLS

#: Maximum total cost of an itemset. Kept small so that an item's cost can be encoded in its rank.
COST_BUDGET = 4095


def frequent_itemsets(
    baskets: DataFrame,
    threshold: Threshold | int,
    *,
    by: Sequence[str] = (),
    min_size: int = 2,
    max_size: int | None = None,
    weight: str | None = None,
    totals: Mapping[str, int] | None = None,
    rarest_share: Fraction = Fraction(0),
    commonest_share: Fraction = Fraction(0),
    apart: DataFrame | None = None,
    costs: DataFrame | None = None,
    num_groups: int | None = None,
) -> DataFrame:
    """Find all itemsets that meet the minimum support threshold.

    Args:
        baskets: One row per basket, with an ``items`` array. Null and duplicate items are ignored,
            a null array is an empty basket, and duplicate rows count as separate baskets.
        threshold: Minimum support, as an absolute count or a fraction of each segment's baskets.
        by: Columns to segment the baskets by, with null treated as a regular value. Segments are
            mined independently within the same Spark jobs.
        min_size: Minimum size of a returned itemset.
        max_size: Maximum itemset size. The search stops at this size.
        weight: Column holding the number of baskets that each row represents.
        totals: Non-negative integer columns to sum over each itemset's baskets, mapped to the
            minimum total that an itemset must reach.
        rarest_share: Minimum ratio of an itemset's support to that of its least frequent item.
        commonest_share: The same ratio for its most frequent item. Both rely on a global item
            ordering, so they cannot be combined with each other or with ``by``.
        apart: Mutually exclusive pairs (``item``, ``other``) that no itemset may contain.
        costs: Each allowed ``item``, with an integer ``cost`` from 0 to ``COST_BUDGET``. An
            itemset's total cost must not exceed ``COST_BUDGET``.
        num_groups: Minimum number of tasks to split the search across. Does not affect the result.

    Returns:
        The ``by`` columns, ``items`` in ascending order, ``support`` and the ``totals`` columns.
    """
    if min_size < 1 or (max_size is not None and max_size < min_size):
        raise ValueError(
            f"sizes must satisfy 1 <= min_size <= max_size: {min_size}, {max_size}"
        )
    root_share = rarest_share or commonest_share
    if not 0 <= root_share <= 1:
        raise ValueError(
            f"the share of a member's baskets must lie in 0 to 1, got {root_share}"
        )
    if sum(map(bool, (by, rarest_share, commonest_share))) > 1:
        raise ValueError("by, rarest_share and commonest_share exclude each other")
    validate_num_groups(num_groups)
    totals = dict(totals or {})
    if root_share:
        # The ratio's reference item is identified by rank, so duplicates must not affect the ranks.
        baskets = dedupe_items(baskets)

    sum_exprs = [
        (col(weight) if weight else lit(1)).cast("long").alias("support"),
        *(coalesce(col(name).cast("long"), lit(0)).alias(name) for name in totals),
    ]
    if by:
        # A struct key makes null a regular segment value in both joins and aggregations.
        keyed = baskets.select(struct(*by).alias("key"), "items", *sum_exprs)
        segments = _assign_segment_ids(keyed, as_threshold(threshold))
        rows = join_lookup(keyed, segments, ["key"]).drop("key")
    else:
        min_count = resolve_min_count(threshold, baskets, weight)
        rows = assign_single_segment(baskets.select("items", *sum_exprs), min_count)

    # Excluded pairs are defined globally, so they require all segments to share one ranking.
    scope = "segment" if by and apart is None else None
    dictionary = frequent_dictionary(
        rows, commonest_first=not commonest_share, scope=scope
    )
    if costs is not None:
        dictionary = _encode_costs_in_ranks(dictionary, costs)
    excluded_pairs = (
        None if apart is None else _encode_pairs_as_ranks(apart, dictionary)
    )
    budget = None if costs is None else COST_BUDGET
    search = SearchConstraints(
        max_size, totals, root_share, excluded_pairs, num_groups, budget
    )
    ranked = RankedBaskets.of(
        to_conditional_rows(dictionary.to_ranks(rows), search.sums), dictionary
    )
    itemsets = grow(ranked, search)
    if ranked.n_cells > TASK_CELLS.of(baskets.sparkSession):
        # Mining and decoding in one stage would require two Python workers per core.
        itemsets = materialize(itemsets)
    itemsets = decode_itemsets(itemsets, dictionary, min_size)
    if by:
        itemsets = itemsets.join(broadcast_if_small(segments), "segment")
    return itemsets.select(
        *(col("key")[name].alias(name) for name in by), "items", *search.sums
    )


def itemsets_by_key(baskets: DataFrame, key: str, min_count: int) -> DataFrame:
    """Mine itemsets independently for each value of ``key``, using the same minimum count."""
    return frequent_itemsets(baskets, min_count, by=[key])


def mine_itemsets_from_entries(
    entries: DataFrame,
    basket: str,
    item: str,
    min_count: int,
    totals: Mapping[str, int] | None = None,
) -> DataFrame:
    """Mine a table with one row per ``basket`` and ``item`` and unbounded item cardinality.

    A basket may contain more items than fit in a row, so baskets with hot keys are never collected
    into one array and keep one row per item. ``totals`` works as in ``frequent_itemsets``; each of
    its columns must be constant within a basket.
    """
    min_count, totals = as_threshold(min_count).min_count(0), dict(totals or {})
    valid_entries = entries.filter(col(basket).isNotNull())
    total_aggs = [F.max(name).alias(name) for name in totals]
    if not (hot_keys := find_hot_keys(valid_entries, col(basket))):
        baskets = materialize(
            group_into_baskets(valid_entries, [basket], item, *total_aggs)
        )
        return frequent_itemsets(baskets, min_count, totals=totals)

    is_hot_key = col(basket).isin(hot_keys)
    search = SearchConstraints(least_totals=totals)
    chunk_key = [basket, when(is_hot_key, col(item)).alias("piece")]
    chunks = materialize(
        group_into_baskets(valid_entries, chunk_key, item, *total_aggs)
    )
    rows = assign_single_segment(chunks.withColumn("support", lit(1)), min_count)
    dictionary = frequent_dictionary(rows)
    regular_rows = to_conditional_rows(
        dictionary.to_ranks(rows.filter(~is_hot_key)), search.sums
    )
    hot_rows = dictionary.to_ranks(rows.filter(is_hot_key)).withColumns(
        {"giant": -array_position(lit(hot_keys), col(basket)), "rest": col("items")}
    )
    itemsets = grow(RankedBaskets.of(regular_rows, dictionary, hot_rows), search)
    return decode_itemsets(itemsets, dictionary, min_size=2).select(
        "items", *search.sums
    )


def validate_num_groups(num_groups: int | None) -> None:
    """Raise ``ValueError`` if ``num_groups`` is set and less than 1."""
    if num_groups is not None and num_groups < 1:
        raise ValueError(f"the number of groups must be at least 1, got {num_groups}")


def assign_single_segment(baskets: DataFrame, min_count: int) -> DataFrame:
    """Assign all baskets to the same ``segment``, with the given ``min_count``."""
    constants = {"segment": 0, "min_count": min_count}
    return baskets.withColumns(
        {name: lit(n).cast("long") for name, n in constants.items()}
    )


def frequent_dictionary(
    rows: DataFrame, commonest_first: bool = True, scope: str | None = None
) -> ItemDictionary:
    """Rank the ``items`` whose total ``support`` meets the lowest ``min_count`` of their rows.

    If ``scope`` is set, items are counted and ranked per value of that column, so an item that is
    frequent in one scope is still dropped from those where it is infrequent.

    Duplicates within a basket are counted. This admits only a few extra items, and deduplication is
    much cheaper after rank encoding. The same pass computes the number of entries for these items
    (``n_cells``) and the maximum basket length (``longest``).
    """
    group_cols = ["item", scope] if scope else ["item"]
    counts = (
        rows.select(
            "*", size("items").alias("length"), explode_outer("items").alias("item")
        )
        .groupBy(group_cols)
        .agg(
            F.sum("support").alias("occurrences"),
            F.min("min_count").alias("min_count"),
            count("*").alias("n_cells"),
            F.max("length").alias("longest"),
        )
        .filter(col("item").isNotNull() & (col("occurrences") >= col("min_count")))
    )
    table = measure(counts, n_cells=F.sum("n_cells"), longest=F.max("longest"))
    frequency_order = desc("occurrences") if commonest_first else asc("occurrences")
    return ItemDictionary(
        add_row_numbers(table, [frequency_order, *group_cols], "rank"), scope
    )


def decode_itemsets(
    itemsets: DataFrame, dictionary: ItemDictionary, min_size: int
) -> DataFrame:
    """Decode prefixes of at least ``min_size`` ranks into sorted ``items`` arrays."""
    filtered = itemsets.filter(size("prefix") >= min_size).withColumnRenamed(
        "prefix", "items"
    )
    return dictionary.to_items(filtered).withColumn("items", sort_array("items"))


def _assign_segment_ids(keyed: DataFrame, threshold: Threshold) -> MeasuredTable:
    """Return each distinct ``key`` with a ``segment`` ID and its ``min_count``."""
    min_count = threshold.min_count_column(F.sum("support")).alias("min_count")
    segments = keyed.groupBy("key").agg(min_count)
    return measure(segments.withColumn("segment", monotonically_increasing_id()))


def _encode_costs_in_ranks(
    dictionary: ItemDictionary, costs: DataFrame
) -> ItemDictionary:
    """Pack each item's cost into the low-order bits of its rank, preserving rank order."""
    rank = col("rank") * (COST_BUDGET + 1) + col("cost")
    encoded = measure(dictionary.ranks.join(costs, "item").withColumn("rank", rank))
    return ItemDictionary(
        replace(encoded, figures=dictionary.table.figures), dictionary.scope
    )


def _encode_pairs_as_ranks(
    pairs: DataFrame, dictionary: ItemDictionary
) -> MeasuredTable:
    ranked = dictionary.to_ranks(pairs.select(array("item", "other").alias("items")))
    return measure(
        ranked.filter(size("items") == 2)
        .select(array_max("items").alias("item"), array_min("items").alias("other"))
        .distinct()
    )
