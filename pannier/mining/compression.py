"""Mine the itemsets that best compress a basket table, by minimum description length (MDL).

Each basket is covered by codes, and the table is encoded by recording which baskets use each code.
This costs ``N * H(usage / N)`` bits per code, where H is the binary entropy. Initially every item
is its own code. Two codes are then merged wherever they co-occur, provided the gain in bits exceeds
the cost of the new code table entry, which never holds for independent items. The search follows
Smets and Vreeken, "Slim: Directly Mining Descriptive Patterns" (2012), but applies many merges per
pass.

Code pairs are fully counted only once. Supports and usages never increase, so a pair with no net
gain even at its codes' usage floors can be pruned until one of them drops below its floor. Later
passes shuffle only the support decrements caused by merges, plus the pairs of new codes and of
codes below their floor. Covers and pairs stay distributed; only the merges and a few values per
code are sent to each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    every,
    explode,
    greatest,
    inline,
    lit,
    log2,
    shiftleft,
    sort_array,
    struct,
    when,
)

from pannier.mining.covers import (
    BLOCK_SCHEMA,
    PAIRS_PER_BATCH,
    PAIR_COUNTS_SCHEMA,
    Batches,
    MergeHistory,
    as_blocks,
    assign_pair_group,
    sum_pair_supports,
)
from pannier.mining.growth import RankedBaskets, SearchConstraints, grow
from pannier.mining.itemsets import assign_single_segment
from pannier.mining.projection import to_conditional_rows
from pannier.operators.baskets import dedupe_items
from pannier.operators.items import ItemDictionary, frequent_items, item_counts
from pannier.operators.matching import count_supports
from pannier.operators.ordering import top_per_group
from pannier.runtime.frames import create_small_dataframe, ensure_parallelism
from pannier.runtime.scratch import (
    MeasuredTable,
    materialize,
    materialize_as_table,
    measure,
    measure_and_release,
)
from pannier.runtime.settings import LONG_BASKET_ITEMS

#: Defer a merge if higher-gain merges may consume more than this fraction of either code's usage.
MAX_MERGED_FRACTION = 0.25

#: Recount a code's pairs once its usage may have dropped to this fraction.
USAGE_FLOOR_FRACTION = 0.75

#: Maximum number of merge passes that tasks replay before the covers are materialized again.
CHECKPOINT_INTERVAL = 5

#: Number of pair groups aggregated sequentially in each shuffle partition.
GROUPS_PER_PARTITION = 8

PAIR_SCHEMA = "item_a long, item_b long, support long"


def mine_compressing_patterns(baskets: DataFrame) -> DataFrame:
    """Merge codes until no merge reduces the description length, and return their itemsets.

    ``usage`` counts the baskets encoded with an itemset's code, and ``support`` counts all baskets
    containing the itemset. ``bits_saved`` is the increase in description length if its items were
    encoded individually. Codes whose gain no longer exceeds their entry cost are dropped.
    """
    baskets = dedupe_items(baskets.select("items"))
    n_baskets = max(1, baskets.count())
    counts = measure(item_counts(baskets))
    # A code table entry stores its two component codes and its usage.
    entry_bits = 2 * math.log2(counts.n_rows + 1) + math.log2(n_baskets)
    # Each use of a merged code saves at most log2(e * N) bits, so rarer items can be pruned.
    min_count = max(2, math.ceil(entry_bits / math.log2(math.e * n_baskets)))
    dictionary = ItemDictionary.from_counts(frequent_items(counts.frame, min_count))

    covers = dictionary.to_ranks(ensure_parallelism(baskets)).filter(
        F.size("items") > 0
    )
    initial_usage = _sum_usage_by_code(
        dictionary.ranks.select("rank", "occurrences"), dictionary.n_items
    )
    merge_pairs, usages = _run_merge_passes(
        covers, initial_usage, min_count, n_baskets, entry_bits
    )
    edges = {
        "code": dictionary.n_items + np.arange(merge_pairs.size) // 2,
        "part": merge_pairs.ravel(),
    }
    edges = baskets.sparkSession.createDataFrame(pa.table(edges))
    members = _members(edges, dictionary.n_items)
    return count_supports(
        baskets, _build_code_table(members, usages, dictionary, n_baskets, entry_bits)
    )


def _run_merge_passes(
    covers: DataFrame,
    initial_usage: np.ndarray,
    min_count: int,
    n_baskets: int,
    entry_bits: float,
) -> tuple[np.ndarray, DataFrame]:
    """Merge to convergence; return the merged pairs in order and final ``usage`` per ``code``."""
    blocks = materialize(covers.mapInArrow(as_blocks, BLOCK_SCHEMA))
    n_entries, n_pairs, n_long_cover_pairs = _count_entries_and_pairs(blocks)
    merges = MergeHistory(len(initial_usage))
    history = []
    est_shuffle_pairs = n_pairs
    pairs = create_small_dataframe(covers.sparkSession, [], PAIR_SCHEMA)
    # Per code: a lower bound on its usage, its usage floor, and whether its pairs need a recount.
    min_usage = initial_usage
    usage_floor = np.zeros(len(initial_usage))
    needs_recount = np.ones(len(initial_usage), bool)
    while True:
        usage_floor = np.maximum(
            np.where(needs_recount, 0, usage_floor),
            np.floor(USAGE_FLOOR_FRACTION * min_usage),
        )
        if 2 * n_long_cover_pairs > n_pairs:
            pairs = _mine_pairs(blocks, merges, min_count)
        else:
            candidate_filter = _build_candidate_filter(
                usage_floor, min_count, n_baskets, entry_bits
            )
            pairs = _update_candidate_pairs(
                pairs,
                blocks,
                merges,
                needs_recount,
                candidate_filter,
                est_shuffle_pairs,
            )
        pair_table = measure_and_release(pairs)
        pairs = pair_table.frame
        usages = (
            pairs.filter("item_a = item_b")
            .select("item_a", "support")
            .toDF("code", "usage")
        )
        merge_pairs, supports = _choose_merges(
            pair_table, usages, n_baskets, entry_bits
        )
        history.append(merge_pairs)
        if not len(merge_pairs):
            return np.concatenate(history), usages

        consumed_usage = np.bincount(
            merge_pairs.ravel(), np.repeat(supports, 2), merges.n_codes
        )
        min_merged_usage = 3 * supports - consumed_usage[merge_pairs].sum(axis=1)
        min_usage = np.append(
            _sum_usage_by_code(usages, merges.n_codes) - consumed_usage,
            min_merged_usage,
        ).clip(0)
        usage_floor = np.append(usage_floor, np.full(len(merge_pairs), np.inf))
        needs_recount = min_usage < usage_floor
        est_shuffle_pairs = (
            pair_table.n_rows
            + 2
            * n_pairs
            * (2 * consumed_usage.sum() + min_usage[needs_recount].sum())
            / n_entries
        )
        if len(merges.passes) == CHECKPOINT_INTERVAL:
            blocks = materialize(blocks.mapInArrow(merges.blocks, BLOCK_SCHEMA))
            merges = MergeHistory(merges.n_codes)
        merges = MergeHistory(merges.n_stored, (*merges.passes, merge_pairs))


def _count_entries_and_pairs(blocks: DataFrame) -> list[float]:
    """Count the total entries, total pairs, and pairs in long covers."""
    size = col("size").cast("long")
    n_pairs = size * (size + 1) / 2
    is_long = size > LONG_BASKET_ITEMS.of(blocks.sparkSession)
    sums = F.sum(size), F.sum(n_pairs), F.sum(when(is_long, n_pairs))
    return [
        n or 0 for n in blocks.select(explode("sizes").alias("size")).agg(*sums).first()
    ]


def _sum_usage_by_code(usages: DataFrame, n_codes: int) -> np.ndarray:
    code, usage = (column.to_numpy() for column in usages.toArrow().columns)
    return np.bincount(code, usage, n_codes)


def _description_length(usage: Column, n_baskets: int) -> Column:
    """Return the bits needed to encode which baskets use a code with the given ``usage``."""
    counts = (usage, n_baskets - usage)
    return sum(count * log2(n_baskets / greatest(count, lit(1))) for count in counts)


def _build_candidate_filter(
    usage_floor: np.ndarray, min_count: int, n_baskets: int, entry_bits: float
) -> Callable:
    """Build a predicate that keeps usage rows and pairs that may have a net gain.

    Pruning is valid until a code drops below its usage floor. Gain increases as usages fall and,
    once positive, increases with support up to half the baskets. A one-bit margin covers rounding.
    """

    def length_in_bits(usage: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log2(n_baskets / np.maximum(n, 1))
            for n in (usage, n_baskets - usage)
        )

    def is_candidate(
        code_a: np.ndarray, code_b: np.ndarray, support: np.ndarray
    ) -> np.ndarray:
        mask = support >= min_count
        pair_support = support[mask]
        min_usages = (
            np.maximum(usage_floor[code[mask]], pair_support)
            for code in (code_a, code_b)
        )
        max_gain = sum(
            length_in_bits(usage) - length_in_bits(usage - pair_support)
            for usage in min_usages
        ) - length_in_bits(pair_support)
        mask[mask] = (max_gain > entry_bits - 1) | (2 * pair_support > n_baskets)
        return mask | ((code_a == code_b) & (support > 0))

    return is_candidate


def _update_candidate_pairs(
    pairs: DataFrame,
    blocks: DataFrame,
    merges: MergeHistory,
    afresh: np.ndarray,
    candidate_filter: Callable,
    est_shuffle_pairs: float,
) -> DataFrame:
    """Incrementally update the candidate pairs to reflect the last pass of ``merges``."""
    n_groups = max(1, math.ceil(est_shuffle_pairs / PAIRS_PER_BATCH))
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_cores, n_groups), math.ceil(n_groups / GROUPS_PER_PARTITION)
    )

    def aggregate_and_filter(batches: Batches) -> Batches:
        for totals in sum_pair_supports(batches, afresh):
            mask = candidate_filter(*totals)
            yield pa.record_batch(
                [column[mask] for column in totals], ["item_a", "item_b", "support"]
            )

    pair_key = shiftleft("item_a", 32) + col("item_b")
    previous_counts = pairs.select(
        assign_pair_group(col("item_a"), pair_key, n_groups),
        lit(True),
        array(pair_key),
        array("support"),
    )
    count_pairs = partial(
        merges.tallies, afresh=np.append(afresh, False), n_groups=n_groups
    )
    return (
        blocks.mapInArrow(count_pairs, PAIR_COUNTS_SCHEMA)
        .union(previous_counts)
        .repartition(n_partitions, "group")
        .sortWithinPartitions("group")
        .mapInArrow(aggregate_and_filter, PAIR_SCHEMA)
    )


def _mine_pairs(blocks: DataFrame, merges: MergeHistory, min_count: int) -> DataFrame:
    """Count all usages and mine frequent pairs without enumerating every pair in long covers."""
    rows = blocks.mapInArrow(merges.rows, "items array<long>").withColumn(
        "support", lit(1)
    )
    covers = materialize(
        to_conditional_rows(assign_single_segment(rows, min_count), ["support"])
    )
    itemsets = grow(
        RankedBaskets.from_stored(covers), SearchConstraints(max_size=2)
    ).filter(F.size("prefix") == 2)
    pairs = itemsets.select(array_min("prefix"), array_max("prefix"), "support")
    usages = item_counts(rows).select("item", "item", "occurrences")
    return pairs.union(usages).toDF("item_a", "item_b", "support")


def _choose_merges(
    pairs: MeasuredTable, usages: DataFrame, n_baskets: int, entry_bits: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next pairs to merge (rarer code first) and their supports, by descending gain.

    The best merge is always included, so the result is empty only if no merge has a net gain.
    """
    candidates = (pairs.frame.coalesce(1) if pairs.is_small else pairs.frame).filter(
        "item_a != item_b"
    )
    for side in "ab":
        candidates = candidates.join(
            broadcast(usages.toDF(f"item_{side}", f"n_{side}")), f"item_{side}"
        )
    support = col("support")
    usage_a = col("n_a")
    usage_b = col("n_b")
    bits_before = sum(
        _description_length(usage, n_baskets) for usage in (usage_a, usage_b)
    )
    bits_after = sum(
        _description_length(usage, n_baskets)
        for usage in (usage_a - support, usage_b - support, support)
    )
    components = array(
        *(
            struct(col(f"n_{x}").alias("uses"), col(f"item_{x}").alias("part"))
            for x in "ab"
        )
    )
    eligible_merges = (
        candidates.select(
            sort_array(components).alias("ends"),
            support,
            (bits_before - bits_after).alias("saving"),
        )
        .filter(col("saving") > entry_bits)
        .withColumns({"parts": col("ends.part"), "rarer": col("ends.part")[0]})
    )
    sort_cols = [desc("saving"), "parts"]
    consumed_usage = (
        F.sum(support).over(Window.partitionBy("part").orderBy(*sort_cols)) - support
    )
    selected_merges = (
        top_per_group(eligible_merges, ["rarer"], sort_cols, 1)
        .select("parts", "saving", support, inline("ends"))
        .withColumn("is_free", consumed_usage <= MAX_MERGED_FRACTION * col("uses"))
        .groupBy("parts", "saving", support)
        .agg(every("is_free").alias("is_free"))
        .filter("is_free")
        .toArrow()
    )
    merge_pairs = (
        selected_merges["parts"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
    )
    order = np.lexsort(
        [merge_pairs[:, 1], merge_pairs[:, 0], -selected_merges["saving"].to_numpy()]
    )
    return merge_pairs[order], selected_merges["support"].to_numpy()[order]


def _members(edges: DataFrame, n_items: int) -> DataFrame:
    """Expand each merged ``code`` into its item ``ranks`` by following its ``part`` edges."""
    edges = members = materialize_as_table(edges)
    while not members.filter(col("part") >= n_items).isEmpty():
        expanded = members.join(edges.toDF("part", "inner"), "part", "left")
        part = coalesce("inner", "part").alias("part")
        members = materialize_as_table(expanded.select("code", part))
    return members.groupBy("code").agg(collect_list("part").alias("ranks"))


def _build_code_table(
    members: DataFrame,
    usages: DataFrame,
    dictionary: ItemDictionary,
    n_baskets: int,
    entry_bits: float,
) -> DataFrame:
    """Return ``items``, ``usage`` and ``bits_saved`` for each merged code with a net gain."""
    # Different merge orders can produce the same itemset.
    itemsets = (
        members.join(usages, "code")
        .groupBy(sort_array("ranks").alias("items"))
        .agg(F.sum("usage").alias("usage"))
    )
    usage = col("usage")
    singleton_usage = coalesce("alone", lit(0))
    singleton_bits = F.sum(
        _description_length(singleton_usage + usage, n_baskets)
        - _description_length(singleton_usage, n_baskets)
    )
    bits_saved = (
        singleton_bits
        - _description_length(usage, n_baskets)
        - (F.size("items") - 1) * entry_bits
    )
    code_table = (
        itemsets.withColumn("rank", explode("items"))
        .join(usages.toDF("rank", "alone"), "rank", "left")
        .groupBy("items", "usage")
        .agg(bits_saved.alias("bits_saved"))
        .filter(col("bits_saved") > 0)
    )
    return dictionary.to_items(code_table).withColumn("items", sort_array("items"))
