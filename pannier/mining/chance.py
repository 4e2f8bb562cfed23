"""Test itemset significance against a null model that preserves basket sizes and item counts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.baskets import dedupe_items
from pannier.operators.matching import ItemsetIndex
from pannier.operators.ordering import add_row_numbers
from pannier.operators.thresholds import Threshold
from pannier.runtime.batches import rebatch_by_group
from pannier.runtime.scratch import materialize, measure

#: A Curveball trade separates two items in a basket about half the time. The burn-in removes almost
#: all of the original structure, and the shorter runs after it decorrelate successive copies.
BURN_IN_TRADES = 16
TRADES_BETWEEN_COPIES = 6

#: Approximate number of baskets per group. Each group trades within one task, and baskets are
#: regrouped for every copy.
CIRCLE_BASKETS = 10_000


def randomize_baskets(
    baskets: DataFrame, id_col: str, n_copies: int, seed: int = 0
) -> DataFrame:
    """Generate ``n_copies`` randomized copies that preserve basket sizes and item counts.

    Uses the Curveball algorithm: baskets are repeatedly paired, and each pair randomly reassigns
    its unshared items (Strona et al., "A fast and unbiased procedure to randomize ecological binary
    matrices with fixed row and column totals", 2014). Copies are numbered by ``copy``. Each starts
    from the previous one, with baskets regrouped by a seeded hash of their IDs. The result depends
    only on the rows and the seed, not on partitioning or batch sizes.
    """
    df = dedupe_items(baskets).select(xxhash64(id_col), sort_array("items"))
    df, copies = df.toDF("basket", "items"), []
    n_groups = max(1, math.ceil(baskets.count() / CIRCLE_BASKETS))
    for copy in range(n_copies):
        group_id = pmod(xxhash64(lit(seed), lit(copy), "basket"), lit(n_groups))
        n_trades = TRADES_BETWEEN_COPIES if copy else BURN_IN_TRADES
        df = materialize(_apply_curveball_trades(df, group_id, n_trades, [seed, copy]))
        copies.append(df.select(lit(copy).alias("copy"), "items"))
    return reduce(DataFrame.union, copies)


def _apply_curveball_trades(
    df: DataFrame, group_id: Column, n_trades: int, seeds: list[int]
) -> DataFrame:
    """Apply ``n_trades`` rounds of Curveball trades within each group of baskets."""

    def run_trade_round(
        basket_idx: np.ndarray,
        item_ids: np.ndarray,
        n_baskets: int,
        rng: np.random.Generator,
    ) -> None:
        pair_ids = (rng.permutation(n_baskets) // 2)[basket_idx]
        sort_keys = pair_ids << 32 | item_ids
        order = np.argsort(sort_keys)
        is_boundary = np.diff(sort_keys[order], prepend=-1, append=-1) != 0
        unshared_idx = order[is_boundary[:-1] & is_boundary[1:]]
        permutation = np.argsort(
            pair_ids[unshared_idx] + rng.random(len(unshared_idx)) / 2
        )
        item_ids[unshared_idx] = item_ids[unshared_idx[permutation]]

    def randomize_group(group: pa.RecordBatch) -> pa.RecordBatch:
        rng = np.random.default_rng([*seeds, group["group"][0].as_py()])
        encoded_items = group["items"].flatten().dictionary_encode()
        item_ids = encoded_items.indices.to_numpy().astype(np.int64)
        basket_idx = group["items"].value_parent_indices().to_numpy()
        for _ in range(n_trades):
            run_trade_round(basket_idx, item_ids, len(group), rng)
        offsets = np.searchsorted(basket_idx, np.arange(len(group) + 1))
        items = pa.ListArray.from_arrays(
            offsets, encoded_items.dictionary.take(item_ids)
        )
        return pa.record_batch({"basket": group["basket"], "items": items})

    def randomize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches):
            group_offsets = np.flatnonzero(
                np.diff(batch["group"], prepend=-1, append=-1)
            )
            yield from (
                randomize_group(batch[start:stop])
                for start, stop in pairwise(group_offsets)
            )

    return (
        df.withColumn("group", group_id)
        .repartition("group")
        .sortWithinPartitions("group", "basket", "items")
        .mapInArrow(randomize_partition, df.schema.simpleString())
    )


def evaluate_itemset_significance(
    baskets: DataFrame,
    id_col: str,
    threshold: Threshold | int,
    n_copies: int = 8,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test each frequent itemset against randomized copies of the baskets.

    Adds its mean ``expected_support`` in the copies, a one-sided ``p_value`` and whether it is
    ``significant`` under the Benjamini-Hochberg procedure. The itemsets are selected and tested on
    the same data, so the multiple testing correction counts every possible itemset of the frequent
    items, allocating a share of the error rate to each size.
    """
    frequent = measure(frequent_itemsets(baskets, threshold, min_size=1)).frame
    n_items = frequent.filter(F.size("items") == 1).count()
    copies = randomize_baskets(baskets, id_col, n_copies)
    log_p = _log_p_value(col("support"), col("by_chance"), n_copies)
    scored = (
        ItemsetIndex(frequent.filter(F.size("items") > 1))
        .summarize(copies, count("*").alias("by_chance"))
        .fillna({"by_chance": 0})
        .withColumns(
            {
                "log_p": log_p,
                "score": log_p + _log_family_size(F.size("items"), n_items),
            }
        )
    )
    ranked = add_row_numbers(measure(scored), ["score", "items"], "rank").frame
    meets_cutoff = col("score") <= log((col("rank") + 1) * false_discovery_rate)
    n_significant = ranked.filter(meets_cutoff).agg(F.max("rank") + 1).first()[0] or 0
    return ranked.select(
        "items",
        "support",
        (col("by_chance") / n_copies).alias("expected_support"),
        exp("log_p").alias("p_value"),
        (col("rank") < n_significant).alias("significant"),
    )


def _log_p_value(observed: Column, simulated: Column, n_copies: int) -> Column:
    """Return the log Chernoff bound on the probability of a support of at least ``observed``.

    Under the null hypothesis the real table is another random copy, so each of the observed and
    simulated occurrences falls in it with probability ``1 / (n_copies + 1)``.
    """
    expected = (observed + simulated) / (n_copies + 1)
    observed_term = observed * log(observed / expected)
    simulated_term = coalesce(
        simulated * log(simulated / (expected * n_copies)), lit(0.0)
    )
    return when(observed > expected, -(observed_term + simulated_term)).otherwise(0.0)


def _log_family_size(size: Column, n_items: int) -> Column:
    """Return log(number of possible itemsets of ``size`` / that size's share of the error rate).

    Pairs get half of the error rate, triples a quarter, and so on.
    """
    log_binomial = aggregate(
        sequence(lit(1), size),
        lit(0.0),
        lambda acc, k: acc + log((n_items - k + 1) / k),
    )
    return log_binomial + (size - 1) * math.log(2)
