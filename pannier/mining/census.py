"""Estimate the number of frequent itemsets without enumerating them.

Every frequent itemset of size k extends exactly k frequent itemsets of size k - 1. Given a weighted
sample of size k - 1 itemsets (the probes), their frequent extensions at 1/k of the weight therefore
represent all frequent itemsets of size k, and are sampled in turn for the next level. This takes
one pass over the baskets per size, regardless of the number of itemsets. All supports are exact;
only itemsets are sampled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    desc,
    lit,
    sort_array,
    when,
)

from pannier.functions.hashing import uniform_hash
from pannier.operators.items import ItemDictionary
from pannier.operators.thresholds import Threshold
from pannier.runtime.frames import create_small_dataframe
from pannier.runtime.scratch import MeasuredTable, materialize, measure

#: Number of itemsets sampled per size. Gives a standard error of about 3% on dense data.
N_PROBES = 2_000

#: Estimates are capped at the largest signed 64-bit integer.
MAX_ESTIMATE = 2**63 - 1


def estimate_pattern_counts(
    baskets: DataFrame, thresholds: Mapping[str, Threshold], n_probes: int = N_PROBES
) -> DataFrame:
    """Return ``min_count`` and ``est_patterns`` (two or more items) per named ``threshold``."""
    n_baskets = baskets.count()
    min_counts = {
        name: threshold.min_count(n_baskets) for name, threshold in thresholds.items()
    }
    dictionary = ItemDictionary.from_baskets(baskets, min(min_counts.values()))
    blocks = materialize(_build_bitmaps(dictionary.to_ranks(baskets.select("items"))))

    totals = dict.fromkeys(min_counts.values(), 0.0)
    probes = pd.DataFrame({"ranks": [np.empty(0, np.int64)], "weight": [1.0]})
    while len(probes) and (
        active_min_counts := [
            min_count for min_count in totals if totals[min_count] < MAX_ESTIMATE
        ]
    ):
        extensions = _find_frequent_extensions(blocks, probes, active_min_counts)
        if len(probes["ranks"][0]):
            totals |= {
                min_count: totals[min_count] + extensions.figures[f"count_{min_count}"]
                for min_count in active_min_counts
            }
        probes = _sample_itemsets(extensions, active_min_counts, n_probes)

    # Enforce monotonicity: an itemset frequent at a higher threshold is frequent at any lower one.
    estimates = {
        min_count: max(n for other, n in totals.items() if other >= min_count)
        for min_count in totals
    }
    rows = [
        (name, min_count, min(MAX_ESTIMATE, int(estimates[min_count] + 0.5)))
        for name, min_count in min_counts.items()
    ]
    schema = "threshold string, min_count bigint, est_patterns bigint"
    return create_small_dataframe(baskets.sparkSession, rows, schema)


def _find_frequent_extensions(
    blocks: DataFrame, probes: pd.DataFrame, min_counts: list[int]
) -> MeasuredTable:
    """Return the extensions' ``ranks``, ``support`` and ``weight``, with totals per threshold."""
    ranks = np.stack(probes["ranks"])
    schema = "probe long, ranks array<long>, weight double"
    parents = create_small_dataframe(
        blocks.sparkSession, list(probes.itertuples()), schema
    )
    support = col("support")
    weight = col("weight")
    extensions = (
        _count_extension_supports(blocks, ranks)
        .groupBy("probe", "rank")
        .agg(F.sum(support).alias("support"))
        .where(support >= min(min_counts))
        .join(broadcast(parents), "probe")
        .groupBy(sort_array(array_append("ranks", col("rank"))).alias("ranks"), support)
        .agg((F.sum(weight) / (ranks.shape[1] + 1)).alias("weight"))
    )
    counts = {
        f"count_{min_count}": F.sum(when(support >= min_count, weight))
        for min_count in min_counts
    }
    weighted_supports = {
        f"mass_{min_count}": F.sum(when(support >= min_count, weight * support))
        for min_count in min_counts
    }
    return measure(extensions, **counts, **weighted_supports)


def _sample_itemsets(
    itemsets: MeasuredTable, min_counts: list[int], n_probes: int
) -> pd.DataFrame:
    """Sample at most ``n_probes`` itemsets and reweight them to represent the full population.

    Each threshold gets an equal share of the sample. Within a share, itemsets with higher support
    are more likely to be sampled, as they have more extensions (Duffield, Lund and Thorup,
    "Priority sampling for estimation of arbitrary subset sums", 2007).
    """
    support, share = col("support"), lit(0.0)
    for min_count in min_counts:
        weighted_support = itemsets.figures[f"mass_{min_count}"] or 1
        share += when(
            support >= min_count, col("weight") * support / weighted_support
        ).otherwise(0.0)
    prioritized = itemsets.frame.withColumns(
        {"share": share, "priority": share / uniform_hash("ranks")}
    )
    sample = (
        prioritized.orderBy(desc("priority")).limit(n_probes + 1).toArrow().to_pandas()
    )
    cutoff = sample["priority"].get(n_probes, 0.0)
    sample["weight"] *= np.maximum(1.0, cutoff / sample["share"])
    return sample[["ranks", "weight"]].head(n_probes)


def _build_bitmaps(encoded_baskets: DataFrame) -> DataFrame:
    """Return one row per batch with its item ranks and a basket membership bitmap for each rank."""

    def pack_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, row = np.unique(
                batch["items"].flatten().to_numpy(), return_inverse=True
            )
            word, bit = np.divmod(batch["items"].value_parent_indices().to_numpy(), 64)
            bitmaps = np.zeros((len(ranks), len(batch) // 64 + 1), np.int64)
            np.bitwise_or.at(bitmaps, (row, word), 1 << bit)
            if len(ranks):
                yield pa.record_batch(
                    [[ranks], [bitmaps.tobytes()]], ["ranks", "bitmaps"]
                )

    return encoded_baskets.mapInArrow(pack_bitmaps, "ranks array<long>, bitmaps binary")


def _count_extension_supports(blocks: DataFrame, probes: np.ndarray) -> DataFrame:
    """Compute per-partition support counts for the single-item extensions of each probe."""
    broadcast_probes = blocks.sparkSession.sparkContext.broadcast(probes)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = broadcast_probes.value
        supports = defaultdict(lambda: np.zeros(len(probes), np.int64))
        for block in (row for batch in batches for row in batch.to_pylist()):
            ranks = block["ranks"]
            bitmaps = np.frombuffer(block["bitmaps"], np.uint64).reshape(len(ranks), -1)
            is_present = np.isin(probes, ranks).all(axis=1)
            probe_bitmaps = np.bitwise_and.reduce(
                bitmaps[np.searchsorted(ranks, probes[is_present])], axis=1
            )
            for rank, bitmap in zip(ranks, bitmaps, strict=True):
                supports[rank][is_present] += np.bitwise_count(
                    probe_bitmaps & bitmap
                ).sum(1, np.int64)
        for rank, support in supports.items():
            probe_idx = np.flatnonzero((support > 0) & (probes != rank).all(axis=1))
            columns = [probe_idx, np.full(len(probe_idx), rank), support[probe_idx]]
            yield pa.record_batch(columns, ["probe", "rank", "support"])

    return blocks.mapInArrow(count_partition, "probe long, rank long, support long")
