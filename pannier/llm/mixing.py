"""Rebalance the sources of a corpus within a token budget using temperature sampling.

A source's weight is its share of the tokens raised to an exponent, normalized. An exponent of 1
keeps the original distribution and 0 weights all sources equally. Each source then fills its token
quota from blocks of its documents, in a new random order for every epoch.

Sampling is planned per block, so a source of any size needs only a few thousand schedule rows, and
the documents themselves are only joined to the final schedule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pannier.llm.columns import pack_row, unpack_row
from pannier.operators.joins import broadcast_if_small
from pannier.runtime.scratch import materialize, measure

#: Fraction of the gap between corpus entropy and uniform entropy to close when no target is set.
DEFAULT_FLATTENING = 0.75

BISECTION_STEPS = 50
BLOCKS_PER_SOURCE = 4096
MAX_SAMPLE_KEY = 2**63 - 1


@dataclass(frozen=True)
class MixingPolicy:
    """Settings that control how strongly sources are rebalanced.

    Attributes:
        target_entropy: Target entropy of the weights, in bits; see ``DEFAULT_FLATTENING``.
            A corpus that already exceeds it keeps its original distribution.
        max_epochs: Maximum number of passes over any source. Takes precedence over the target.
        budget: Number of tokens to sample, as a multiple of the corpus token count.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                f"need 0 < budget <= max_epochs, got {self.budget, self.max_epochs}"
            )

    def exponent(self, sizes: np.ndarray, n_sources: np.ndarray) -> float:
        """Find the exponent by bisection for ``n_sources[i]`` sources of ``sizes[i]`` tokens each.

        Lowering the exponent raises both the entropy and the epochs of the smallest source, so this
        returns the lowest exponent that exceeds neither limit.
        """
        shares = sizes / (sizes @ n_sources)

        def compute_weights(exponent: float) -> np.ndarray:
            return shares**exponent / (shares**exponent @ n_sources)

        def compute_entropy(exponent: float) -> float:
            return (
                -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
                @ n_sources
            )

        target = self.target_entropy
        if target is None:
            target = compute_entropy(1) + DEFAULT_FLATTENING * (
                compute_entropy(0) - compute_entropy(1)
            )
        low, high = 0.0, 1.0
        for _ in range(BISECTION_STEPS):
            mid = (low + high) / 2
            epochs = self.budget * (compute_weights(mid) / shares).max()
            if compute_entropy(mid) > target or epochs > self.max_epochs:
                low = mid
            else:
                high = mid
        return high


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    policy: MixingPolicy = MixingPolicy(),
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Downsample or upsample each source to its weight, returning one row per sampled document.

    ``token_count`` gives a document's length, and each source meets its quota to within half a
    document. ``annotate`` adds the source's ``weight``, the sample's zero-based ``epoch``, and its
    block's ``position`` from 0 to 1. Sorting by ``position`` interleaves the sources in proportion
    to their weights throughout.

    A null source is treated as a separate source. Null and negative lengths count as 0, and sources
    with no tokens get no weight and are dropped. Rows with the same id, including null, are sampled
    together as one document. Empty input gives an empty result. ``docs`` is read twice.
    """
    sample_key = xxhash64(lit(seed), lit("mixing"), id_col)
    keyed_docs = pack_row(
        docs,
        # Wrap the source in a struct to make it a null-safe key for both joins and grouping.
        source=struct(col(source_col).alias("name")),
        block=pmod(sample_key, lit(BLOCKS_PER_SOURCE)),
        draw=sample_key,
        tokens=greatest(token_count.cast("long"), lit(0)),
    )
    doc_sizes = materialize(keyed_docs.drop("row"))
    blocks = materialize(
        doc_sizes.groupBy("source", "block").agg(F.sum("tokens").alias("size"))
    )
    block_epochs = materialize(
        _permute_blocks(blocks.join(_compute_quotas(blocks, policy), "source"), seed)
    )
    schedule = measure(_add_sampling_cutoffs(block_epochs, doc_sizes))
    scheduled_docs = keyed_docs.join(broadcast_if_small(schedule), ["source", "block"])
    annotation_cols = {
        name: col(name) for name in ("weight", "epoch", "position") if annotate
    }
    return unpack_row(
        scheduled_docs.filter(col("draw") <= col("last_draw")), **annotation_cols
    )


def _compute_quotas(blocks: DataFrame, policy: MixingPolicy) -> DataFrame:
    """Compute each source's ``available`` tokens, ``weight`` and ``quota`` of tokens to sample."""
    available = col("available")
    sources = (
        blocks.groupBy("source")
        .agg(F.sum("size").alias("available"))
        .filter(available > 0)
    )
    # Safe to collect: sources totalling T tokens have fewer than sqrt(2 T) distinct sizes.
    histogram = sources.groupBy("available").count().toArrow().sort_by("available")
    sizes, n_sources = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = policy.exponent(sizes, n_sources) if len(sizes) else 1.0
    weight = F.pow(available, exponent) / float(sizes**exponent @ n_sources)
    target_tokens = F.round(weight * policy.budget * float(sizes @ n_sources))
    quota = least(target_tokens, available * policy.max_epochs).cast("long")
    return sources.withColumns({"weight": weight, "quota": quota}).filter(
        col("quota") > 0
    )


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch within quota; ``room`` is the quota left before it."""
    epochs = sequence(lit(0), expr("(quota - 1) div available").cast("int"))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "source", "epoch", "block"), "block"
    )
    used_tokens = (
        col("epoch") * col("available") + F.sum("size").over(epoch_window) - col("size")
    )
    return (
        blocks.withColumn("epoch", explode(epochs))
        .withColumn("room", col("quota") - used_tokens)
        .filter(col("room") >= least("size", lit(1)))
        .withColumn("position", 1 - col("room") / col("quota"))
    )


def _add_sampling_cutoffs(block_epochs: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add the sample key cutoff ``last_draw``, truncating only blocks that overrun a quota."""
    schedule_cols = ["source", "block", "weight", "epoch", "position"]
    fits_quota = col("size") <= col("room")
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "block").orderBy("draw")
    )
    partial_blocks = (
        block_epochs.filter(~fits_quota)
        .join(doc_sizes, ["source", "block"])
        .groupBy(*schedule_cols, "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("midpoint", cumulative_tokens - col("tokens") / 2)
        .filter(col("midpoint") <= col("room"))
        .groupBy(*schedule_cols)
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        block_epochs.filter(fits_quota)
        .select(*schedule_cols, lit(MAX_SAMPLE_KEY).alias("last_draw"))
        .union(partial_blocks)
    )
