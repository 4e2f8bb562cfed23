"""Partition vectors spatially into index shards so that each query searches only nearby shards.

A random-projection tree, built on a bounded sample, divides the space into regions. Each row is
assigned to its region, and oversized regions, such as those with heavily duplicated vectors, are
split by id. Queries search regions in best-first order. The number of regions to search is tuned
by running brute-force kNN for a sample of queries to find which regions hold their true neighbours.

All input DataFrames have a non-null ``id``, a finite ``vector`` and its dimension ``n_dims``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    pmod,
    sequence,
)

from pannier.functions.hashing import uniform_hash
from pannier.llm.blocks import lengths_to_offsets
from pannier.llm.projection_forest import SplitNode, build_tree, iter_nearest_leaves
from pannier.operators.ordering import top_per_group
from pannier.runtime.frames import create_small_dataframe

#: Vectors sampled per region to build the tree, and a cap on the sample's total scalar values.
SAMPLE_PER_REGION = 64
MAX_SAMPLE_VALUES = 8_000_000

#: Fallback region for all vectors whose dimension differs from the most common one.
OTHER_DIMS_SHARD = -1


@dataclass(frozen=True)
class Regions:
    """Leaves of a tree over ``n_dims``-dimensional vectors, identified by their first row index."""

    root: SplitNode | np.ndarray
    n_dims: int

    @classmethod
    def fit(cls, rows: DataFrame, rows_per_region: int, seed: int) -> Regions:
        """Fit regions of up to about ``rows_per_region`` rows for the most common dimension."""
        most_common = (
            rows.groupBy("n_dims").count().orderBy(desc("count"), "n_dims").first()
        )
        n_dims, n_rows = most_common or (1, 1)
        max_regions = max(1, MAX_SAMPLE_VALUES // (n_dims * SAMPLE_PER_REGION))
        n_regions = min(math.ceil(n_rows / rows_per_region), max_regions)
        sample_size = n_regions * SAMPLE_PER_REGION
        # Downsample first so that each task does not emit a full sample's worth of candidates.
        candidates_df = rows.filter(
            uniform_hash("id", seed) <= 2 * sample_size / n_rows
        )
        sample = _sample_vectors(candidates_df, "id", n_dims, sample_size, seed)
        distinct_vectors = (
            np.unique(sample, axis=0) if len(sample) else np.zeros((1, n_dims))
        )
        leaf_size = math.ceil(len(distinct_vectors) / n_regions)
        return cls(
            build_tree(distinct_vectors, leaf_size, np.random.default_rng(seed)), n_dims
        )

    @property
    def names(self) -> list[int]:
        """All region ids, including the fallback region."""
        return [*self.nearest(np.zeros(self.n_dims)), OTHER_DIMS_SHARD]

    def nearest(self, query: np.ndarray) -> Iterator[int]:
        """Iterate over the regions that may contain a query's neighbours, in best-first order."""
        if len(query) != self.n_dims:
            return iter([OTHER_DIMS_SHARD])
        return (int(leaf[0]) for leaf in iter_nearest_leaves([self.root], query))

    def locate(self, vectors: pa.Array) -> pa.Array:
        """Return the region id of each vector."""
        dims_match = vectors.value_lengths().to_numpy() == self.n_dims
        region_ids = np.full(len(vectors), OTHER_DIMS_SHARD)
        region_ids[dims_match] = _assign_leaf_ids(
            self.root, _to_matrix(vectors.filter(dims_match), self.n_dims)
        )
        return pa.array(region_ids)


@dataclass(frozen=True)
class RoutedVectors:
    """The ``rows`` with their assigned ``shard``, and the ``queries`` replicated per target shard."""

    rows: DataFrame
    queries: DataFrame
    n_shards: int


def route(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    recall: float,
    n_probes: int,
    seed: int,
) -> RoutedVectors:
    """Shard the rows and route queries to enough shards to reach the target ``recall`` at ``k``.

    Recall is estimated on ``n_probes`` sampled queries. Shards have up to about ``shard_rows`` rows.
    """
    regions = Regions.fit(rows, shard_rows, seed)
    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for the join below.
    locate_udf = arrow_udf(
        lambda vectors: regions.locate(vectors), "long"
    ).asNondeterministic()
    assigned_df = rows.withColumn("region", locate_udf("vector"))
    # The region count is bounded by the sample size, so this table is small at any scale.
    region_sizes = dict.fromkeys(regions.names, 0) | dict(
        assigned_df.groupBy("region").count().collect()
    )
    shard_offsets = lengths_to_offsets(
        [max(1, math.ceil(n / shard_rows)) for n in region_sizes.values()]
    ).tolist()
    shard_ranges = list(zip(region_sizes, shard_offsets, shard_offsets[1:]))
    shards_df = broadcast(
        create_small_dataframe(
            rows.sparkSession, shard_ranges, "region long, low int, high int"
        )
    )

    probes = _sample_vectors(queries, "vector", regions.n_dims, n_probes, seed + 1)
    min_regions = _estimate_regions_to_search(assigned_df, regions, probes, k, recall)
    routed_df = queries.withColumn(
        "region", explode(_select_query_regions(regions, region_sizes, min_regions, k))
    )
    low, high = col("low"), col("high")
    row_shard = (low + pmod(F.hash("id"), high - low)).alias("shard")
    query_shards = explode(sequence(low, high - 1)).alias("shard")
    return RoutedVectors(
        assigned_df.join(shards_df, "region").select(*rows.columns, row_shard),
        routed_df.join(shards_df, "region").select(*queries.columns, query_shards),
        shard_offsets[-1],
    )


def _sample_vectors(
    df: DataFrame, key_col: str, n_dims: int, n: int, seed: int
) -> np.ndarray:
    """Sample up to ``n`` vectors of dimension ``n_dims`` by a hash of ``key_col``."""
    matching_df = df.filter(col("n_dims") == n_dims)
    sample = (
        matching_df.orderBy(uniform_hash(key_col, seed), "vector").limit(n).toArrow()
    )
    return _to_matrix(sample["vector"].combine_chunks(), n_dims)


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, n_dims)


def _assign_leaf_ids(node: SplitNode | np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if not isinstance(node, SplitNode):
        return np.full(len(vectors), node[0])
    leaf_ids = np.empty(len(vectors), np.int64)
    is_above = vectors @ node.normal > node.offset
    for child, mask in ((node.below, ~is_above), (node.above, is_above)):
        if mask.any():
            leaf_ids[mask] = _assign_leaf_ids(child, vectors[mask])
    return leaf_ids


def _estimate_regions_to_search(
    assigned_df: DataFrame, regions: Regions, probes: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many regions a best-first search needs to reach ``recall`` on the probes."""
    candidates_df = assigned_df.mapInArrow(
        partial(_brute_force_knn, probes, k), "probe long, distance double, region long"
    )
    ground_truth_df = top_per_group(candidates_df, ["probe"], ["distance", "region"], k)
    ranks = []
    for probe_idx, true_regions in (
        ground_truth_df.groupBy("probe").agg(collect_list("region")).collect()
    ):
        rank_by_region = {
            region: rank
            for rank, region in enumerate(regions.nearest(probes[probe_idx]), 1)
        }
        ranks += [rank_by_region[region] for region in true_regions]
    return int(np.quantile(ranks or [1], recall, method="higher"))


def _brute_force_knn(
    probes: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distance and region of each probe's ``k`` nearest rows within each batch."""
    for batch in batches:
        matching_rows = batch.filter(batch["region"].to_numpy() != OTHER_DIMS_SHARD)
        vectors = _to_matrix(matching_rows["vector"], probes.shape[1])
        # Squared L2 distance, omitting the probe's squared norm since it does not affect ranking.
        distances = np.square(vectors).sum(axis=1) - 2 * probes @ vectors.T
        top_k = np.argsort(distances, axis=1)[:, :k]
        probe_idx = np.indices(top_k.shape)[0].ravel()
        row_idx = top_k.ravel()
        yield pa.record_batch(
            {
                "probe": probe_idx,
                "distance": distances[probe_idx, row_idx],
                "region": matching_rows["region"].take(row_idx),
            }
        )


def _select_query_regions(
    regions: Regions, region_sizes: dict[int, int], min_regions: int, k: int
) -> Column:
    """Select each query's top ``min_regions`` regions, adding more until they exceed ``k`` rows."""

    def select_regions(query: np.ndarray) -> list[int]:
        selected, n_rows = [], 0
        for region in regions.nearest(query):
            selected.append(region)
            n_rows += region_sizes[region]
            if len(selected) >= min_regions and n_rows > k:
                break
        return selected

    @arrow_udf("array<long>")
    def select_regions_udf(queries: pa.Array) -> pa.Array:
        return pa.array(
            [select_regions(q.values.to_numpy()) for q in queries], pa.list_(pa.int64())
        )

    return select_regions_udf("vector")
