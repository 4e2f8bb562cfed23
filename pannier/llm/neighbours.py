"""Approximate nearest neighbours with random-projection forests and exact reranking.

``vector_routing`` spatially partitions the rows into index shards of bounded size and routes each
query to nearby shards. A task builds one shard's forest, calibrates the candidate budget for the
target recall against brute force, and then processes the shard's queries in batches. Spark merges
the per-shard top-k results. Query vectors are deduplicated before the search, which avoids an
all-pairs comparison between the copies of a heavily duplicated vector.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from pannier.llm.blocks import lengths_to_offsets
from pannier.llm.projection_forest import ProjectionForest
from pannier.llm.vector_routing import route
from pannier.operators.joins import join_lookup
from pannier.operators.ordering import top_per_group
from pannier.runtime.scratch import materialize, measure

PAIR_SCHEMA = "query_id long, neighbour_id long, distance double"


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the index.

    Attributes:
        recall: Target fraction of the true neighbours found by the search within each shard.
        routing_recall: Target fraction of the true neighbours contained in the searched shards.
        n_probes: Number of sample queries used to estimate each recall.
    """

    n_trees: int = 12
    leaf_size: int = 64
    shard_rows: int = 16_384
    recall: float = 0.97
    routing_recall: float = 0.995
    n_probes: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_trees, self.leaf_size, self.shard_rows, self.n_probes) < 1:
            raise ValueError(f"sizes must be at least 1, got {self}")
        if not (0 < self.recall <= 1 and 0 < self.routing_recall <= 1):
            raise ValueError(f"recalls must lie above 0 and up to 1, got {self}")


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours in ``corpus``, excluding its own id.

    Both inputs have an integer id and a vector. Returns ``query_id``, a one-based ``rank``,
    ``neighbour_id`` and the exact Euclidean ``distance`` in double precision; ties go to the
    smaller id. If a query has fewer than ``k`` possible neighbours, all are returned.

    Rows with a null id, and vectors that are null, empty or zero or have a null or non-finite
    element, are dropped. Only vectors of the same dimension are compared. Duplicate ids are listed
    once, with the minimum distance found. Other columns are ignored, and the result is empty if
    either input is empty. ``corpus`` is read five times and shuffled once.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    valid_queries = _select_valid_vectors(queries, id_col, vector_col)
    vector_counts = valid_queries.groupBy("vector", "n_dims").count()
    distinct_queries = materialize(
        vector_counts.withColumn("id", monotonically_increasing_id())
    )
    # Fetch one extra neighbour, since each query's self-match is filtered out afterwards.
    neighbours = _find_nearest_rows(
        _select_valid_vectors(corpus, id_col, vector_col),
        distinct_queries.select(valid_queries.columns),
        k + 1,
        settings,
    )
    neighbour_lists = neighbours.groupBy(col("query_id").alias("id")).agg(
        collect_list(struct("neighbour_id", "distance")).alias("found")
    )
    neighbour_lookup = measure(
        distinct_queries.join(neighbour_lists, "id").select("vector", "count", "found")
    )
    pairs = join_lookup(
        valid_queries, neighbour_lookup, ["vector"], load="count"
    ).select(col("id").alias("query_id"), inline("found"))
    return _rank_top_k(pairs.filter(col("neighbour_id") != col("query_id")), k)


def _find_nearest_rows(
    corpus: DataFrame, queries: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Return each query's top ``k`` neighbours from nearby shards, including self-matches."""
    routed = route(
        corpus,
        queries,
        k,
        settings.shard_rows,
        settings.routing_recall,
        settings.n_probes,
        settings.seed,
    )
    candidates = (
        routed.rows.withColumn("is_query", lit(False))
        .union(routed.queries.withColumn("is_query", lit(True)))
        .repartitionById(routed.n_shards, col("shard"))
        .sortWithinPartitions("shard", "n_dims", "is_query")
        .mapInArrow(partial(_search_shards, k, settings), PAIR_SCHEMA)
    )
    return _rank_top_k(candidates, k)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate ``PAIR_SCHEMA`` rows by id pair and rank the ``k`` nearest for each query."""
    distinct_pairs = pairs.groupBy("query_id", "neighbour_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_per_group(
        distinct_pairs, ["query_id"], ["distance", "neighbour_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col("vector")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .filter(col("id").isNotNull() & is_finite & exists(vector, lambda x: x != 0))
        .withColumn("n_dims", size(vector))
    )


def _search_shards(
    k: int, settings: ForestSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search each shard in turn. A shard's corpus rows must precede its queries."""
    index, indexed_key = None, None
    for (*key, is_query), chunks in itertools.groupby(
        _split_batches_by_key(batches), lambda chunk: chunk[0]
    ):
        if not is_query:
            _, ids, vectors = zip(*chunks)
            index = ShardIndex(
                np.concatenate(ids), np.concatenate(vectors), k, settings
            )
            indexed_key = key
        elif key == indexed_key:
            yield from (index.search(ids, vectors) for _, ids, vectors in chunks)


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Split batches where ``(shard, n_dims, is_query)`` changes; yield ``(key, ids, vectors)``."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name] for name in ("shard", "n_dims", "is_query")]
        )
        boundaries = np.flatnonzero(
            np.diff(keys, axis=0, prepend=-1, append=-1).any(axis=1)
        )
        for start, end in itertools.pairwise(boundaries):
            vectors = (
                batch["vector"][start:end].flatten().to_numpy().reshape(end - start, -1)
            )
            yield tuple(keys[start]), batch["id"][start:end].to_numpy(), vectors.astype(
                np.float64
            )


class ShardIndex:
    """A projection forest over a shard's distinct vectors, with each vector's ids sorted."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: ForestSettings
    ) -> None:
        distinct_vectors, vector_indices = np.unique(
            vectors, axis=0, return_inverse=True
        )
        vector_indices, ids = np.unique([vector_indices, ids], axis=1)
        self.k = k
        self.ids_of = np.split(
            ids, lengths_to_offsets(np.bincount(vector_indices))[1:-1]
        )
        self.forest = ProjectionForest(
            distinct_vectors, settings.n_trees, settings.leaf_size, settings.seed
        )
        self.budget = self.forest.budget_for(settings.recall, k, settings.n_probes)

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """Return each query's top ``k`` neighbours in this shard."""
        ids, distances = zip(*map(self._rerank, queries))
        columns = np.repeat(query_ids, list(map(len, ids))), *map(
            np.concatenate, (ids, distances)
        )
        return pa.record_batch(list(columns), ["query_id", "neighbour_id", "distance"])

    def _rerank(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = self.forest.candidates(query, self.budget)
        distances = self.forest.distances(query, candidates)
        distance_by_id, max_distance = {}, -1.0
        for i in np.argsort(distances):
            if len(distance_by_id) >= self.k and distances[i] > max_distance:
                break
            max_distance = distances[i]
            # Ties go to the smaller id, so only a vector's first k ids can reach the top k.
            for row_id in self.ids_of[candidates[i]][: self.k]:
                distance_by_id.setdefault(row_id, max_distance)
        ids = sorted(
            distance_by_id, key=lambda row_id: (distance_by_id[row_id], row_id)
        )[: self.k]
        return np.array(ids, np.int64), np.array(
            [distance_by_id[row_id] for row_id in ids], np.float64
        )
