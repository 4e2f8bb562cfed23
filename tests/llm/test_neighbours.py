"""Tests for nearest-neighbour search, checked against brute force."""

import math
from unittest import mock

import numpy as np
import pytest

from pannier.llm.neighbours import ForestSettings, nearest_neighbours
from pannier.llm.projection_forest import ProjectionForest
from pannier.llm.reports import report_similar_embeddings
from pannier.llm.vector_routing import route
from pannier.runtime.frames import create_small_dataframe
from tests.support import NO_BROADCAST_CONF


def make_vector_table(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id long, embedding array<double>"
    )


def recall(result_df, vectors, query_ids):
    """Assert that ranks and distances are correct, and return recall@10."""
    rows = sorted(result_df.collect())
    n_hits = 0
    n_expected = 0
    assert {row[0] for row in rows} == set(query_ids)
    for query_id in query_ids:
        distances = {
            i: math.dist(vectors[query_id], vectors[i])
            for i in vectors
            if i != query_id
        }
        expected = sorted(distances, key=lambda i: (distances[i], i))[:10]
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, len(expected) + 1))
        assert scores == pytest.approx([distances[i] for i in ids], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        n_hits = n_hits + len(set(expected) & set(ids))
        n_expected = n_expected + len(expected)
    return n_hits / n_expected if n_expected else 1


def test_clustered_vectors_reach_high_recall_with_small_search_budget():
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(100, 32)), 50, axis=0)
        + rng.normal(size=(5_000, 32)) / 5
    )
    forest = ProjectionForest(vectors, n_trees=8, leaf_size=32, seed=0)
    budget = forest.budget_for(0.97, k=10, n_probes=100)
    assert budget < len(vectors) / 20
    hits = [
        np.isin(
            np.argsort(np.linalg.norm(vectors - q, axis=1))[:10],
            forest.candidates(q, budget),
        )
        for q in vectors[::50] + 0.01
    ]
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF])
def test_deduplicates_queries_and_excludes_only_self_matches(spark, configure, limits):
    configure(limits)
    vectors = {n: [1.0, -0.0 if n % 2 else 0.0] for n in range(300)} | {300: [1.0, 2.0]}
    vectors_df = make_vector_table(spark, vectors.items())
    with mock.patch("pannier.llm.neighbours.route", wraps=route) as route_spy:
        result_df = nearest_neighbours(vectors_df, vectors_df)
    assert route_spy.call_args.args[1].count() == 2
    assert recall(result_df, vectors, vectors) == 1


def make_clustered_vectors(n_clusters, cluster_size, n_dims=16):
    rng = np.random.default_rng(2)
    centroids = np.tile(rng.normal(size=(n_clusters, n_dims)), (cluster_size, 1))
    return centroids + rng.normal(size=centroids.shape) / 20


def route_vectors(spark, matrix, shard_rows):
    vectors_df = make_vector_table(spark, enumerate(matrix.tolist()))
    df = vectors_df.selectExpr(
        "vec_id AS id", "embedding AS vector", "size(embedding) AS n_dims"
    )
    return route(
        df, df.filter("id % 50 = 0"), 10, shard_rows, 0.995, n_probes=50, seed=0
    )


def test_hot_vector_region_is_split_across_shards(spark):
    matrix = make_clustered_vectors(100, 30)
    matrix[::3] = matrix[0]
    sizes = (
        route_vectors(spark, matrix, shard_rows=200)
        .rows.groupBy("shard")
        .count()
        .collect()
    )
    assert sum(n for _, n in sizes) == 3_000 and max(n for _, n in sizes) < 250


def test_small_shards_return_ten_neighbours_per_query(spark):
    vectors_df = make_vector_table(spark, [(n, [float(n * n)]) for n in range(1, 25)])
    settings = ForestSettings(shard_rows=4, routing_recall=0.01)
    assert (
        nearest_neighbours(vectors_df, vectors_df, settings=settings).count() == 24 * 10
    )
