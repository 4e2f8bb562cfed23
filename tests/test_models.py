"""Tests for model accuracy on holdout data and behaviour on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from pannier import Threshold
from pannier.models.classifier import train_classifier
from pannier.models.clusters import cluster_baskets
from pannier.models.completion import hold_out_last_item, train_completion
from pannier.models.vectors import with_indicator_vectors
from pannier.plans import predictions
from pannier.sources.tables import Tables
from tests.support import (
    NO_BROADCAST_CONF,
    create_baskets_df,
    clean,
    collect_ordered_column,
)

LABELLED_SCHEMA = "basket_id long, items array<string>, outcome boolean"


def test_lapse_classifier_auc_and_brier_score_on_holdout(spark, medium_dir):
    risks = dict(predictions.lapse_pattern_classifier(spark, medium_dir).collect())
    shoppers_df = Tables(spark, medium_dir).read("shoppers")
    labelled_rows = shoppers_df.select("shopper_id", "lapsed").dropna().collect()
    base_rate = np.mean(
        [lapsed for shopper, lapsed in labelled_rows if shopper not in risks]
    )
    risk, lapsed = map(
        np.array,
        zip(*((risks[s], lapsed) for s, lapsed in labelled_rows if s in risks)),
    )
    auc = (np.sign(risk[lapsed, None] - risk[~lapsed]).mean() + 1) / 2
    assert auc >= 0.72
    assert np.mean((risk - lapsed) ** 2) < np.mean((base_rate - lapsed) ** 2)


@pytest.mark.parametrize("limits", [{}, NO_BROADCAST_CONF], ids=["in place", "joined"])
def test_classifier_learns_feature_interactions(spark, configure, limits):
    configure(limits)
    rng = random.Random(40)
    baskets = [[rng.choice("ab"), rng.choice("xy")] for _ in range(200)]
    rows = [
        (n, items, items in (["a", "x"], ["b", "y"])) for n, items in enumerate(baskets)
    ]
    model = train_classifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA),
        "basket_id",
        "outcome",
        Threshold(0.1),
    )
    test_df = create_baskets_df(
        spark, [[*"ax"], ["x", "new", "a", "a", None], [*"ay"], None]
    )
    risks = collect_ordered_column(model.predict(test_df, "basket_id"), "risk")
    assert risks[0] == risks[1] > 0.9 > risks[3] > 0.1 > risks[2]


def test_classifier_learns_interaction_despite_frequent_noise_items(spark):
    rng = random.Random(41)
    noise_items = [f"noise{index}" for index in range(250)]
    signal_baskets = [
        [item for item in "ab" if rng.random() < 0.5] for _ in range(3_000)
    ]
    rows = [
        (n, items + rng.sample(noise_items, 10), len(items) == 1)
        for n, items in enumerate(signal_baskets)
    ]
    model = train_classifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA),
        "basket_id",
        "outcome",
        Threshold(0.025),
    )
    assert model.features.n_rows > 252
    test_df = create_baskets_df(
        spark, [[*items, "noise1"] for items in ("a", "b", "ab", "")]
    )
    risks = collect_ordered_column(model.predict(test_df, "basket_id"), "risk")
    assert min(risks[:2]) > 0.7 and max(risks[2:]) < 0.3


@pytest.mark.parametrize(
    ("rows", "risk"), [([], 0.5), ([(1, ["a"], True), (2, ["a"], None)], 1.0)]
)
def test_classifier_falls_back_to_base_rate(spark, rows, risk):
    model = train_classifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA),
        "basket_id",
        "outcome",
        Threshold(0.1),
    )
    assert collect_ordered_column(
        model.predict(create_baskets_df(spark, [["a"]]), "basket_id"), "risk"
    ) == [risk]


def test_clustering_converges_and_reduces_inertia(spark, medium_dir):
    baskets = list(
        map(clean, collect_ordered_column(Tables(spark, medium_dir).product_lists()))
    )
    counts = Counter(item for items in baskets for item in items)
    frequent_items = [
        item for item, count in counts.items() if count >= max(5, len(baskets) // 500)
    ]
    indicators = np.array(
        [[item in items for item in frequent_items] for items in baskets]
    )
    assignments = collect_ordered_column(
        predictions.basket_clusters(spark, medium_dir), "cluster_id"
    )
    assert [cluster is not None for cluster in assignments] == indicators.any(
        axis=1
    ).tolist()

    indicators = indicators[indicators.any(axis=1)]
    vectors = indicators / np.sqrt(indicators.sum(axis=1, keepdims=True))
    cluster_ids, labels = np.unique(
        [c for c in assignments if c is not None], return_inverse=True
    )
    centroids = [
        vectors[labels == label].mean(axis=0) for label in range(len(cluster_ids))
    ]
    sq_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_distances = sq_distances[labels, np.arange(len(vectors))]
    assert cluster_ids.tolist() == list(range(12))
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=0) + 1e-12) >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.92 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_fewer_distinct_baskets_than_clusters(spark):
    baskets = [[1, 2], [2, 1, 1, None, 9], [3], [3], [8], None]
    cluster_ids = collect_ordered_column(
        cluster_baskets(create_baskets_df(spark, baskets, "long"), 2, k=5), "cluster_id"
    )
    assert cluster_ids[0] == cluster_ids[1] != cluster_ids[2] == cluster_ids[3]
    assert cluster_ids[4:] == [None, None]


def test_large_vocabulary_has_one_dimension_per_item(spark):
    baskets_df = create_baskets_df(spark, [[139_999, 0, 131_072], None], "long")
    vector, zero_vector = collect_ordered_column(
        with_indicator_vectors(baskets_df, "items", 140_000, "ones"), "ones"
    )
    assert (vector.size, vector.indices.tolist()) == (140_000, [0, 131_072, 139_999])
    assert (vector.values.tolist(), zero_vector.numNonzeros()) == ([1, 1, 1], 0)


def test_completion_beats_popularity_baseline_on_holdout(spark, medium_dir):
    dated_rows = (
        Tables(spark, medium_dir).product_lists().dropna(subset="bought_at").collect()
    )
    train_counts = Counter(
        x
        for r in dated_rows
        if r["bought_at"] < datetime(2024, 3, 1)
        for x in clean(r["items"])
    )
    popular_items = sorted(train_counts, key=lambda item: (-train_counts[item], item))
    test_rows = [
        r
        for r in dated_rows
        if r["bought_at"] >= datetime(2024, 3, 1) and len(clean(r["items"])) > 1
    ]
    recommendations = defaultdict(set)
    for basket_id, _, item in predictions.basket_completion_model(
        spark, medium_dir
    ).collect():
        recommendations[basket_id].add(item)
    assert recommendations.keys() == {row["basket_id"] for row in test_rows}

    model_hits = popularity_hits = 0
    for row in test_rows:
        held_out_item = [item for item in row["items"] if item is not None][-1]
        input_items, predicted_items = (
            clean(row["items"]) - {held_out_item},
            recommendations[row["basket_id"]],
        )
        assert (
            len(predicted_items) == 10
            and not predicted_items & input_items
            and predicted_items <= train_counts.keys()
        )
        model_hits += held_out_item in predicted_items
        best_sellers = [
            item
            for item in popular_items[: 10 + len(input_items)]
            if item not in input_items
        ]
        popularity_hits += held_out_item in best_sellers[:10]
    assert model_hits > 1.2 * popularity_hits


def test_completion_falls_back_to_popularity_until_candidates_are_exhausted(spark):
    model = train_completion(
        create_baskets_df(spark, [[*"ab"]] * 3 + [["c"]] * 5 + [["d", "d"], None])
    )
    baskets = [["a"], ["a", "new", None], ["new"], [*"abcd"]]
    rows = sorted(
        model.complete(create_baskets_df(spark, baskets), "basket_id", 10).collect()
    )
    recommendations = [
        "".join(item for basket_id, _, item in rows if basket_id == n)
        for n in range(len(baskets))
    ]
    assert recommendations == ["bcd", "bcd", "cabd", ""]


def test_hold_out_last_item_removes_all_occurrences(spark):
    holdout_df = hold_out_last_item(
        create_baskets_df(spark, [[*"aba", None], [*"aa"], None])
    )
    assert holdout_df.collect() == [(0, ["b"], "a")]
