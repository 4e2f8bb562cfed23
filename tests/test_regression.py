"""Test logistic regression on itemsets against MLlib with materialized feature vectors."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from pannier import Threshold
from pannier.models.classifier import train_classifier
from pannier.models.regression import HEAD_RANKS, fit_regression


def test_fit_matches_mllib_on_dense_vectors(spark):
    rng = random.Random(42)
    ranks = range(HEAD_RANKS - 3, HEAD_RANKS + 3)
    baskets = [[rank for rank in ranks if rng.random() < 0.6] for _ in range(300)] + [
        []
    ]
    predictive_items = {ranks[0], ranks[-1]}
    labels = [
        int(rng.random() < (0.8 if predictive_items <= set(items) else 0.2))
        for items in baskets
    ]
    itemsets = [subset for size in (1, 2, 3) for subset in combinations(ranks, size)]
    vectors = [
        Vectors.dense([set(subset) <= set(items) for subset in itemsets])
        for items in baskets
    ]
    estimator = LogisticRegression(
        regParam=0.02, elasticNetParam=0.9, maxIter=6, tol=1e-4
    )
    mllib_model = estimator.fit(
        spark.createDataFrame(zip(vectors, labels), ["features", "label"])
    )

    baskets_df = spark.createDataFrame(
        zip(baskets, labels), "items array<long>, label long"
    )
    model = fit_regression(
        baskets_df, pa.array(itemsets), 0.02, 0.9, max_steps=6, tol=1e-4
    )
    risks = [
        risk for (risk,) in baskets_df.select(model.probability("items")).collect()
    ]
    assert risks == pytest.approx(
        [mllib_model.predictProbability(v)[1] for v in vectors], abs=1e-9
    )


def test_training_does_not_materialize_feature_vectors(spark, scratch_bytes):
    items_expr = "filter(sequence(0, 9), item -> pmod(hash(id, item), 10) > 0) AS items"
    baskets_df = spark.range(20_000).selectExpr(
        "id", items_expr, "id % 3 = 0 AS outcome"
    )
    model = train_classifier(baskets_df, "id", "outcome", Threshold(0.1))
    assert model.features.n_rows == 1023
    assert scratch_bytes() < 1_000_000
