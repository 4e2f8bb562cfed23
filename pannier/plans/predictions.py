"""Reports that train models on historical data and generate predictions."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pannier.functions.dates import is_before_date
from pannier.models.classifier import train_classifier
from pannier.models.clusters import cluster_baskets
from pannier.models.completion import hold_out_last_item, train_completion
from pannier.operators.thresholds import Threshold, resolve_min_count
from pannier.plans.common import MIN_COUNT_FLOOR, SPRING_START, STANDARD_THRESHOLD
from pannier.runtime.frames import ensure_parallelism
from pannier.sources.tables import Tables

#: Loyalty cards issued before this date have enough history to use for training.
TRAINING_CUTOFF = datetime.date(2023, 1, 1)


def lapse_pattern_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict loyalty card churn risk for every shopper outside the training set."""
    profiles = ensure_parallelism(Tables(spark, data_dir).trait_lists())
    joined_before_cutoff = coalesce(col("joined_on") < lit(TRAINING_CUTOFF), lit(False))
    in_training = joined_before_cutoff & col("lapsed").isNotNull()
    model = train_classifier(
        profiles.filter(in_training),
        "shopper_id",
        "lapsed",
        Threshold(0.01, MIN_COUNT_FLOOR),
    )
    return model.predict(profiles.filter(~in_training), "shopper_id")


def basket_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets by their frequent products into 12 segments that can be mined separately."""
    baskets = Tables(spark, data_dir).product_lists().select("basket_id", "items")
    return cluster_baskets(
        ensure_parallelism(baskets),
        resolve_min_count(STANDARD_THRESHOLD, baskets),
        k=12,
    )


def basket_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on winter baskets and predict ten candidates for each spring basket's last product."""
    baskets = Tables(spark, data_dir).product_lists()
    in_training = is_before_date("bought_at", SPRING_START)
    model = train_completion(baskets.filter(in_training))
    predictions = model.complete(
        hold_out_last_item(baskets.filter(~in_training)), "basket_id", k=10
    )
    return predictions.withColumnRenamed("item", "product_id")
