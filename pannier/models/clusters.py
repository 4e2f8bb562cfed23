"""K-means clustering of baskets into shopping trip types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from pannier.models.vectors import with_indicator_vectors
from pannier.operators.baskets import collapse_baskets, dedupe_items
from pannier.operators.items import ItemDictionary
from pannier.runtime.frames import ensure_parallelism
from pannier.runtime.scratch import materialize, measure


def cluster_baskets(
    baskets: DataFrame, min_count: int, k: int, seed: int = 0
) -> DataFrame:
    """Cluster baskets with k-means, replacing ``items`` with a ``cluster_id`` from 0 to ``k - 1``.

    Each basket is encoded as a unit vector over the items with support of at least ``min_count``,
    so long and short baskets have equal weight. Baskets with no such item get a null cluster. The
    model is fitted on the weighted distinct baskets and initialized with ``k`` of them at random.
    """
    baskets = dedupe_items(baskets)
    dictionary = ItemDictionary.from_baskets(baskets, min_count)
    encoded = dictionary.to_ranks(baskets)
    distinct = measure(collapse_baskets(encoded.filter(size("items") > 0)))
    k = min(k, distinct.n_rows)
    if k < 2:
        predictions = encoded.withColumn("prediction", lit(0))
    else:
        k_means = KMeans(
            k=k, seed=seed, initMode="random", weightCol="weight", maxIter=100
        )
        model = k_means.fit(
            materialize(
                _with_vectors(ensure_parallelism(distinct.frame), dictionary.n_items)
            )
        )
        predictions = model.transform(_with_vectors(encoded, dictionary.n_items))
    cluster_id = when(size("items") > 0, col("prediction"))
    return predictions.select(
        *baskets.drop("items").columns, cluster_id.alias("cluster_id")
    )


def _with_vectors(encoded: DataFrame, n_items: int) -> DataFrame:
    """Add ``features``, the L2-normalized sparse indicator vector of the ranks in ``items``."""
    vectorized = with_indicator_vectors(encoded, "items", n_items, "ones")
    return (
        Normalizer(inputCol="ones", outputCol="features")
        .transform(vectorized)
        .drop("ones")
    )
