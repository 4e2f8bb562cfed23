"""Binary classification of baskets using frequent itemsets as features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from pannier.mining.condensed import closed_itemsets
from pannier.models.regression import ItemsetRegression, fit_regression
from pannier.operators.items import ItemDictionary
from pannier.operators.ordering import add_row_numbers
from pannier.operators.thresholds import Threshold
from pannier.runtime.scratch import MeasuredTable, measure


@dataclass(frozen=True)
class PatternClassifier:
    """Logistic regression on binary features indicating which itemsets a basket contains.

    If there are no features or the training data has only one class, ``regression`` is None and
    every prediction is ``base_rate``. The regression uses items encoded as ``dictionary`` ranks.
    """

    features: MeasuredTable
    regression: ItemsetRegression | None
    base_rate: float
    dictionary: ItemDictionary | None = None

    def predict(self, baskets: DataFrame, id_col: str) -> DataFrame:
        """Return ``id_col`` and ``risk``, the predicted probability of the positive class."""
        if self.regression is None:
            return baskets.select(id_col, lit(self.base_rate).alias("risk"))
        encoded = self.dictionary.to_ranks(baskets.select(id_col, "items"))
        return encoded.select(
            id_col, self.regression.probability("items").alias("risk")
        )


def train_classifier(
    baskets: DataFrame,
    id_col: str,
    label_col: str,
    threshold: Threshold,
    regularization: float = 0.02,
) -> PatternClassifier:
    """Mine features from ``baskets`` only and fit a classifier to the boolean ``label_col``.

    Every closed itemset of any size is a feature. This covers all frequent itemsets, since each
    matches the same training rows as a closed one. An elastic-net penalty selects the features.
    """
    labelled = baskets.select(
        id_col, "items", col(label_col).cast("long").alias("label")
    )
    labelled = labelled.filter(col("label").isNotNull())
    n_baskets, base_rate = labelled.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    closed = closed_itemsets(labelled, threshold.min_count(n_baskets), min_size=1)
    features = add_row_numbers(measure(closed.select("items")), ["items"], "feature")
    if not features.n_rows or base_rate in (0.0, 1.0):
        return PatternClassifier(features, None, base_rate)
    dictionary = ItemDictionary.from_baskets(features.frame, 1)
    itemsets = dictionary.to_ranks(features.frame).toArrow().sort_by("feature")["items"]
    training = dictionary.to_ranks(labelled.select("items", "label"))
    regression = fit_regression(
        training,
        itemsets.combine_chunks(),
        regularization,
        l1_share=0.9,
        max_steps=30,
        tol=1e-4,
    )
    return PatternClassifier(features, regression, base_rate, dictionary)
