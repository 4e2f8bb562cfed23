"""Score text toxicity with gradient-boosted trees and isotonic calibration.

The model is trained on a bounded sample of labelled texts. Scoring takes a single scan with no
shuffle and uses only the text as input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, lit, xxhash64

from pannier.functions.hashing import uniform_hash
from pannier.llm.columns import null_to_empty, pack_row, unpack_row
from pannier.llm.toxicity_features import Lexicon
from pannier.runtime.frames import create_small_dataframe
from pannier.runtime.scratch import materialize, measure

MAX_TRAINING_ROWS = 20_000
TOXICITY_THRESHOLD = 0.7

#: Fraction of the sample held out from tree training and used for calibration.
CALIBRATION_FRACTION = 0.3

#: Kept low because the training set is small and each level of each tree runs a job over it.
TRAINING_PARTITIONS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Without ``trees``, it predicts the base rate ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the calibrated probability that the full text is toxic.

        Null text is scored as an empty string, which has no words and so no abuse signals. Rows are
        scored independently, so identical texts score the same. Empty input gives an empty result.
        """
        return unpack_row(self._scored(docs, text_col), score=col("score"))

    def drop_toxic(
        self,
        docs: DataFrame,
        text_col: str = "text",
        threshold: float = TOXICITY_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return unpack_row(self._scored(docs, text_col).filter(col("score") < threshold))

    def _scored(self, docs: DataFrame, text_col: str) -> DataFrame:
        if self.trees is None:
            return pack_row(docs, score=lit(self.toxic_share))
        features_df = pack_row(
            docs, features=array_to_vector(self.lexicon.features(text_col))
        )
        return self.calibration.transform(_add_raw_score(self.trees, features_df))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the lexicon, trees and calibration on at most ``max_rows`` labelled documents.

    Documents are sampled by a hash of their id. A positive label means toxic. Null ids and labels
    are ignored. Texts are deduplicated and treated as toxic if any of their labels is. If fewer
    than two classes remain, the model just predicts the base rate, which is 0 for an empty sample.
    """
    sample = measure(
        _sample_labelled_docs(
            docs, labels, id_col, text_col, label_col, max_rows, seed
        ),
        toxic_share=avg("label"),
        n_to_fit=count_if(~col("calibrates")),
    )
    base_rate = float(sample.figures["toxic_share"])
    if base_rate in (0, 1) or not sample.figures["n_to_fit"]:
        return ToxicityModel(base_rate)

    lexicon = Lexicon.learn(sample.frame, base_rate)
    features = array_to_vector(lexicon.features("text", col("label")))
    examples_df = materialize(
        sample.frame.select(features.alias("features"), "label", "calibrates", "draw")
        .repartition(TRAINING_PARTITIONS, "draw")
        .sortWithinPartitions("draw")
    ).coalesce(TRAINING_PARTITIONS)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        stepSize=0.2,
        minInstancesPerNode=3,
        maxBins=64,
        seed=seed,
    )
    gbt_model = classifier.fit(examples_df.filter(~col("calibrates")))

    holdout_df = _add_raw_score(gbt_model, examples_df.filter("calibrates")).select(
        "raw", "label"
    )
    # Anchor both endpoints so that a small holdout set does not give a flat calibration curve.
    anchors_df = create_small_dataframe(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score")
    return ToxicityModel(
        base_rate, lexicon, gbt_model, isotonic.fit(holdout_df.union(anchors_df))
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample distinct texts with ``label``, uniform hash ``draw`` and holdout flag ``calibrates``."""
    join_key = col(id_col).alias("id")
    sampled_labels = (
        labels.select(
            join_key, (col(label_col).cast("double") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(join_key), "id", "semi")
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(max_rows)
    )
    return (
        docs.select(join_key, null_to_empty(text_col).alias("text"))
        .join(broadcast(materialize(sampled_labels)), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", uniform_hash("text", seed))
        .withColumn("calibrates", col("draw") <= CALIBRATION_FRACTION)
    )


def _add_raw_score(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )
