"""Tests for toxicity features and accuracy on held-out labels. All abusive terms are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pannier.llm.reports import report_toxicity_scores
from pannier.llm.toxicity_features import UNSEEN, Lexicon
from pannier.runtime.frames import create_small_dataframe

SLURS = ["grolfik", "grolfen", "snarvut"]


def make_message(seed, is_toxic):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeiklmo", k=3)) for _ in range(rng.randint(5, 80))]
    words += rng.choices(SLURS, k=rng.randint(1, 3) * is_toxic)
    return " ".join(rng.sample(words, len(words)))


def make_label_table(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def features(lexicon, text, label=UNSEEN):
    features_by_name = lexicon.named_features(
        pa.array(["you", text, "you"]), np.full(3, label)
    )
    return {name: values[1] for name, values in features_by_name.items()}


def test_training_text_does_not_leak_its_label_into_features(spark):
    rows = [("zork one", 1), ("zork two", 1), *((f"plain {n}", 0) for n in range(38))]
    lexicon = Lexicon.learn(
        create_small_dataframe(spark, rows, "text string, label int"), 0.05
    )
    assert features(lexicon, "zork")["weak_word_hits"] == 1
    assert features(lexicon, "zork", label=1)["weak_word_hits"] == 0
