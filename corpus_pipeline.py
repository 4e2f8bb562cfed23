"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of corpus tables, including the labelled examples and the benchmark.
Every stage except the last preserves its input columns. All stages accept empty input and arbitrary
extra columns; see the underlying operator's docstring for handling of nulls, ties and duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pannier.llm.decontamination import decontaminate
from pannier.llm.mixing import mix_sources
from pannier.llm.reports import SHARD_WEIGHTS, fit_toxicity, word_count
from pannier.llm.sharding import assign_shards
from pannier.llm.simhash import drop_near_duplicates
from pannier.runtime.scratch import new_scratch_path
from pannier.sources.filesystem import SharedPath
from pannier.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels; null text counts as empty."""
    return fit_toxicity(Tables(spark, sf_dir)).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's lowest id; texts with no words are one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip smaller benchmark overlaps; others are unchanged."""
    return decontaminate(
        docs, Tables(spark, sf_dir).read("benchmark"), length_col="n_chars"
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones (including null), preserving word count."""
    return mix_sources(docs, word_count(), annotate=False)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a ``shard`` by id and a unique ``slot`` within it."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", balance_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet.

    Checkpoints go to subdirectories of ``work_dir``, which defaults to shared scratch storage. Pass
    the directory of an interrupted run to resume after its last completed stage.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        done_marker = SharedPath(spark, f"{work_dir}/{name}.done")
        if not done_marker.exists():
            stage_dir = new_scratch_path(spark, name, within=work_dir)
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
            done_marker.create_text(stage_dir)
        docs = spark.read.parquet(done_marker.read_text())
    return docs
