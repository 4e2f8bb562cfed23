"""Predefined reports, each applying one operator to a full table in a corpus directory.

Large values, such as texts and span lists, are reported as digests so that two runs can be
compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from pannier.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    split_on_whitespace,
    encode_utf8,
)
from pannier.llm.decontamination import find_contamination
from pannier.llm.mixing import mix_sources
from pannier.llm.neighbours import nearest_neighbours
from pannier.llm.secret_scan import BASE_RULES, scan_secrets
from pannier.llm.sharding import assign_shards, rendezvous_shard
from pannier.llm.simhash import find_near_duplicate_groups
from pannier.llm.substring_dedup import remove_repeated_passages
from pannier.llm.token_counts import count_tokens
from pannier.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity_model
from pannier.llm.warc import read_warc, write_warc
from pannier.runtime.scratch import materialize, new_scratch_path
from pannier.sources.tables import Tables

SHARD_WEIGHTS = (1.0,) * 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

#: Embeddings whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STEP = 100


def report_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with 16 shards, and its shard after adding a 17th."""
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = rendezvous_shard(col("doc_id"), (*SHARD_WEIGHTS, 1.0))
    return assign_shards(doc_sizes, SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def report_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def report_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, predicted label and holdout flag."""
    scored = fit_toxicity(Tables(spark, data_dir)).score(_read_texts(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def report_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture with rebalanced sources and the same word count as the corpus."""
    n_tokens = word_count().alias("n_tokens")
    doc_sizes = materialize(
        _read_documents(spark, data_dir).select("doc_id", "source", n_tokens)
    )
    return mix_sources(doc_sizes, col("n_tokens"))


def report_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and BPE token counts, and whether it exceeds 1024 tokens.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id",
        length(encode_utf8("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of duplicate words removed and a digest of the rest."""
    text_digest = _digest(split_on_whitespace("kept_text"), " ").alias("kept_sha256")
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def report_archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and report each page's record metadata.

    ``output_dir`` defaults to shared scratch storage. Unreadable archive data raises an error.
    """
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(Tables(spark, data_dir).read("pages"), output_dir)
    headers = col("fields")
    is_revisit = col("record_type") == "revisit"
    integrity_check = assert_true(
        col("problem").isNull(), concat_ws(": ", "path", "problem")
    )
    n_bytes = when(is_revisit, headers["payload-length"].cast("long"))
    digest = when(is_revisit, substring_index(headers["warc-payload-digest"], ":", -1))
    return (
        read_warc(spark, output_dir)
        .filter(integrity_check.isNull())
        .select(
            headers["page-id"].cast("long").alias("page_id"),
            n_bytes.otherwise(length("payload")).alias("payload_bytes"),
            digest.otherwise(sha2("payload", 256)).alias("payload_digest"),
            "record_type",
            headers["refers-to-page-id"].cast("long").alias("refers_to"),
        )
    )


def report_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and contamination flag."""
    benchmark_items = Tables(spark, data_dir).read("benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def report_leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, plus base-rule counts and digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def report_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten nearest neighbours of every hundredth embedding, by Euclidean distance."""
    vectors = Tables(spark, data_dir).read("embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STEP == 0)
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def fit_toxicity(tables: Tables) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third for evaluation."""
    labels = tables.read("labels").filter(~_is_held_out())
    return train_toxicity_model(tables.read("documents"), labels)


def word_count() -> Column:
    """Count the words in ``text``, as a length measure that needs no tokenizer."""
    return regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _digest(strings: Column, separator: str = ",") -> Column:
    return sha2(array_join(strings, separator), 256)
