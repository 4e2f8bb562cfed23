"""Reports that tokenize, validate, profile and mine raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pannier.functions.items import join_with_spaces
from pannier.functions.tokens import COMMA, SPACES_AND_TABS, first_invalid_id
from pannier.jobs.text_files import load_id_lines, mine_per_file
from pannier.operators.baskets import explode_baskets
from pannier.operators.items import (
    frequent_items,
    item_counts,
    item_statistics,
    rank_items,
)
from pannier.operators.lines import check_item_ids, parse_item_ids, split_items
from pannier.operators.patterns import label_patterns
from pannier.operators.profile import profile_baskets
from pannier.operators.thresholds import Threshold, resolve_min_count, support_threshold
from pannier.plans.common import MIN_COUNT_FLOOR
from pannier.runtime.scratch import new_scratch_path
from pannier.sources.tables import Tables

PER_FILE_THRESHOLD = Threshold(0.005, MIN_COUNT_FLOOR)


def split_tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe post's tokens and positions, split exactly as in the string mining job."""
    posts = split_items(
        Tables(spark, data_dir).lines("tag_lines"), COMMA, keep_empty=True
    )
    return explode_baskets(posts, "line_id").toDF("line_id", "token_no", "token")


def split_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each exported line's delimiters to single spaces and count its tokens."""
    lines = split_items(Tables(spark, data_dir).lines("id_lines"), SPACES_AND_TABS)
    return lines.select(
        "line_id",
        join_with_spaces("items").alias("tokens"),
        size("items").alias("n_tokens"),
    )


def parse_id_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load exported lines into a typed table and report which would fail validation and why."""
    lines = Tables(spark, data_dir).lines("id_lines")
    folder = folder or new_scratch_path(spark, "id-lines")
    parsed_lines = load_id_lines(lines, SPACES_AND_TABS, folder)
    return parsed_lines.select(
        "line_id", "status", join_with_spaces("items").alias("ids"), "bad_token"
    )


def line_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid exported lines into typed item IDs that can be joined to the catalogue."""
    tokenized_lines = split_items(
        Tables(spark, data_dir).lines("id_lines"), SPACES_AND_TABS
    )
    valid_lines = parse_item_ids(
        tokenized_lines.filter(first_invalid_id(col("items")).isNull())
    )
    return explode_baskets(valid_lines, "line_id").toDF("line_id", "id_no", "item_id")


def exported_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each item ID in the valid exported lines, including duplicates."""
    return item_counts(_id_baskets(spark, data_dir)).withColumnRenamed(
        "item", "item_id"
    )


def file_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count and minimum support count for each exported file."""
    return support_threshold(
        Tables(spark, data_dir).read("id_lines"), PER_FILE_THRESHOLD, ["file_name"]
    )


def mine_each_file(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Mine each exported file with its own line count, support threshold and output folder."""
    lines = Tables(spark, data_dir).lines("id_lines")
    folder = folder or new_scratch_path(spark, "per-file")
    patterns = mine_per_file(lines, PER_FILE_THRESHOLD, SPACES_AND_TABS, folder)
    return patterns.select("file_name", "pattern", "support", "n_lines")


def profile_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile basket count, item cardinality and basket size per tag file to estimate mining cost."""
    return profile_baskets(Tables(spark, data_dir).posts(), "file_name")


def count_tag_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence and post counts for every tag, including infrequent tags."""
    return item_statistics(Tables(spark, data_dir).tag_lists())


def rank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by descending post count."""
    ranks = rank_items(item_counts(Tables(spark, data_dir).posts()))
    return ranks.toDF("item", "n_baskets", "item_rank")


def frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags with at least 0.5% support; only these can form patterns at that threshold."""
    posts = Tables(spark, data_dir).posts()
    frequent = frequent_items(
        item_counts(posts), resolve_min_count(Threshold(0.005), posts)
    )
    return frequent.toDF("item", "n_baskets")


def label_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post's tag set as the canonical label used in pattern files."""
    return label_patterns(Tables(spark, data_dir).posts()).select("line_id", "pattern")


def _id_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_item_ids(
        split_items(Tables(spark, data_dir).lines("id_lines"), SPACES_AND_TABS)
    )
