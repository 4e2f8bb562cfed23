"""Mining jobs for text files with one basket per line."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size, when

from pannier.mining.itemsets import frequent_itemsets, validate_num_groups
from pannier.operators.joins import join_lookup
from pannier.operators.lines import (
    check_item_ids,
    parse_item_ids,
    rejected_lines,
    split_items,
)
from pannier.operators.patterns import label_patterns
from pannier.operators.thresholds import Threshold, support_threshold
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.sources.filesystem import SharedPath
from pannier.sources.stored import StoredTable
from pannier.sources.text import (
    TUPLE_FORMAT,
    LineFormat,
    read_transactions,
    write_patterns,
)
from pannier.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

ItemType = Literal["string", "integer"]


@dataclass(frozen=True)
class MiningReport:
    """Result of a mining run: labelled ``patterns``, run metrics and the output ``folder``."""

    patterns: DataFrame
    n_baskets: int
    min_count: int
    n_patterns: int
    folder: str | None


def mine_text(
    spark: SparkSession,
    path: str,
    min_support: float,
    regex: str,
    *,
    item_type: ItemType = "string",
    num_slices: int | None = None,
    num_groups: int | None = None,
    output: str | None = None,
    layout: LineFormat = TUPLE_FORMAT,
    replace: bool = False,
    quarantine: str | None = None,
) -> MiningReport:
    """Mine itemsets of two or more items found in at least a ``min_support`` fraction of lines.

    Args:
        path: File, directory or glob of UTF-8 text. Blank lines count as baskets.
        regex: Java regex matching the item delimiter.
        item_type: Strings are compared exactly, and a leading or interior empty token becomes the
            item ``''``. Integers must fit in 64 bits, and empty tokens are skipped.
        num_slices: Minimum number of input partitions.
        num_groups: Minimum number of mining tasks.
        output: Output directory for the patterns, which are written in the ``layout`` format.
        replace: Publish the patterns as a new version under ``output``. Otherwise, write directly
            to ``output`` and fail fast if it already exists.
        quarantine: Table path for lines with an invalid integer, which then count as empty baskets.
            If unset, an invalid line fails the job.
    """
    threshold = Threshold(min_support)
    validate_num_groups(num_groups)
    if output is not None and not replace and SharedPath(spark, output).exists():
        raise FileExistsError(f"the output folder exists already: {output}")

    baskets = _parse_baskets(
        read_transactions(spark, path, num_slices), regex, item_type, quarantine
    )
    min_count = threshold.min_count(baskets.n_rows)
    itemsets = measure(
        frequent_itemsets(baskets.frame, min_count, num_groups=num_groups)
    )
    patterns = label_patterns(itemsets.frame)
    write_output = partial(write_patterns, patterns, layout=layout)
    if output is not None and replace:
        output = VersionedFolder(spark, output).publish(write_output)
    elif output is not None:
        write_output(output)
    logger.info("mined %d baskets at a minimum count of %d", baskets.n_rows, min_count)
    return MiningReport(patterns, baskets.n_rows, min_count, itemsets.n_rows, output)


def mine_per_file(
    lines: DataFrame, threshold: Threshold, regex: str, output: str
) -> DataFrame:
    """Mine integer baskets independently for each ``file_name`` in a single run.

    Lines with an invalid id count as empty baskets. Writes ``output/patterns`` partitioned by file,
    and ``output/report`` with ``n_lines``, ``min_count`` and ``n_patterns`` for every file, even
    those with no patterns. Returns the patterns joined with their file's metrics.
    """
    spark = lines.sparkSession
    baskets = materialize(
        check_item_ids(split_items(lines, regex)).select("file_name", "items")
    )
    file_thresholds = support_threshold(baskets, threshold, ["file_name"])
    file_metrics = measure(file_thresholds.withColumnRenamed("n_baskets", "n_lines"))
    patterns = materialize(
        label_patterns(frequent_itemsets(baskets, threshold, by=["file_name"]))
    )
    VersionedFolder(spark, f"{output}/patterns").publish(
        partial(write_patterns, patterns, layout=TUPLE_FORMAT, by="file_name")
    )
    pattern_counts = patterns.groupBy("file_name").agg(count("*").alias("n_patterns"))
    report = file_metrics.frame.join(pattern_counts, "file_name", "left").fillna(
        {"n_patterns": 0}
    )
    StoredTable(spark, f"{output}/report").replace(report)
    return join_lookup(patterns, file_metrics, ["file_name"])


def load_id_lines(lines: DataFrame, regex: str, output: str) -> DataFrame:
    """Validate lines of integer ids and route them to ``output/baskets`` or ``output/quarantine``.

    Returns every line with its ``items``, its first ``bad_token`` and a ``status`` of ok, blank or
    rejected.
    """
    spark = lines.sparkSession
    validated = materialize(check_item_ids(split_items(lines, regex)))
    is_valid = col("items").isNotNull()
    StoredTable(spark, f"{output}/baskets").replace(
        validated.filter(is_valid).select("line_id", "items")
    )
    StoredTable(spark, f"{output}/quarantine").replace(rejected_lines(validated))
    status = (
        when(~is_valid, "rejected").when(size("items") == 0, "blank").otherwise("ok")
    )
    return validated.withColumn("status", status)


def _parse_baskets(
    lines: DataFrame, regex: str, item_type: ItemType, quarantine: str | None
) -> MeasuredTable:
    """Parse each line into a basket, materializing the result for reuse across mining passes."""
    if item_type == "string":
        return measure(split_items(lines, regex, keep_empty=True).select("items"))
    if item_type != "integer":
        raise ValueError(
            f"the item type must be 'string' or 'integer', got {item_type!r}"
        )
    tokens = split_items(lines, regex)
    if quarantine is None:
        return measure(parse_item_ids(tokens).select("items"))
    text_if_rejected = when(col("items").isNull(), col("line"))
    validated = measure(check_item_ids(tokens).withColumn("line", text_if_rejected))
    StoredTable(lines.sparkSession, quarantine).replace(rejected_lines(validated.frame))
    return validated
