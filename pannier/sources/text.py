"""Text file I/O for baskets and for mined patterns in tuple or plain format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
)

from pannier.sources.versions import VersionedFolder


@dataclass(frozen=True)
class LineFormat:
    """A text format for a pattern and its support, with the regex that parses it."""

    name: str
    line_format: str
    line_end: str
    line_regex: str


#: ``(a c f,3)`` ending in LF, and ``a c f 3`` ending in CRLF.
TUPLE_FORMAT = LineFormat("tuple", "(%s,%s)", "\n", r"(?s)\A\((.*),([0-9]+)\)\z")
PLAIN_FORMAT = LineFormat("plain", "%s %s", "\r\n", r"(?s)\A(.*) ([0-9]+)\z")


def read_transactions(
    spark: SparkSession, path: str, num_slices: int | None = None
) -> DataFrame:
    """Read UTF-8 text as one ``line`` per basket, in at least ``num_slices`` partitions.

    Blank and duplicate lines are kept, since they count towards the support threshold.
    """
    lines = spark.read.text(path).select(col("value").alias("line"))
    if num_slices is not None and lines.rdd.getNumPartitions() < num_slices:
        return lines.repartition(num_slices)
    return lines


def write_patterns(
    patterns: DataFrame, path: str, layout: LineFormat, by: str | None = None
) -> None:
    """Write ``pattern`` and ``support`` as part files into ``path``, which must not exist yet.

    If ``by`` is given, the output is partitioned by that column.
    """
    line = format_string(layout.line_format, "pattern", "support")
    writer = (
        patterns.select(line, by).write.partitionBy(by)
        if by
        else patterns.select(line).write
    )
    writer.mode("errorifexists").text(path, lineSep=layout.line_end)


def write_patterns_tuple(patterns: DataFrame, path: str) -> None:
    """Write lines such as ``(a c f,3)``."""
    write_patterns(patterns, path, TUPLE_FORMAT)


def write_patterns_plain(patterns: DataFrame, path: str) -> None:
    """Write lines such as ``a c f 3``, each ending in CRLF."""
    write_patterns(patterns, path, PLAIN_FORMAT)


def read_patterns(spark: SparkSession, path: str, layout: LineFormat) -> DataFrame:
    """Read ``pattern`` and ``support`` from an output directory or its latest committed version.

    The job fails if a line does not match ``layout``.
    """
    folder = VersionedFolder(spark, path)
    paths = [folder.path(version) for version in folder.current()] or [path]
    line = col("value")
    support = regexp_extract(line, layout.line_regex, 2).try_cast("bigint")
    error_message = concat(lit(f"not a pattern line in {layout.name} layout: "), line)
    return (
        spark.read.text(paths)
        .filter(assert_true(support.isNotNull(), error_message).isNull())
        .withColumns(
            {"pattern": regexp_extract(line, layout.line_regex, 1), "support": support}
        )
        .drop("value")
    )
