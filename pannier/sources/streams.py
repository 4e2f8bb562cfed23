"""Structured Streaming file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from pannier.sources.tables import SCHEMAS


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from ``input_dir``, with one ``line`` per basket."""
    return (
        _stream_reader(spark, files_per_batch)
        .text(input_dir)
        .withColumnRenamed("value", "line")
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of ``table_name``."""
    return (
        _stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
