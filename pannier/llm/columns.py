"""Helpers to avoid name collisions between input columns and an operator's temporary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all, struct

#: Java regex matching a word delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct and append ``temp_cols``."""
    return df.select(struct("*").alias("row"), *_alias_columns(temp_cols))


def unpack_row(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing columns of the same name."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in fields), *_alias_columns(results)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
