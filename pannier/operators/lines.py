"""Parsing text lines into baskets of strings or integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error, split, when

from pannier.functions.tokens import (
    first_invalid_id,
    try_parse_ids,
    split_non_empty,
    drop_trailing_empty_tokens,
)


def split_items(lines: DataFrame, regex: str, keep_empty: bool = False) -> DataFrame:
    """Split ``line`` on a Java regex and add the tokens as ``items``.

    Tokens are not trimmed, unquoted or case-folded. Empty tokens are dropped. With ``keep_empty``
    only trailing ones are dropped, so a leading or inner empty token becomes the item ``''``.
    """
    if not keep_empty:
        return lines.withColumn("items", split_non_empty(col("line"), regex))
    tokenized = lines.withColumn("items", split("line", regex))
    return tokenized.withColumn("items", drop_trailing_empty_tokens(col("items")))


def check_item_ids(baskets: DataFrame) -> DataFrame:
    """Parse the tokens in ``items`` as 64-bit ids, and add ``bad_token``.

    ``007`` and ``+7`` both parse to 7. If a basket has an invalid token, ``items`` is set to null
    and ``bad_token`` holds the first such token.
    """
    parsed = baskets.withColumn("_ids", try_parse_ids(col("items")))
    bad_token = when(col("_ids").isNull(), first_invalid_id(col("items")))
    return parsed.withColumns({"items": col("_ids"), "bad_token": bad_token}).drop(
        "_ids"
    )


def parse_item_ids(baskets: DataFrame) -> DataFrame:
    """Parse the tokens in ``items`` as 64-bit ids. An invalid token fails the job."""
    error_message = format_string("not a 64-bit integer id: '%s'", "bad_token")
    ids = coalesce("items", raise_error(error_message))
    return check_item_ids(baskets).withColumn("items", ids).drop("bad_token")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the rows rejected by ``check_item_ids``, with ``bad_token`` and without ``items``."""
    return checked.filter(col("items").isNull()).drop("items")
