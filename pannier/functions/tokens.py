"""Column expressions for tokenizing lines of text and parsing integer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    element_at,
    get,
    lit,
    reverse,
    size,
    sort_array,
    split,
    try_element_at,
    when,
)

#: Delimiter regexes for the two common file formats.
SPACES_AND_TABS = "[ \\t]+"
COMMA = ","

#: Matches characters invalid in an integer id. Spark's cast alone accepts surrounding whitespace.
NON_ID_CHAR_PATTERN = "[^0-9+-]"


def split_non_empty(line: Column, regex: str) -> Column:
    """Split ``line`` on a Java regex and drop empty tokens."""
    return array_remove(split(line, regex), "")


def drop_trailing_empty_tokens(tokens: Column) -> Column:
    """Drop trailing empty tokens, matching Java's ``String.split``.

    A line with no delimiter keeps its single token, even if it is empty.
    """
    last_non_empty = try_element_at(array_remove(tokens, ""), lit(-1))
    trimmed_size = size(tokens) + 1 - array_position(reverse(tokens), last_non_empty)
    trimmed = F.slice(tokens, 1, coalesce(trimmed_size.cast("int"), lit(0)))
    return when((size(tokens) == 1) | (element_at(tokens, -1) != ""), tokens).otherwise(
        trimmed
    )


def try_parse_ids(tokens: Column) -> Column:
    """Parse tokens as 64-bit ids (optional sign, ASCII digits); return null if any is invalid."""
    ids = tokens.try_cast("array<bigint>")
    has_invalid_char = array_join(tokens, "").rlike(NON_ID_CHAR_PATTERN)
    # Nulls sort first, so the first sorted element is null if any cast failed.
    all_parsed = (size(tokens) == 0) | get(sort_array(ids), 0).isNotNull()
    return when(~has_invalid_char & all_parsed, ids)


def first_invalid_id(tokens: Column) -> Column:
    """Return the first token that is not a valid id, or null if all are valid."""
    return get(F.filter(tokens, lambda token: try_parse_ids(array(token)).isNull()), 0)
