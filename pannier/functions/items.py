"""Column expressions for item arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    coalesce,
    col,
    encode,
    get,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

ColumnOrName = Column | str


def distinct_items(items: ColumnOrName) -> Column:
    """Deduplicate items and drop nulls, keeping first-seen order. A null array becomes empty."""
    return array_except(coalesce(items, array()), array(lit(None)))


def join_with_spaces(items: ColumnOrName) -> Column:
    """Join items into a space-separated string, preserving their order."""
    return array_join(_to_string_array(items), " ")


def utf16_sort_key(text: ColumnOrName) -> Column:
    """Return a sort key that orders strings by UTF-16 code unit, as the JVM does.

    Spark orders by code point. The two orderings differ when comparing a character above U+FFFF,
    such as an emoji, with one between U+E000 and U+FFFF.
    """
    return encode(text, "UTF-16BE")


def format_id_set(ids: ColumnOrName) -> Column:
    """Format a set of integers as a canonical string, sorted lexicographically (10 before 2)."""
    return array_join(sort_array(_to_string_array(ids)), " ")


def format_string_set(items: ColumnOrName) -> Column:
    """Format a set of strings canonically: space-separated and sorted by UTF-16 code unit."""
    keyed_items = transform(
        _to_string_array(items),
        lambda item: struct(utf16_sort_key(item), item.alias("item")),
    )
    return array_join(sort_array(keyed_items)["item"], " ")


def lookup_item_value(
    item: Column, items: ColumnOrName, values: ColumnOrName
) -> Column:
    """Return the element of ``values`` at the index of ``item`` in ``items``, or null if absent."""
    return get(values, (array_position(items, item) - 1).cast("int"))


def immediate_subsets(itemset: ColumnOrName) -> Column:
    """Return all subsets of ``itemset`` with exactly one item removed."""
    return transform(itemset, lambda item: array_remove(itemset, item))


def proper_subsets(itemset: ColumnOrName) -> Column:
    """Return all proper subsets of a non-empty ``itemset``, including the empty set."""
    max_mask = call_function("shiftleft", lit(1).cast("long"), size(itemset)) - 2
    return transform(
        sequence(lit(0), max_mask),
        lambda mask: F.filter(itemset, lambda _, position: getbit(mask, position) == 1),
    )


def _to_string_array(items: ColumnOrName) -> Column:
    return (col(items) if isinstance(items, str) else items).cast("array<string>")
