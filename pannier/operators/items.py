"""Item counts, frequency ranking and dictionary encoding of items as ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    posexplode_outer,
    size,
)

from pannier.functions.items import distinct_items
from pannier.operators.elements import ElementLookup
from pannier.operators.ordering import add_row_numbers
from pannier.runtime.scratch import MeasuredTable, measure


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``item``, including duplicates. Dedupe first to count baskets."""
    return (
        baskets.select(explode_outer("items").alias("item"))
        .filter(col("item").isNotNull())
        .groupBy("item")
        .agg(count("*").alias("occurrences"))
    )


def item_statistics(baskets: DataFrame) -> DataFrame:
    """Count ``occurrences`` and baskets (``n_baskets``) per ``item`` in a single shuffle."""
    # Append each array's distinct items to it; the position shows which part an element came from.
    exploded = baskets.select(
        size("items").alias("length"),
        posexplode_outer(concat("items", distinct_items("items"))).alias(
            "position", "item"
        ),
    )
    is_original = col("position") < col("length")
    return (
        exploded.filter(col("item").isNotNull())
        .groupBy("item")
        .agg(
            count_if(is_original).alias("occurrences"),
            count_if(~is_original).alias("n_baskets"),
        )
    )


def frequent_items(counts: DataFrame, min_count: int) -> DataFrame:
    """Filter ``counts`` to items with at least ``min_count`` occurrences."""
    return counts.filter(col("occurrences") >= min_count)


def rank_items(counts: DataFrame) -> DataFrame:
    """Add a 0-based ``rank``, ordered by descending occurrences and then by item."""
    return ItemDictionary.from_counts(counts).ranks


class ItemDictionary:
    """Bidirectional mapping between ``item`` and ``rank`` for encoding and decoding arrays.

    With a ``scope`` column, such as a segment id, items are ranked separately within each scope.
    Ranks are unique across scopes, so only encoding needs that column.
    """

    def __init__(self, table: MeasuredTable, scope: str | None = None) -> None:
        self.table, self.scope = table, scope
        self._lookup = ElementLookup(table)

    @classmethod
    def from_ranks(cls, ranks: DataFrame) -> ItemDictionary:
        """Wrap an already ranked table, such as a stored dictionary."""
        return cls(measure(ranks))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> ItemDictionary:
        """Rank a table of ``item`` and ``occurrences``."""
        return cls(
            add_row_numbers(measure(counts), [desc("occurrences"), "item"], "rank")
        )

    @classmethod
    def from_baskets(cls, baskets: DataFrame, min_count: int) -> ItemDictionary:
        """Rank the items that occur at least ``min_count`` times in ``baskets``."""
        return cls.from_counts(frequent_items(item_counts(baskets), min_count))

    @property
    def ranks(self) -> DataFrame:
        """The dictionary as a DataFrame."""
        return self.table.frame

    @property
    def n_items(self) -> int:
        """The number of ranked items."""
        return self.table.n_rows

    def to_ranks(self, df: DataFrame, column: str = "items") -> DataFrame:
        """Replace the items in ``column`` with their ranks, dropping unranked items."""
        return self._lookup.translate(df, column, "item", "rank", self.scope)

    def keep_ranked(self, df: DataFrame, column: str = "items") -> DataFrame:
        """Drop unranked items from ``column``, leaving the rest unchanged."""
        return self._lookup.translate(df, column, "item", "item", self.scope)

    def to_items(self, df: DataFrame, column: str = "items") -> DataFrame:
        """Replace the ranks in ``column`` with their items."""
        return self._lookup.translate(df, column, "rank", "item")
