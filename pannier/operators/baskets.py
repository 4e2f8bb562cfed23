"""Building, cleaning, pruning and encoding baskets. A basket is a row with an ``items`` array."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    element_at,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
)

from pannier.functions.items import distinct_items
from pannier.operators.items import ItemDictionary


def group_into_baskets(
    df: DataFrame, keys: Sequence[Column | str], item_col: str, *aggregates: Column
) -> DataFrame:
    """Group rows by ``keys`` into baskets of the distinct non-null values of ``item_col``.

    Items are deduplicated before the shuffle, so a hot key costs no more than its distinct items.
    """
    return df.groupBy(*keys).agg(collect_set(item_col).alias("items"), *aggregates)


def explode_baskets(baskets: DataFrame, id_col: str) -> DataFrame:
    """Explode ``items`` into rows of basket id, 0-based ``position`` and ``item``."""
    # With an inner explode, Spark infers a filter that evaluates ``items`` two more times.
    exploded = baskets.select(
        id_col, posexplode_outer("items").alias("position", "item")
    )
    return exploded.filter(col("position").isNotNull())


def attribute_baskets(df: DataFrame, attributes: Mapping[str, Column]) -> DataFrame:
    """Group rows by attribute values into ``name=value`` baskets, with the count as ``weight``.

    Null values produce no item.
    """
    grouped = df.groupBy(*(value.alias(name) for name, value in attributes.items()))
    items = array(
        *(concat(lit(f"{name}="), col(name).cast("string")) for name in attributes)
    )
    return grouped.agg(count("*").alias("weight")).select(
        distinct_items(items).alias("items"), "weight"
    )


def dedupe_items(baskets: DataFrame) -> DataFrame:
    """Remove nulls and duplicates from ``items``, and replace a null array with an empty one."""
    return baskets.withColumn("items", distinct_items("items"))


def encode_baskets(baskets: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Encode ``items`` as ascending ``item_ranks``. Keeps duplicates and drops unranked items."""
    ranked = dictionary.to_ranks(baskets).withColumn("items", sort_array("items"))
    return ranked.withColumnRenamed("items", "item_ranks")


def decode_baskets(encoded: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Add ``items`` by decoding ``item_ranks``, preserving element order."""
    return dictionary.to_items(encoded.withColumn("items", col("item_ranks")))


def prune_baskets(baskets: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Keep each basket's distinct ranked items, most frequent first. Empty baskets are retained."""
    encoded = encode_baskets(dedupe_items(baskets), dictionary)
    return decode_baskets(encoded, dictionary).drop("item_ranks")


def collapse_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets on ``by`` and their sorted item set, with the count as ``weight``."""
    items = sort_array(distinct_items("items")).alias("items")
    return baskets.groupBy(*by, items).agg(count("*").alias("weight"))


def conditional_baskets(baskets: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Build the conditional pattern base of each ranked ``item``.

    Each row has a ``prefix`` of more frequent co-occurring items and its ``weight``. The empty
    prefix is included, so an item's weights sum to the number of baskets that contain it.
    """
    paths = (
        encode_baskets(dedupe_items(baskets.select("items")), dictionary)
        .select("item_ranks", posexplode("item_ranks").alias("position", "rank"))
        .groupBy(F.slice("item_ranks", 1, col("position") + 1).alias("items"))
        .agg(count("*").alias("weight"))
    )
    return dictionary.to_items(paths).select(
        element_at("items", -1).alias("item"),
        F.slice("items", 1, size("items") - 1).alias("prefix"),
        "weight",
    )
