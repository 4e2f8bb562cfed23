"""Split a basket table into overlapping shards that can be mined independently."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode

from pannier.functions.ratios import floor_div
from pannier.mining.itemsets import itemsets_by_key, validate_num_groups
from pannier.operators.baskets import decode_baskets, encode_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.patterns import merge_patterns
from pannier.runtime.scratch import materialize


def shard_baskets(
    baskets: DataFrame, dictionary: ItemDictionary, num_groups: int
) -> DataFrame:
    """Emit one row per basket for each ``group_id`` that its items belong to.

    Ranks are split into ranges of size ``ceil(n_items / num_groups)``, so there may be fewer groups
    than requested. ``items`` holds the basket's items up to the end of that range, most frequent
    first. The shard of an itemset's least frequent item thus has every basket with that itemset.
    """
    validate_num_groups(num_groups)
    group_size = max(1, math.ceil(dictionary.n_items / num_groups))
    group_id = floor_div(col("_rank"), group_size)
    next_group_id = floor_div(get("item_ranks", col("_position") + 1), group_size)
    # Encoding and decoding in one stage would require two Python workers per core.
    encoded = materialize(encode_baskets(baskets, dictionary))
    return (
        decode_baskets(encoded, dictionary)
        .select("*", posexplode("item_ranks").alias("_position", "_rank"))
        .filter(~group_id.eqNullSafe(next_group_id))
        .withColumns(
            {"group_id": group_id, "items": F.slice("items", 1, col("_position") + 1)}
        )
        .drop("item_ranks", "_position", "_rank")
    )


def mine_shards(shards: DataFrame, min_count: int) -> DataFrame:
    """Mine each shard independently and merge into one row per itemset with its exact support."""
    return merge_patterns(itemsets_by_key(shards, "group_id", min_count))
