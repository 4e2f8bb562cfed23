"""Market-basket analysis on PySpark.

A basket table is any DataFrame with an array column ``items``. This module exports the public API
for reading, preparing, mining and writing; see the README for an overview of the other modules.
"""

from pannier.jobs.text_files import mine_text
from pannier.mining.anchored import anchored_itemsets
from pannier.mining.itemsets import frequent_itemsets, itemsets_by_key
from pannier.mining.shards import shard_baskets
from pannier.operators.baskets import (
    conditional_baskets,
    decode_baskets,
    dedupe_items,
    encode_baskets,
    group_into_baskets,
    prune_baskets,
)
from pannier.operators.items import (
    ItemDictionary,
    frequent_items,
    item_counts,
    rank_items,
)
from pannier.operators.lines import parse_item_ids, split_items
from pannier.operators.matching import ItemsetIndex
from pannier.operators.patterns import count_patterns, label_patterns, merge_patterns
from pannier.operators.rules import association_rules
from pannier.operators.thresholds import Threshold, support_threshold
from pannier.runtime.session import build_session
from pannier.sources.text import (
    read_transactions,
    write_patterns_plain,
    write_patterns_tuple,
)

__all__ = [
    "ItemDictionary",
    "ItemsetIndex",
    "Threshold",
    "anchored_itemsets",
    "association_rules",
    "build_session",
    "conditional_baskets",
    "count_patterns",
    "decode_baskets",
    "dedupe_items",
    "encode_baskets",
    "frequent_items",
    "frequent_itemsets",
    "group_into_baskets",
    "item_counts",
    "itemsets_by_key",
    "label_patterns",
    "merge_patterns",
    "mine_text",
    "parse_item_ids",
    "prune_baskets",
    "rank_items",
    "read_transactions",
    "shard_baskets",
    "split_items",
    "support_threshold",
    "write_patterns_plain",
    "write_patterns_tuple",
]
