"""Jobs that export baskets and patterns in the formats used by downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, split

from pannier.mining.shards import shard_baskets
from pannier.operators.baskets import encode_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.lines import parse_item_ids
from pannier.sources.stored import StoredTable
from pannier.sources.text import LineFormat, read_patterns


def export_encoded(
    baskets: DataFrame, dictionary: ItemDictionary, output: str
) -> DataFrame:
    """Write rank-encoded baskets to ``output/baskets`` and item ranks to ``output/dictionary``."""
    spark = baskets.sparkSession
    StoredTable(spark, f"{output}/dictionary").replace(dictionary.ranks)
    table = StoredTable(spark, f"{output}/baskets")
    table.replace(encode_baskets(baskets, dictionary))
    return table.read()


def export_shards(
    baskets: DataFrame, dictionary: ItemDictionary, num_groups: int, output: str
) -> DataFrame:
    """Write the shards partitioned by ``group_id`` so that each can be read independently."""
    table = StoredTable(baskets.sparkSession, output, partition_by=["group_id"])
    table.replace(shard_baskets(baskets, dictionary, num_groups))
    return table.read()


def build_pattern_lookup(
    spark: SparkSession, formats_by_dir: Mapping[str, LineFormat], output: str
) -> DataFrame:
    """Load directories of integer patterns into a table with one row per pattern and ``item``.

    The output is sorted by item, so single-item lookups can skip most files. The job fails if a
    line does not match its directory's format or contains an invalid id.
    """
    pattern_dfs = (
        read_patterns(spark, input_dir, layout).withColumn("layout", lit(layout.name))
        for input_dir, layout in formats_by_dir.items()
    )
    patterns = reduce(DataFrame.unionByName, pattern_dfs).withColumn(
        "items", split("pattern", " ")
    )
    pattern_items = parse_item_ids(patterns).select(
        "layout", "pattern", explode("items").alias("item"), "support"
    )
    table = StoredTable(spark, output)
    table.replace(pattern_items.orderBy("item", "pattern"))
    return table.read()
