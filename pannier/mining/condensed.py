"""Mine closed itemsets, maximal itemsets and minimal generators without full enumeration.

The search does not branch on an item that occurs in every basket containing the prefix. Such an
item is absorbed: it belongs to every closed or maximal itemset in that subtree, and to no generator
(Pei, Han and Mao, "CLOSET", 2000). For maximal itemsets, the search also stops when all remaining
items are jointly frequent (Bayardo, "Efficiently Mining Long Patterns from Databases", 1998). A
prefix is only extended with items more frequent than its own, so a final step filters out the
candidates that a less frequent item would have ruled out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    least,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    transform,
    xxhash64,
)

from pannier.functions.items import immediate_subsets
from pannier.mining.growth import RankedBaskets, SearchConstraints, grow
from pannier.mining.itemsets import (
    decode_itemsets,
    frequent_dictionary,
    assign_single_segment,
)
from pannier.mining.projection import to_conditional_rows
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import join_lookup
from pannier.operators.matching import ItemsetIndex
from pannier.operators.thresholds import Threshold, as_threshold, resolve_min_count
from pannier.runtime.frames import ensure_parallelism
from pannier.runtime.scratch import materialize, measure

#: Small per-basket hashes. Itemsets that occur in the same baskets have equal checksum totals.
CHECKSUM_COLUMNS = ["checksum_a", "checksum_b"]
CHECKSUM_RANGE = 2**20

#: Maximum candidate size for which enumerating the immediate subsets is cheap.
SHORT_ITEMS = 32


def closed_itemsets(
    baskets: DataFrame, threshold: Threshold | int, min_size: int = 2
) -> DataFrame:
    """Return the frequent itemsets that have no proper superset with the same ``support``."""
    constraints = SearchConstraints(
        least_totals=dict.fromkeys(CHECKSUM_COLUMNS, 0), absorb=True
    )
    nodes, dictionary = _run_search(
        baskets, resolve_min_count(threshold, baskets), constraints
    )
    candidates = measure(_add_absorbed_items(nodes.filter(~col("absorbed")), nodes))
    closed_dfs = []
    # Among candidates that occur in the same baskets, the largest is a superset of the others. Any
    # candidate it does not contain is a checksum collision and is resolved in a later pass.
    while not closed_dfs or candidates.n_rows:
        largest = max_by("prefix", size("prefix")).alias("largest")
        groups = measure(candidates.frame.groupBy(constraints.sums).agg(largest))
        closed_dfs.append(
            groups.frame.select(col("largest").alias("prefix"), "support")
        )
        joined = join_lookup(candidates.frame, groups, constraints.sums)
        is_collision = size(array_except("prefix", "largest")) > 0
        candidates = measure(joined.filter(is_collision).drop("largest"))
    return decode_itemsets(reduce(DataFrame.union, closed_dfs), dictionary, min_size)


def maximal_itemsets(
    baskets: DataFrame, threshold: Threshold | int, min_size: int = 2
) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset, with ``support``."""
    constraints = SearchConstraints(absorb=True, look_ahead=True)
    nodes, dictionary = _run_search(
        baskets, resolve_min_count(threshold, baskets), constraints
    )
    branches = nodes.filter(~col("absorbed"))
    leaves = branches.join(
        branches.select(_parent_prefix().alias("prefix")).distinct(), "prefix", "anti"
    )
    items = sort_array("prefix").alias("items")
    candidates = materialize(
        _add_absorbed_items(leaves, nodes).select(items, "support")
    )
    # Most non-maximal candidates are an immediate subset of another, so an equi-join finds them.
    short_candidates = candidates.filter(size("items") <= SHORT_ITEMS)
    subsets = short_candidates.select(
        explode(immediate_subsets("items")).alias("items")
    ).distinct()
    index = ItemsetIndex(candidates.join(subsets, "items", "anti"))
    matches = index.match(ensure_parallelism(index.itemsets.select("items")))
    subsumed_ids = (
        matches.filter(size("itemset") < size("items")).select("itemset_id").distinct()
    )
    maximal = index.itemsets.join(subsumed_ids, "itemset_id", "anti")
    return decode_itemsets(
        maximal.selectExpr("items AS prefix", "support"), dictionary, min_size
    )


def minimal_generators(baskets: DataFrame, threshold: Threshold | int) -> DataFrame:
    """Return the frequent itemsets that have no proper subset with the same ``support``.

    Each is a minimal itemset identifying its set of baskets. Single items are included, and the
    empty set counts as the generator of the set of all baskets.
    """
    n_baskets = baskets.count()
    min_count = as_threshold(threshold).min_count(n_baskets)
    nodes, dictionary = _run_search(baskets, min_count, SearchConstraints(absorb=True))
    selective_nodes = nodes.filter(~col("absorbed") & (col("support") < n_baskets))
    candidates = selective_nodes.select("prefix", "support")
    subsets = candidates.withColumn("subset", explode(immediate_subsets("prefix")))
    multi_item_generators = (
        join_lookup(
            subsets, measure(candidates.toDF("subset", "subset_support")), ["subset"]
        )
        .filter(col("subset_support") > col("support"))
        .groupBy("prefix", "support")
        .count()
        .filter(col("count") == size("prefix"))
    )
    generators = candidates.filter(size("prefix") == 1).union(
        multi_item_generators.drop("count")
    )
    return decode_itemsets(generators, dictionary, min_size=1)


def _run_search(
    baskets: DataFrame, min_count: int, constraints: SearchConstraints
) -> tuple[DataFrame, ItemDictionary]:
    """Run the search and return its materialized nodes and the item rank dictionary."""
    rows = assign_single_segment(
        baskets.select("items", lit(1).alias("support")), min_count
    )
    dictionary = frequent_dictionary(rows)
    checksums = {
        name: pmod(xxhash64(lit(name), "rest"), lit(CHECKSUM_RANGE))
        for name in constraints.least_totals
    }
    distinct_rows = to_conditional_rows(
        dictionary.to_ranks(rows), ["support"]
    ).withColumns(checksums)
    return (
        materialize(grow(RankedBaskets.of(distinct_rows, dictionary), constraints)),
        dictionary,
    )


def _parent_prefix() -> Column:
    return F.slice("prefix", 1, size("prefix") - 1)


def _add_absorbed_items(branches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Append to each ``prefix`` the items absorbed by that prefix or any of its ancestors."""
    absorbed = (
        nodes.filter("absorbed")
        .groupBy(_parent_prefix().alias("stem"))
        .agg(collect_list(element_at("prefix", -1)), F.min("support"))
        .toDF("stem", "added", "joint_support")
    )
    path_prefixes = transform("prefix", lambda _, i: F.slice("prefix", 1, i + 1))
    exploded = branches.withColumn("stem", explode(path_prefixes))
    return (
        join_lookup(exploded, measure(absorbed), ["stem"], "left")
        .groupBy(branches.columns)
        .agg(
            collect_list("added").alias("added"),
            F.min("joint_support").alias("joint_support"),
        )
        .withColumn("prefix", concat("prefix", flatten("added")))
        .withColumn("support", least("support", "joint_support"))
        .drop("added", "joint_support")
    )
