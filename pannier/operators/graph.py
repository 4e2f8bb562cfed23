"""Connected components and ancestor closures, both in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from pannier.operators.joins import join_lookup
from pannier.runtime.scratch import materialize_as_table, measure
from pannier.runtime.settings import HOT_KEY_ROWS


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the smallest node of its ``component``.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). A node's neighbours are only reduced to their
    minimum, never collected, and the edges of a high-degree node stay spread across many tasks.
    """
    edges = materialize_as_table(
        input_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while (stats := _graph_stats(edges))["is_tangled"]:
        is_skewed = stats["max_degree"] >= HOT_KEY_ROWS.of(input_edges.sparkSession)
        edges = materialize_as_table(
            _small_star(_large_star(edges, is_skewed), is_skewed)
        )
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = edges.select(
        col("low").alias("node"), col("low").alias("component")
    ).distinct()
    return members.unionByName(roots)


def ancestor_closure(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of ``(node, parent)`` edges as ``(node, ancestor)`` pairs.

    Each node has at most one parent; cycles are allowed. Each pass extends every path with all
    known ancestors of its endpoint, which doubles the depth covered.
    """
    closure = materialize_as_table(
        parents.select(
            "node", col("parent").alias("ancestor"), lit(1).alias("distance")
        )
    )
    depth = 1
    while not (frontier := closure.filter(col("distance") == depth)).isEmpty():
        extensions = closure.select(
            col("node").alias("via"),
            "ancestor",
            (col("distance") + depth).alias("distance"),
        )
        new_paths = frontier.select("node", col("ancestor").alias("via")).join(
            extensions, "via"
        )
        closure = materialize_as_table(
            closure.unionByName(new_paths.drop("via"))
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        depth *= 2
    return closure.filter(col("node") != col("ancestor")).drop("distance")


def _large_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(edges, "low", is_skewed)
    return with_min.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, is_skewed: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    with_min = _with_min_neighbour(edges, "high", is_skewed)
    return with_min.select(node.alias("high"), col("least").alias("low")).distinct()


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, is_skewed: bool
) -> DataFrame:
    """Add ``least``: the minimum neighbour of ``endpoint_col``, or null if none is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "least")
    if is_skewed:
        return join_lookup(edges, measure(min_neighbours), [endpoint_col], "left")
    return edges.join(min_neighbours, endpoint_col, "left")


def _graph_stats(edges: DataFrame) -> Row:
    """Return ``max_degree`` and ``is_tangled``, which is true until every component is a star.

    In a star, every node is either the root or has the root as its only neighbour.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = (
        endpoints.groupBy("node")
        .agg(F.max("is_high"), count("*"))
        .toDF("id", "is_high", "degree")
    )
    has_non_star = bool_or((col("is_high") == 1) & (col("degree") > 1))
    return nodes.agg(
        has_non_star.alias("is_tangled"), F.max("degree").alias("max_degree")
    ).first()
