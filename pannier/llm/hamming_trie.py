"""Link 64-bit fingerprints within a small Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds the threshold; a pair that reaches two leaves is a link.

To distribute the traversal, ``max_distance + 1`` tries are built, each over a different bit
rotation of the fingerprints. Fingerprints within the threshold share a fixed-length prefix in at
least one trie, so the top levels only pair a node with itself, and the subtries below are
independent. Spark expands the nodes that are too large for one task, and tasks process the
remaining node pairs locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from pannier.operators.joins import broadcast_if_small
from pannier.runtime.batches import rebatch_by_group
from pannier.runtime.scratch import MeasuredTable, materialize_as_table, measure

#: Maximum number of fingerprints under a node that is processed by a single task.
MAX_KEYS_PER_TASK = 200_000

#: Number of trie levels that each Spark pass descends from an oversized node.
STRIDE = 4

#: Maximum number of node pairs that a task expands at a time.
FRONTIER_PAIRS = 100_000


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    max_keys_per_task: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Return links ``(a, b)`` with the same connectivity as all pairs within ``max_distance`` bits.

    ``fingerprints`` has a distinct, non-null long ``fingerprint`` per row. Each task reduces its
    matching pairs to a spanning forest, so it emits fewer links than it has input fingerprints.
    """
    if not 0 <= max_distance < 32 or max_keys_per_task < 1:
        raise ValueError(
            f"need 0 <= max_distance < 32, task_keys >= 1: {max_distance, max_keys_per_task}"
        )
    fingerprint = col("fingerprint")
    if max_distance == 0:
        return fingerprints.select(
            fingerprint.alias("a"), fingerprint.alias("b")
        ).filter(lit(False))

    depth = 64 // (max_distance + 1)
    rotations = [
        shiftleft(fingerprint, trie * depth).bitwiseOR(
            shiftrightunsigned(fingerprint, 64 - trie * depth)
        )
        for trie in range(max_distance + 1)
    ]
    entries = fingerprints.select(
        fingerprint, posexplode(array(*rotations)).alias("trie", "key")
    )
    entries = entries.withColumn("node", _node_at_depth(depth))
    oversized_nodes = _find_oversized_nodes(
        entries.groupBy("node").count(), max_keys_per_task
    )
    subtrie_id = shiftrightunsigned("node.path", 1).bitwiseOR(col("trie"))
    members = entries.join(broadcast_if_small(oversized_nodes), "node", "anti").select(
        subtrie_id.alias("group"), lit(0).alias("side"), "key", fingerprint
    )
    if oversized_nodes.n_rows:
        oversized_entries = entries.join(
            broadcast_if_small(oversized_nodes), "node", "semi"
        )
        members = members.union(
            _expand_node_pairs(
                oversized_entries,
                oversized_nodes,
                depth,
                max_distance,
                max_keys_per_task,
            )
        )
    return (
        members.repartition("group")
        .sortWithinPartitions("group", "side", "key")
        .mapInArrow(partial(_link_node_pairs, max_distance), "a long, b long")
    )


def _node_at_depth(depth: int) -> Column:
    """Return the ancestor of ``key`` at ``depth`` as a struct of trie, prefix mask and prefix."""
    mask = lit(-1 << max(0, 64 - depth)).cast("long")
    return struct("trie", mask.alias("mask"), col("key").bitwiseAND(mask).alias("path"))


def _find_oversized_nodes(counts: DataFrame, max_keys_per_task: int) -> MeasuredTable:
    oversized_nodes = counts.filter(col("count") > max_keys_per_task)
    return measure(oversized_nodes.select("node", lit(True).alias("crowded")))


def _expand_node_pairs(
    entries: DataFrame,
    oversized_nodes: MeasuredTable,
    depth: int,
    max_distance: int,
    max_keys_per_task: int,
) -> DataFrame:
    """Expand oversized nodes into node pairs that fit in a task, and return each pair's entries.

    A node that is already small enough acts as its own only child while the other node is split.
    """
    pairs = oversized_nodes.frame.select(col("node").alias("a"), col("node").alias("b"))
    differing_bits = col("a.path").bitwiseXOR(col("b.path"))
    prefix_distance = bit_count(
        differing_bits.bitwiseAND(col("a.mask")).bitwiseAND(col("b.mask"))
    )
    while oversized_nodes.n_rows:
        depth += STRIDE
        child = when(col("crowded"), _node_at_depth(depth)).otherwise(col("node"))
        entries = materialize_as_table(
            entries.join(broadcast_if_small(oversized_nodes), "node", "left")
            .withColumns({"parent": col("node"), "node": child})
            .drop("crowded")
        )
        children = materialize_as_table(entries.groupBy("parent", "node").count())
        pairs = materialize_as_table(
            pairs.select(col("a").alias("above_a"), col("b").alias("above_b"))
            .join(children.drop("count").toDF("above_a", "a"), "above_a")
            .join(children.drop("count").toDF("above_b", "b"), "above_b")
            .filter(prefix_distance <= max_distance)
            .filter((col("above_a") != col("above_b")) | (col("a") <= col("b")))
            .select("a", "b", (-1 - monotonically_increasing_id()).alias("group"))
        )
        oversized_nodes = _find_oversized_nodes(children, max_keys_per_task)
    pair_nodes = posexplode(array_distinct(array("a", "b"))).alias("side", "node")
    sides = pairs.select("group", pair_nodes)
    return entries.join(sides, "node").select("group", "side", "key", "fingerprint")


@dataclass(frozen=True)
class CompressedTries:
    """Path-compressed binary tries, stored as arrays indexed by node with the leaves first.

    A node's prefix consists of the bits of its ``key`` selected by its ``mask``.
    """

    key: np.ndarray
    mask: np.ndarray
    children: np.ndarray
    roots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, is_trie_start: np.ndarray) -> CompressedTries:
        """Build one trie bottom-up from each run of sorted, distinct ``keys``."""
        n = len(keys)
        # Internal node n + i branches between keys i - 1 and i and holds their common prefix.
        suffix_masks = keys ^ np.roll(keys, 1)
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> np.uint64(shift)
        children = np.zeros((2, 2 * n), np.int64)
        first_leaf = np.tile(np.arange(n), 2)
        last_leaf = np.tile(np.arange(n), 2)
        node_by_start = np.arange(n)
        node_by_end = np.arange(n)
        for level in np.unique(suffix_masks[~is_trie_start]):
            splits = np.flatnonzero((suffix_masks == level) & ~is_trie_start)
            node = n + splits
            left = node_by_end[splits - 1]
            right = node_by_start[splits]
            children[:, node] = left, right
            first_leaf[node], last_leaf[node] = first_leaf[left], last_leaf[right]
            node_by_start[first_leaf[node]] = node_by_end[last_leaf[node]] = node
        mask = ~np.concatenate([np.zeros_like(suffix_masks), suffix_masks])
        return cls(np.tile(keys, 2), mask, children, node_by_start[is_trie_start])

    def close_leaves(
        self, pairs: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield leaf pairs within ``max_distance`` under node ``pairs``; both have shape (2, n)."""
        n_leaves = len(self.key) // 2
        stack = [pairs]
        while stack:
            a, b = stack.pop()
            prefix_distance = np.bitwise_count(
                (self.key[a] ^ self.key[b]) & self.mask[a] & self.mask[b]
            )
            a = a[prefix_distance <= max_distance]
            b = b[prefix_distance <= max_distance]
            shallower, deeper = np.where(self.mask[a] <= self.mask[b], [a, b], [b, a])
            is_internal = shallower >= n_leaves
            is_self_pair = shallower == deeper
            yield np.stack([shallower, deeper])[:, ~is_internal & ~is_self_pair]

            left, right = self.children[:, shallower[is_internal & is_self_pair]]
            child_pairs = [[left, left], [left, right], [right, right]]
            is_cross_pair = is_internal & ~is_self_pair
            child_pairs += [
                [child, deeper[is_cross_pair]]
                for child in self.children[:, shallower[is_cross_pair]]
            ]
            frontier = np.concatenate(child_pairs, axis=1)
            for start in range(0, frontier.shape[1], FRONTIER_PAIRS):
                stack.append(frontier[:, start : start + FRONTIER_PAIRS])


def _link_node_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each group's two sides, or self-join its only side, and yield a spanning forest."""
    for batch in rebatch_by_group(batches):
        group = batch["group"].to_numpy()
        side = batch["side"].to_numpy()
        is_group_start = np.append(True, group[1:] != group[:-1])
        is_trie_start = is_group_start | np.append(True, side[1:] != side[:-1])
        tries = CompressedTries.build(
            batch["key"].to_numpy().view(np.uint64), is_trie_start
        )
        is_first_side = is_group_start[is_trie_start]
        pairs = np.stack(
            [tries.roots[is_first_side], tries.roots[np.roll(is_first_side, -1)]]
        )

        fingerprints, leaf_to_fingerprint = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        parent = np.arange(len(fingerprints))
        for leaf_pairs in tries.close_leaves(pairs, max_distance):
            _union_sets(parent, leaf_to_fingerprint[leaf_pairs])
        non_roots = np.flatnonzero(parent != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {
                "a": fingerprints[non_roots],
                "b": fingerprints[_find_roots(parent, non_roots)],
            }
        )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of ``nodes`` in a disjoint-set forest, applying path halving in place."""
    while ((node_parents := parent[nodes]) != nodes).any():
        parent[nodes] = parent[node_parents]
        nodes = parent[nodes]
    return nodes


def _union_sets(parent: np.ndarray, links: np.ndarray) -> None:
    while links.size:
        roots = _find_roots(parent, links)
        links = roots[:, roots[0] != roots[1]]
        np.minimum.at(parent, links.max(axis=0), links.min(axis=0))
