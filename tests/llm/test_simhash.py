"""Tests for SimHash groups and the trie self-join, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from pannier.llm.hamming_trie import CompressedTries, hamming_links
from pannier.llm.reports import report_simhash_groups
from pannier.runtime.frames import create_small_dataframe
from tests.support import SMALL_BATCHES_CONF


def close_pairs(values, max_distance):
    pairs = combinations(sorted(set(values)), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def groups(values, edges):
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def clustered_fingerprints(seed):
    """Generate random walks that flip one to five bits per step, so only some steps form edges."""
    rng = random.Random(seed)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(6):
        walk = [rng.getrandbits(64)]
        for _ in range(40):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            walk.append(rng.choice(walk) ^ sum(1 << bit for bit in flipped_bits))
        values.update(walk)
    return [value - 2**64 * (value >= 2**63) for value in values]


@given(
    st.sets(st.frozensets(st.integers(0, 63), max_size=4), min_size=1),
    st.integers(0, 5),
)
def test_trie_yields_each_pair_within_max_distance_once(bit_sets, max_distance):
    values = sorted(sum(1 << bit for bit in bits) for bits in bit_sets)
    tries = CompressedTries.build(
        np.array(values, np.uint64), np.arange(len(values)) == 0
    )
    leaves = np.hstack(
        list(tries.close_leaves(np.stack([tries.roots] * 2), max_distance))
    )
    actual = [(values[a], values[b]) for a, b in np.sort(leaves, axis=0).T]
    assert sorted(actual) == close_pairs(values, max_distance)


@pytest.mark.parametrize(
    "max_distance, task_keys", [(0, 9), (1, 999), (3, 999), (5, 999), (3, 24)]
)
def test_connected_components_match_brute_force(
    spark, configure, max_distance, task_keys
):
    configure(SMALL_BATCHES_CONF)
    values = clustered_fingerprints(max_distance)
    df = create_small_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = hamming_links(df, max_distance, task_keys).collect()
    assert groups(values, edges) == groups(values, close_pairs(values, max_distance))


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = hamming_links(
        create_small_dataframe(spark, values, "fingerprint long"), 3
    )
    assert edges_df.count() < 4 * len(values)
