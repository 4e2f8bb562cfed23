"""Test the in-task pattern growth step on generated inputs. No Spark session is required."""

import tracemalloc
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.mining import finish
from tests.support import brute_force_supports


def mine(baskets, min_count, max_size=None, batch_rows=1_000, n_hashes=1_000):
    """Project and mine baskets as Spark would; a small ``n_hashes`` forces hash collisions."""
    rows = [
        {"group": item % n_hashes, "prefix": [item], "rest": items[:position]}
        for items in map(sorted, baskets)
        for position, item in enumerate(items)
    ]
    constants = {"segment": 0, "min_count": min_count, "support": 1}
    schema = pa.schema(
        dict.fromkeys(["group", *constants], pa.int64())
        | dict.fromkeys(["prefix", "rest"], pa.list_(pa.int64()))
    )
    table = pa.Table.from_pylist([row | constants for row in rows], schema).sort_by(
        "group"
    )
    finisher = finish.GroupFinisher(max_size, {}, Fraction(0), None)
    result_rows = [
        row
        for batch in finisher(table.to_batches(batch_rows))
        for row in batch.to_pylist()
    ]
    return sorted((tuple(sorted(row["prefix"])), row["support"]) for row in result_rows)


@settings(max_examples=200, deadline=None, database=None)
@given(
    baskets=st.lists(st.sets(st.integers(0, 9), max_size=8), max_size=25),
    min_count=st.integers(1, 4),
    max_size=st.none() | st.integers(1, 4),
    batch_rows=st.integers(1, 40),
    n_hashes=st.integers(1, 10),
    block_cells=st.integers(1, 200),
)
def test_matches_brute_force(
    baskets, min_count, max_size, batch_rows, n_hashes, block_cells
):
    with mock.patch.object(finish, "BLOCK_CELLS", block_cells):
        actual = mine(baskets, min_count, max_size, batch_rows, n_hashes)
    assert actual == sorted(
        brute_force_supports(baskets, min_count, 1, max_size).items()
    )


def test_sibling_count_exceeds_word_size():
    baskets = [{n % 150, (7 * n) % 150, (n // 3) % 150, 199, 200} for n in range(600)]
    assert mine(baskets, 2) == sorted(
        brute_force_supports(baskets, 2, min_size=1).items()
    )


def test_ranks_beyond_32_bits():
    baskets = [{2**35, 2**35 + 1, 5}, {2**35, 2**35 + 1, 6}, {2**35 + 1, 5, 6}]
    assert mine(baskets, 1) == sorted(
        brute_force_supports(baskets, 1, min_size=1).items()
    )


def generate_large_group(n_batches):
    """Yield batches of 10,000 baskets with about 4 of 24 items each, all sharing one prefix."""
    rng = np.random.default_rng(0)
    ones = np.ones(10_000, np.int64)
    for _ in range(n_batches):
        basket_ids, item_ids = np.nonzero(rng.random((len(ones), 24)) < 1 / 6)
        offsets = np.arange(len(ones) + 1)
        list_columns = {
            "prefix": pa.ListArray.from_arrays(offsets, 24 * ones),
            "rest": pa.ListArray.from_arrays(
                np.searchsorted(basket_ids, offsets), item_ids.copy()
            ),
        }
        constants = dict.fromkeys(["group", "segment", "support"], ones)
        yield pa.record_batch(
            {**list_columns, **constants, "min_count": 20 * n_batches * ones}
        )


def mine_with_peak_memory(batches):
    """Mine the batches and return the itemset count and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        n_itemsets = sum(
            map(len, finish.GroupFinisher(None, {}, Fraction(0), None)(batches))
        )
        return n_itemsets, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_is_bounded_for_largest_task_group():
    n_itemsets, peak_bytes = mine_with_peak_memory(generate_large_group(40))
    assert n_itemsets == 1 + 24 + 276 + 2024
    assert peak_bytes < 50_000_000
