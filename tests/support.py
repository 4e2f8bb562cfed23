"""Test data builders and pure-Python reference implementations for checking the operators."""

import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import duckdb

from pannier.runtime.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    LONG_BASKET_ITEMS,
    TASK_CELLS,
)

#: The running example of Han, Pei and Yin, "Mining Frequent Patterns without Candidate Generation".
TEXTBOOK_BASKETS = [
    line.split()
    for line in (
        "f c a d g i m p",
        "a b c f l m o",
        "b f h j o",
        "b c k s p",
        "a f c e l p m n",
    )
]

#: Config overrides that force small inputs through the code paths meant for large datasets.
HEAVY_GROUPS_CONF = {TASK_CELLS.key: 25}
NO_TASK_MINING_CONF = {TASK_CELLS.key: 0}
NO_BROADCAST_CONF = {BROADCAST_BYTES.key: 0, HOT_KEY_ROWS.key: 100}
LONG_BASKETS_CONF = {LONG_BASKET_ITEMS.key: 4}
SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def create_baskets_df(spark, baskets, item_type="string"):
    """Create a DataFrame with ``basket_id`` and ``items`` columns."""
    return spark.createDataFrame(
        enumerate(baskets), f"basket_id long, items array<{item_type}>"
    )


def generate_random_baskets(seed, n_baskets=120, n_items=12, longest=7):
    """Generate skewed integer baskets with duplicates and nulls; the last two are empty and null."""
    rng = random.Random(seed)
    items = [*range(n_items), None]
    weights = [1 / (rank + 1) for rank in range(n_items + 1)]
    baskets = [
        rng.choices(items, weights, k=rng.randint(0, longest))
        for _ in range(n_baskets - 2)
    ]
    return [*baskets, [], None]


def clean(items):
    """Return the set of non-null items, treating a null basket as empty."""
    return set(items or ()) - {None}


def brute_force_supports(baskets, min_count, min_size=2, max_size=None):
    """Return support counts keyed by sorted itemset, enumerating every subset of every basket."""
    counts = Counter(
        subset
        for items in map(clean, baskets)
        for size in range(min_size, (max_size or len(items)) + 1)
        for subset in combinations(sorted(items), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}


def collect_by_itemset(patterns_df, column="support"):
    """Collect ``column`` into a dict keyed by itemset, asserting that itemsets are unique."""
    rows = patterns_df.collect()
    values = {tuple(row["items"]): row[column] for row in rows}
    assert len(values) == len(rows)
    return values


def collect_ordered_column(baskets_df, column="items"):
    """Collect ``column`` into a list ordered by ``basket_id``."""
    return [
        row[column]
        for row in sorted(baskets_df.collect(), key=lambda row: row["basket_id"])
    ]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(column, plans):
    """Return the partition count of each executed shuffle whose first key is ``column``."""
    executed_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    return [
        int(n)
        for n in re.findall(
            rf"Exchange hashpartitioning\({column}#.*?, (\d+)\)", executed_plans
        )
    ]


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that schema and rows match the query result, in any row order, with float tolerance."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if field.type != "double"
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), (actual_row, expected_row)


def _values_match(a, b):
    return (
        math.isclose(a, b) if isinstance(a, float) and isinstance(b, float) else a == b
    )
