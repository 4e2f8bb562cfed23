"""Prune a basket table to its dense core, the only part needed to mine long patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from pannier.operators.baskets import dedupe_items
from pannier.operators.elements import ElementLookup
from pannier.operators.items import frequent_items, item_counts
from pannier.runtime.scratch import materialize, measure


def find_dense_core(baskets: DataFrame, min_count: int, min_size: int) -> DataFrame:
    """Iteratively drop items with support below ``min_count`` and baskets below ``min_size``.

    Every frequent itemset with at least ``min_size`` items keeps all its baskets. The remaining
    items are the only loop state, so each pass just scans and counts. After the first pass, the
    baskets are materialized again only when the number of items has halved.
    """
    meets_min_size = size("items") >= min_size
    snapshot = core = dedupe_items(baskets).filter(meets_min_size)
    n_snapshot_items = n_items = None
    while (
        remaining_items := measure(frequent_items(item_counts(core), min_count))
    ).n_rows != n_items:
        n_items = remaining_items.n_rows
        core = (
            ElementLookup(remaining_items)
            .translate(snapshot, "items", "item", "item")
            .filter(meets_min_size)
        )
        if n_snapshot_items is None or 2 * n_items <= n_snapshot_items:
            snapshot = core = materialize(core)
            n_snapshot_items = n_items
    return core
