"""Incremental maintenance of stored patterns as baskets change, avoiding most full recomputes."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from pannier.jobs.basket_store import BasketStore
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.matching import ItemsetIndex
from pannier.operators.patterns import compare_patterns
from pannier.operators.thresholds import Threshold
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.sources.stored import DELETED_COL, KeyedTable

#: Avoid mining at or below this support: a few long baskets can cause a combinatorial explosion.
SMALL_BASKET_COUNT = 4


class TrackedSupports:
    """Tracks exact support for itemsets that are frequent or within ``reserve`` of the threshold.

    An update subtracts the counts from the old versions of changed baskets and adds the new ones.
    Untracked itemsets share one upper bound on support, ``ceiling``, which grows by their maximum
    possible gain. A full recompute is needed only when that bound reaches the threshold (Hong, Wang
    and Tao, "A new incremental data mining algorithm using pre-large itemsets", 2001).

    Each write records the basket version it reflects, so updates can safely be interrupted,
    retried or skipped.
    """

    def __init__(
        self,
        baskets: BasketStore,
        path: str,
        threshold: Threshold,
        reserve: Fraction = Fraction(1, 4),
        max_size: int | None = None,
    ) -> None:
        self.baskets = baskets
        self.table = KeyedTable(baskets.table.spark, path, ["items"])
        self.threshold = threshold
        self.reserve = reserve
        self.max_size = max_size

    def frequent(self) -> DataFrame:
        """Return the frequent itemsets as of the last update."""
        min_count = self.threshold.min_count(self.table.notes()["n_baskets"])
        return self.table.read().filter(col("support") >= min_count)

    def update(self) -> None:
        """Sync support counts with the basket table, incrementally where possible."""
        state = self.table.notes()
        is_stale = not state or self.baskets.was_loaded_after(state["basket_version"])
        if is_stale or not self._follow_changes(**state):
            self._mine_all()

    def _mine_all(self) -> None:
        baskets = self.baskets.read()
        n_baskets = baskets.count()
        min_count = self.threshold.min_count(n_baskets)
        margin = math.floor(min_count * self.reserve)
        ceiling = min_count - (margin if margin > SMALL_BASKET_COUNT else 1)
        tracked = frequent_itemsets(baskets, ceiling + 1, max_size=self.max_size)
        self.table.replace(tracked, notes=self._state(n_baskets, ceiling))

    def _follow_changes(
        self, basket_version: int, n_baskets: int, ceiling: int
    ) -> bool:
        """Apply changes incrementally, or return False if an untracked itemset may be frequent."""
        changes = self.baskets.changed_since(basket_version)
        changed = measure(changes, n_new=count("items"), n_old=count("old_items"))
        n_baskets += changed.figures["n_new"] - changed.figures["n_old"]
        margin = self.threshold.min_count(n_baskets) - ceiling
        max_gain = self._untracked_gain(changed, ceiling / max(1, n_baskets), margin)
        if max_gain < margin and changed.n_rows:
            state = self._state(n_baskets, ceiling + max_gain)
            self.table.upsert(self._corrected(changed.frame), notes=state)
        return max_gain < margin

    def _state(self, n_baskets: int, ceiling: int) -> dict[str, int]:
        basket_version = self.baskets.table.last_version()
        return {
            "basket_version": basket_version,
            "n_baskets": n_baskets,
            "ceiling": ceiling,
        }

    def _untracked_gain(
        self, changed: MeasuredTable, ceiling_fraction: float, margin: int
    ) -> int:
        """Return an upper bound on any untracked itemset's support in the new baskets."""
        n_new = changed.figures["n_new"]
        # Never mine the new baskets at a lower relative support than the full table.
        default_bound = max(SMALL_BASKET_COUNT, math.ceil(ceiling_fraction * n_new))
        if default_bound >= min(n_new, margin):
            return n_new
        candidates = frequent_itemsets(
            changed.frame, default_bound + 1, max_size=self.max_size
        )
        untracked = candidates.join(self.table.read(), "items", "anti")
        return untracked.agg(F.max("support")).first()[0] or default_bound

    def _corrected(self, changed: DataFrame) -> DataFrame:
        """Return updated counts for the tracked itemsets whose support has changed."""
        removed = changed.select(col("old_items").alias("items"), lit(-1).alias("sign"))
        added = changed.select("items", lit(1).alias("sign"))
        return (
            ItemsetIndex(self.table.read())
            .summarize(removed.unionByName(added), F.sum("sign").alias("difference"))
            .filter(col("difference") != 0)
            .select("items", (col("support") + col("difference")).alias("support"))
        )


class PatternStore:
    """A persisted table containing exactly the frequent itemsets of a ``BasketStore``."""

    def __init__(
        self, baskets: BasketStore, base_dir: str, threshold: Threshold
    ) -> None:
        self.supports = TrackedSupports(baskets, f"{base_dir}/supports", threshold)
        self.table = KeyedTable(baskets.table.spark, f"{base_dir}/patterns", ["items"])

    def refresh(self) -> DataFrame:
        """Insert, update or delete only the changed rows, and return the old/new comparison."""
        self.supports.update()
        latest = self.supports.frequent()
        if not self.table.exists():
            self.table.replace(latest)
            return compare_patterns(latest.limit(0), latest)
        comparison = materialize(compare_patterns(self.table.read(), latest))
        changes = comparison.filter(col("change_kind") != "same").select(
            "items",
            col("new_support").alias("support"),
            isnull("new_support").alias(DELETED_COL),
        )
        if not changes.isEmpty():
            self.table.upsert(changes)
        return comparison
