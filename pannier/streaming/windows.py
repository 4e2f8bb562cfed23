"""Frequent itemsets over sliding windows of whole weeks."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_from_unix_date,
    explode,
    isnull,
    lit,
    unix_date,
)

from pannier.functions.dates import week_start
from pannier.jobs.pattern_store import SMALL_BASKET_COUNT
from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.baskets import collapse_baskets
from pannier.operators.matching import ItemsetIndex
from pannier.operators.thresholds import Threshold
from pannier.runtime.frames import create_small_dataframe
from pannier.runtime.scratch import materialize
from pannier.sources.stored import DELETED_COL, KeyedTable, StoredTable
from pannier.streaming.job import StreamJob

#: Itemsets are tracked once they reach this fraction of the minimum count.
TRACKING_THRESHOLD_RATIO = 0.75


class WindowState(NamedTuple):
    """A window's basket count and an upper bound on the support of any untracked itemset in it."""

    n_baskets: int = 0
    ceiling: int = 0


class WindowItemsetStream(StreamJob):
    """Maintains patterns for windows that start every Monday and span ``n_weeks`` of ``bought_at``.

    Each window tracks its frequent and near-frequent itemsets. A batch, however late, only adds its
    own baskets to their supports and raises an upper bound on the support of all other itemsets.
    A window is re-mined from the stored distinct baskets of its weeks only when that bound reaches
    the threshold. Weeks and windows are keyed by the epoch day of their Monday.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: Threshold, n_weeks: int
    ) -> None:
        super().__init__(spark, folder)
        self.threshold = threshold
        relaxed_count = max(
            SMALL_BASKET_COUNT + 1,
            math.floor(TRACKING_THRESHOLD_RATIO * threshold.at_least),
        )
        min_count = min(relaxed_count, threshold.at_least)
        self.tracked_from = Threshold(
            TRACKING_THRESHOLD_RATIO * threshold.share, min_count
        )
        self.lags = range(0, 7 * n_weeks, 7)
        self.baskets = StoredTable(spark, f"{folder}/baskets", partition_by=["week"])
        self.supports = KeyedTable(spark, f"{folder}/supports", ["start", "items"])
        self.patterns = KeyedTable(spark, f"{folder}/patterns", ["start", "items"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.filter(col("bought_at").isNotNull())
        return dated_df.select(
            unix_date(week_start("bought_at")).alias("week"), "items"
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        weekly_df = materialize(collapse_baskets(batch_df, by=["week"]))
        new_counts = Counter()
        self.baskets.append(weekly_df, version)
        for week, n_baskets in weekly_df.groupBy("week").sum("weight").collect():
            new_counts.update({week - lag: n_baskets for lag in self.lags})
        self._update_supports(weekly_df, new_counts, version)

        states = self._states(version + 1)
        window_sizes = [(start, states[start].n_baskets) for start in new_counts]
        frequent_df = (
            self.supports.read()
            .filter(col("start").isin(*new_counts))
            .join(
                broadcast(
                    create_small_dataframe(
                        self.spark, window_sizes, "start int, n_baskets long"
                    )
                ),
                "start",
            )
            .filter(col("support") >= self.threshold.min_count_column(col("n_baskets")))
        )
        self.patterns.upsert(
            _build_window_upsert(self.patterns, frequent_df, new_counts, version),
            version,
        )

    def result(self) -> DataFrame:
        """Return ``window_start``, ``items``, their ``support`` and the window's ``n_baskets``."""
        window_start = date_from_unix_date("start").alias("window_start")
        return self.patterns.read().select(
            window_start, "items", "support", "n_baskets"
        )

    def _update_supports(
        self, weekly_df: DataFrame, new_counts: Counter, version: int
    ) -> None:
        """Update the affected windows incrementally where possible, and re-mine the rest."""
        states = dict.fromkeys(new_counts, WindowState()) | self._states(version)
        max_gains = self._untracked_gains(weekly_df, new_counts, states, version)
        starts_to_mine = []
        for start, max_gain in max_gains.items():
            n_baskets = states[start].n_baskets + new_counts[start]
            upper_bound = states[start].ceiling + max_gain
            if upper_bound >= self.threshold.min_count(n_baskets):
                starts_to_mine.append(start)
                upper_bound = self.tracked_from.min_count(n_baskets) - 1
            states[start] = WindowState(n_baskets, upper_bound)

        mined_df = create_small_dataframe(
            self.spark, [], weekly_df.withColumnRenamed("week", "start").schema
        )
        mined_df = mined_df.withColumnRenamed("weight", "support")
        if starts_to_mine:
            mined_df = self._mine(
                self.baskets.read(), starts_to_mine, self.tracked_from
            )
        changes_df = _build_window_upsert(
            self.supports, mined_df, starts_to_mine, version
        )
        if self.supports.exists(version) and (
            starts_to_update := new_counts.keys() - starts_to_mine
        ):
            changes_df = changes_df.unionByName(
                self._counted_on(weekly_df, starts_to_update, version)
            )
        self.supports.upsert(
            changes_df, version, {str(start): states[start] for start in states}
        )

    def _untracked_gains(
        self,
        weekly_df: DataFrame,
        new_counts: Counter,
        states: dict[int, WindowState],
        version: int,
    ) -> dict[int, int]:
        """Return a per-window upper bound on the support that any untracked itemset gains."""
        # Mining the batch is worthwhile when it is small relative to the window, but its basket
        # count alone would push the upper bound to the threshold.
        starts_to_probe = [
            start
            for start, n in new_counts.items()
            if SMALL_BASKET_COUNT < n < states[start].n_baskets
            and states[start].ceiling + n
            >= self.threshold.min_count(states[start].n_baskets + n)
        ]
        if not starts_to_probe:
            return dict(new_counts)
        probe_threshold = Threshold(self.tracked_from.share, SMALL_BASKET_COUNT + 1)
        tracked_df = _read_windows(self.supports, starts_to_probe, version)
        untracked_df = self._mine(weekly_df, starts_to_probe, probe_threshold).join(
            tracked_df, self.supports.key, "anti"
        )
        default_bounds = {
            start: probe_threshold.min_count(new_counts[start]) - 1
            for start in starts_to_probe
        }
        return (
            dict(new_counts)
            | default_bounds
            | dict(untracked_df.groupBy("start").max("support").collect())
        )

    def _counted_on(
        self, weekly_df: DataFrame, starts: Collection[int], version: int
    ) -> DataFrame:
        """Return updated supports for these windows' tracked itemsets that occur in the batch."""
        tracked_df = _read_windows(self.supports, starts, version)
        return (
            ItemsetIndex(tracked_df.select("items").distinct())
            .match(self._by_window(weekly_df, starts))
            .groupBy("start", col("itemset").alias("items"))
            .agg(F.sum("weight").alias("gain"))
            .join(tracked_df, self.supports.key)
            .withColumns(
                {"support": col("support") + col("gain"), DELETED_COL: lit(False)}
            )
            .drop("gain")
        )

    def _mine(
        self, weekly_df: DataFrame, starts: Collection[int], threshold: Threshold
    ) -> DataFrame:
        baskets_df = self._by_window(weekly_df, starts)
        return frequent_itemsets(baskets_df, threshold, by=["start"], weight="weight")

    def _by_window(self, weekly_df: DataFrame, starts: Collection[int]) -> DataFrame:
        weeks = sorted({start + lag for start in starts for lag in self.lags})
        return (
            weekly_df.filter(col("week").isin(weeks))
            .withColumn(
                "start", explode(array(*(col("week") - lag for lag in self.lags)))
            )
            .filter(col("start").isin(*starts))
        )

    def _states(self, before: int) -> dict[int, WindowState]:
        metadata = self.supports.notes(before)
        return {int(start): WindowState(*state) for start, state in metadata.items()}


def _read_windows(table: KeyedTable, starts: Collection[int], before: int) -> DataFrame:
    return table.read(before).filter(col("start").isin(*starts))


def _build_window_upsert(
    table: KeyedTable, df: DataFrame, starts: Collection[int], version: int
) -> DataFrame:
    """Build an upsert that replaces these windows with ``df``, marking stale rows as deleted."""
    if table.exists(version):
        df = df.join(
            _read_windows(table, starts, version).select(table.key), table.key, "full"
        )
    return df.withColumn(DELETED_COL, isnull("support"))
