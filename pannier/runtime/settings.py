"""Size thresholds that select execution strategies. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


#: Maximum table size, in measured uncompressed bytes, to broadcast or sort in a single task.
BROADCAST_BYTES = IntSetting("spark.pannier.broadcastBytes", 64 * 1024 * 1024)

#: Row count at which a join key is treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.pannier.hotKeyRows", 100_000)

#: Maximum total item entries in an itemset's baskets for them to be mined in a single task.
TASK_CELLS = IntSetting("spark.pannier.taskCells", 2_000_000)

#: Number of frequent items above which a basket is matched against others instead of expanded.
LONG_BASKET_ITEMS = IntSetting("spark.pannier.longBasketItems", 2_000)
