"""A persisted basket table maintained from a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, sort_array, struct, when

from pannier.functions.items import distinct_items
from pannier.operators.changes import PUT, is_valid_change, latest_changes
from pannier.runtime.scratch import measure
from pannier.sources.stored import KeyedTable


class BasketStore:
    """Stores each basket's current items, with the change and ``version`` that last updated it.

    Deleted baskets are kept as tombstones with null ``items``. The tombstone's ``changed_at``
    prevents an older, late-arriving change from restoring the basket.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = KeyedTable(spark, f"{base_dir}/baskets", ["basket_id"])
        self.quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["change_id"])

    def load(self, baskets: DataFrame) -> None:
        """Reload from a full snapshot of ``basket_id`` and ``items``; any change overrides it."""
        version = self.table.last_version() + 1
        snapshot = baskets.select(
            "basket_id",
            sort_array(distinct_items("items")).alias("items"),
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(None).cast("long").alias("change_id"),
            lit(version).cast("long").alias("version"),
        )
        self.table.replace(snapshot, version, {"loaded_in": version})

    def read(self) -> DataFrame:
        """Return the current baskets, excluding tombstones."""
        return self.table.read().filter(col("items").isNotNull())

    def apply(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge puts and deletes into the table, and quarantine changes of any other kind.

        Only changes newer than the stored row are applied, so replaying a feed is idempotent.
        """
        self.quarantine.upsert(
            changes.filter(~is_valid_change()).dropDuplicates(["change_id"]), version
        )
        if version is None:
            version = self.table.last_version() + 1
        is_newer = struct("changed_at", "change_id") > struct(
            "old.changed_at", "old.change_id"
        )
        updates = (
            self._with_old_rows(latest_changes(changes), before=version)
            .filter(isnull("old") | is_newer)
            .select(
                "basket_id",
                when(col("kind") == PUT, sort_array(distinct_items("items"))).alias(
                    "items"
                ),
                "changed_at",
                "change_id",
                lit(version).cast("long").alias("version"),
            )
        )
        self.table.upsert(updates, version, self.table.notes(version))

    def was_loaded_after(self, version: int) -> bool:
        """Check whether a full snapshot replaced the table after ``version``."""
        return self.table.notes()["loaded_in"] > version

    def changed_since(self, version: int) -> DataFrame:
        """Return baskets changed after ``version``: ``old_items`` and ``items``, null if absent."""
        changed = self.table.read().filter(col("version") > version)
        with_previous = self._with_old_rows(changed, before=version + 1)
        return with_previous.select(
            "basket_id", col("old.items").alias("old_items"), "items"
        )

    def _with_old_rows(self, df: DataFrame, before: int) -> DataFrame:
        """Left join each basket's stored row prior to version ``before`` as the struct ``old``."""
        measured = measure(df)
        old_struct = struct("items", "changed_at", "change_id").alias("old")
        old_rows = self.table.look_up(measured, before).select("basket_id", old_struct)
        return measured.frame.join(old_rows, "basket_id", "left")
