"""Versioned Parquet tables in which each overwrite, append or upsert commits a new version."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import DateType, IntegralType, StructType

from pannier.operators.joins import broadcast_if_small
from pannier.operators.ordering import top_per_group
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.sources.versions import DELTA, FULL, ROLLUP, Version, VersionedFolder

#: Tombstone flag: an upserted row with this column set to true deletes its key.
DELETED_COL = "_deleted"
VERSION_COL = "_version"

#: Number of appended directories merged into one at each level of tiered compaction.
MERGE_FAN_IN = 8

CommitMetadata = Mapping[str, Any] | None


class StoredTable:
    """A table made up of its latest full snapshot and all subsequent appends.

    Each write takes an optional ``version`` number, which makes it idempotent, and ``notes``,
    metadata that is committed atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)
        self.partition_by = list(partition_by)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, optionally before the given version."""
        return bool(self.folder.current(before))

    def last_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return max((version.number for version in self.folder.current()), default=-1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        return self._scan(self._current(before))

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the metadata of the latest commit, optionally before the given version."""
        return self.folder.manifest(before).notes.get("notes", {})

    def replace(
        self, df: DataFrame, version: int | None = None, notes: CommitMetadata = None
    ) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df, FULL, version, notes)

    def append(
        self, df: DataFrame, version: int | None = None, notes: CommitMetadata = None
    ) -> None:
        """Append ``df``. After n appends, directory count and write amplification are O(log n)."""
        versions, metadata = self.folder.manifest(version)
        n_appends = metadata.get("n_appends", 0) + 1
        n_kept, tier_size = len(versions), MERGE_FAN_IN
        while n_appends % tier_size == 0:
            n_kept = n_kept - (MERGE_FAN_IN - 1)
            tier_size = tier_size * MERGE_FAN_IN
        if versions_to_compact := versions[n_kept:]:
            df = df.unionByName(self._scan(versions_to_compact)).hint(
                "rebalance", *self.partition_by
            )
        self._publish(
            df,
            ROLLUP if versions_to_compact else DELTA,
            version,
            notes,
            n_kept,
            n_appends,
        )

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        notes: CommitMetadata,
        n_kept: int = 0,
        n_appends: int = 0,
    ) -> None:
        metadata = {
            "schema": df.schema.jsonValue(),
            "notes": notes or {},
            "n_appends": n_appends,
        }
        writer = (
            df.write.partitionBy(self.partition_by) if self.partition_by else df.write
        )
        self.folder.publish(writer.parquet, kind, version, metadata, n_kept)

    def _current(self, before: int | None) -> list[Version]:
        versions = self.folder.current(before)
        if not versions:
            raise FileNotFoundError(f"nothing is published in {self.folder.root}")
        return versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        metadata = self.folder.manifest(before=versions[-1].number + 1).notes
        schema = StructType.fromJson(metadata["schema"])
        # Each version has its own partition directories, a layout that Spark rejects by default.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*map(self.folder.path, versions)).select(*schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads apply the deltas to the latest full snapshot, which is sorted by key so that lookups can
    skip files outside their key range. To keep reads cheap for long-running streams, deltas are
    compacted once ``max_deltas`` have accumulated. The whole table is only rewritten once they
    reach ``rewrite_share`` of the snapshot's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        max_deltas: int = 16,
        rewrite_share: float = 0.25,
    ) -> None:
        super().__init__(spark, root)
        self.key = list(key)
        self.max_deltas = max_deltas
        self.rewrite_share = rewrite_share

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version."""
        return self._merge_versions(before, lambda df: df)

    def look_up(self, keys: MeasuredTable, before: int | None = None) -> DataFrame:
        """Return the rows matching ``keys``. A small key set is broadcast to avoid a shuffle."""
        keys_df = broadcast_if_small(keys.narrowed(keys.frame.select(*self.key)))
        leading_key, range_filter = self.key[0], lit(True)
        if isinstance(keys.frame.schema[leading_key].dataType, IntegralType | DateType):
            bounds = keys.frame.agg(F.min(leading_key), F.max(leading_key)).first()
            range_filter = col(leading_key).between(*bounds)
        return self._merge_versions(
            before, lambda df: df.filter(range_filter).join(keys_df, self.key, "semi")
        )

    def replace(
        self, df: DataFrame, version: int | None = None, notes: CommitMetadata = None
    ) -> None:
        """Overwrite the table with ``df``, sorted by key."""
        super().replace(materialize(df).orderBy(self.key), version, notes)

    def upsert(
        self, df: DataFrame, version: int | None = None, notes: CommitMetadata = None
    ) -> None:
        """Upsert ``df`` by key, deleting the keys of rows where ``DELETED_COL`` is true."""
        if DELETED_COL not in df.columns:
            df = df.withColumn(DELETED_COL, lit(False))
        if not (versions := self.folder.current(version)):
            self.replace(_drop_tombstones(df), version, notes)
            return

        snapshot, *deltas = versions
        commit_version = versions[-1].number + 1 if version is None else version
        changes = df.withColumn(VERSION_COL, lit(commit_version).cast("long"))
        if len(deltas) < self.max_deltas:
            self._publish(changes, DELTA, commit_version, notes, n_kept=len(versions))
            return

        changes = self._latest(changes.unionByName(self._scan(deltas)))
        if self.folder.n_bytes(deltas) < self.rewrite_share * self.folder.n_bytes(
            [snapshot]
        ):
            self._publish(changes, ROLLUP, commit_version, notes, n_kept=1)
        else:
            self.replace(
                self._overlay(self._scan([snapshot]), changes), commit_version, notes
            )

    def add(
        self,
        counts: DataFrame,
        version: int | None = None,
        notes: CommitMetadata = None,
    ) -> None:
        """Increment each key's stored values by the non-key columns of ``counts``."""
        if self.exists(version):
            increments = measure(counts)
            sums = (
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in self.key
            )
            counts = (
                increments.frame.unionByName(self.look_up(increments, version))
                .groupBy(*self.key)
                .agg(*sums)
            )
        self.upsert(counts, version, notes)

    def _merge_versions(
        self, before: int | None, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        snapshot, *deltas = self._current(before)
        snapshot_df = apply_filter(self._scan([snapshot]))
        if not deltas:
            return snapshot_df
        changes = apply_filter(self._scan(deltas))
        return self._overlay(
            snapshot_df, self._latest(changes) if len(deltas) > 1 else changes
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return top_per_group(changes, self.key, [desc(VERSION_COL)], 1, "_place").drop(
            "_place"
        )

    def _overlay(self, snapshot_df: DataFrame, changes: DataFrame) -> DataFrame:
        return snapshot_df.join(changes, self.key, "anti").unionByName(
            _drop_tombstones(changes)
        )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(DELETED_COL)).drop(DELETED_COL, VERSION_COL)
