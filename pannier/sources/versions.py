"""Versioned outputs that are replaced by publishing a new version, never by deleting the old one.

Every write goes to a new subfolder and is committed only once its manifest appears in
``_published``. Readers therefore never see partial output, a failed run leaves the previous result
in place, and a mistyped output path cannot destroy data. Each manifest lists all current folders,
and manifests are numbered consecutively, so no directory listing of the history is needed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from pannier.sources.filesystem import SharedPath

#: A version is a full snapshot, a delta, or several deltas compacted into one.
FULL = "full"
DELTA = "delta"
ROLLUP = "rollup"


class Version(NamedTuple):
    """One published write."""

    number: int
    kind: str
    attempt: str


class Manifest(NamedTuple):
    """The versions that make up the snapshot after a write, and the metadata of that write."""

    versions: list[Version]
    notes: dict[str, Any]


class VersionedFolder:
    """A folder of published versions that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._n_known = 0

    def manifest(self, before: int | None = None) -> Manifest:
        """Return the latest manifest, or the latest one before the given version number."""
        n = self._n_manifests()
        if n and before is not None and self._newest(n - 1).number >= before:
            n = bisect_left(
                range(n - 1), before, key=lambda index: self._newest(index).number
            )
        return self._read(n - 1) if n else Manifest([], {})

    def current(self, before: int | None = None) -> list[Version]:
        """Return the active versions, either now or before the given version number."""
        return self.manifest(before).versions

    def versions(self) -> list[Version]:
        """Return every version ever published, oldest first."""
        return [self._newest(index) for index in range(self._n_manifests())]

    def n_bytes(self, versions: Iterable[Version]) -> int:
        """Return the total file size of ``versions`` in bytes."""
        return sum(
            SharedPath(self.spark, self.path(version)).n_bytes() for version in versions
        )

    def path(self, version: Version) -> str:
        """Return the folder that contains the files of ``version``."""
        return f"{self.root}/{version.number:010d}-{version.kind}-{version.attempt}"

    def publish(
        self,
        write: Callable[[str], None],
        kind: str = FULL,
        number: int | None = None,
        metadata: Mapping[str, Any] | None = None,
        n_retained: int = 0,
    ) -> str:
        """Call ``write`` on a new folder, publish it as a version, and return its path.

        The new version replaces all but the first ``n_retained`` current versions. Version numbers
        strictly increase, by one by default. A stale ``number`` is a no-op, which makes batch
        replays idempotent.
        """
        current = self.current()
        next_number = current[-1].number + 1 if current else 0
        if current and number is not None and number < next_number:
            return self.path(current[-1])
        version = Version(
            next_number if number is None else number, kind, uuid.uuid4().hex[:12]
        )
        write(self.path(version))
        manifest = Manifest([*current[:n_retained], version], dict(metadata or {}))
        self._file(self._n_known).create_text(json.dumps(manifest._asdict()))
        self._n_known += 1
        return self.path(version)

    def _n_manifests(self) -> int:
        """Count the manifests by exponential search, starting after the last known one."""
        step = 1
        while self._file(self._n_known + step - 1).exists():
            self._n_known, step = self._n_known + step, 2 * step
        candidates = range(self._n_known, self._n_known + step - 1)
        self._n_known += bisect_left(
            candidates, True, key=lambda i: not self._file(i).exists()
        )
        return self._n_known

    def _newest(self, index: int) -> Version:
        return self._read(index).versions[-1]

    def _read(self, index: int) -> Manifest:
        payload = json.loads(self._file(index).read_text())
        return Manifest(
            [Version(*version) for version in payload["versions"]], payload["notes"]
        )

    def _file(self, index: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_published/{index:010d}.json")
