"""Utilities for regrouping the Arrow batches that a task receives."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` so that no group spans multiple batches."""
    return (pa.concat_batches(list(chunks)) for chunks in iter_group_chunks(batches))


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily yield the chunks that make up each output batch of ``rebatch_by_group``."""

    def iter_keyed_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        current_group = None
        for batch in filter(len, batches):
            groups = batch["group"].to_numpy()
            if last_group_start := np.searchsorted(groups, groups[-1]):
                yield current_group, batch[:last_group_start]
            current_group = int(groups[-1])
            yield current_group, batch[last_group_start:]

    return (
        map(itemgetter(1), chunks)
        for _, chunks in groupby(iter_keyed_chunks(), itemgetter(0))
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split ``sizes`` into slices that each total under ``target_size`` without their last element."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    return [slice(start, stop) for start, stop in pairwise(boundaries)]


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays with each element's range index and position."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - (np.cumsum(lengths) - lengths))[range_ids],
    )
