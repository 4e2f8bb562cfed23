"""Executor-side steps of ``pannier.mining.compression``, run on one block of covers at a time."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from pannier.runtime.batches import expand_ranges, slice_by_size, rebatch_by_group

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Schema of a block, which packs many covers into one row.
BLOCK_SCHEMA = "sizes array<int>, codes array<int>"

#: Each row packs many pairs as ``a << 32 | b``, with ``a <= b``. A self-pair counts a code's usage.
PAIR_COUNTS_SCHEMA = (
    "group long, is_old boolean, pairs array<long>, supports array<long>"
)

#: Tombstone for the second code of a merge. Arrays indexed by code reserve their last entry for it.
REMOVED_CODE = -1

#: Approximate number of pairs that a task generates and aggregates at a time.
PAIRS_PER_BATCH = 500_000

Batches = Iterable[pa.RecordBatch]
Numbers = TypeVar("Numbers", np.ndarray, Column)
PairCounts = tuple[np.ndarray, np.ndarray]


class Covers(NamedTuple):
    """Covers flattened into one ``codes`` array, with each entry's cover index in ``owner``."""

    sizes: np.ndarray
    codes: np.ndarray
    owner: np.ndarray

    def merged(self, partner_code: np.ndarray, merged_code: np.ndarray) -> Covers:
        """Merge each code with its ``partner_code``, preferring the lowest new code on overlap."""
        codes = self.codes.copy()
        first_idx = np.flatnonzero(partner_code.take(codes) != REMOVED_CODE)
        is_partner = np.zeros(len(partner_code), bool)
        is_partner[partner_code[codes[first_idx]]] = True
        partner_idx = np.flatnonzero(is_partner.take(codes))
        keys = self.owner[partner_idx] << 32 | codes[partner_idx]
        probe_keys = self.owner[first_idx] << 32 | partner_code[codes[first_idx]]
        order = np.argsort(keys)
        positions = np.searchsorted(keys[order], probe_keys)
        has_match = np.append(keys[order], -1)[positions] == probe_keys
        first_idx = first_idx[has_match]
        second_idx = partner_idx[order[positions[has_match]]]
        while len(first_idx):
            new_codes = merged_code[codes[first_idx]]
            min_codes = np.full(len(codes), len(partner_code), np.int32)
            min_codes[first_idx] = new_codes
            np.minimum.at(min_codes, second_idx, new_codes)
            can_merge = (min_codes[first_idx] == new_codes) & (
                min_codes[second_idx] == new_codes
            )
            codes[first_idx[can_merge]], codes[second_idx[can_merge]] = (
                new_codes[can_merge],
                REMOVED_CODE,
            )
            is_pending = (codes[first_idx] == self.codes[first_idx]) & (
                codes[second_idx] == self.codes[second_idx]
            )
            first_idx = first_idx[is_pending]
            second_idx = second_idx[is_pending]
        return self._replace(codes=codes)

    def pairs(self, mask: np.ndarray, weight: int) -> Iterator[PairCounts]:
        """Yield each pair in a cover with at least one entry in ``mask``, with ``weight``."""
        cell_idx = np.flatnonzero(mask & (self.codes != REMOVED_CODE))
        cover_idx = self.owner[cell_idx]
        starts = np.cumsum(self.sizes) - self.sizes
        for chunk in slice_by_size(self.sizes[cover_idx], PAIRS_PER_BATCH):
            range_idx, other_idx = expand_ranges(
                starts[cover_idx[chunk]], self.sizes[cover_idx[chunk]]
            )
            a = self.codes[cell_idx[chunk]][range_idx]
            b = self.codes[other_idx]
            unique_idx = np.flatnonzero(
                (b != REMOVED_CODE) & ((a <= b) | ~mask[other_idx])
            )
            a = a[unique_idx].astype(np.int64)
            b = b[unique_idx]
            yield np.minimum(a, b) << 32 | np.maximum(a, b), np.full(
                len(unique_idx), weight
            )


@dataclass(frozen=True)
class MergeHistory:
    """The code pairs merged in each pass since the blocks were stored with ``n_stored`` codes."""

    n_stored: int
    passes: tuple[np.ndarray, ...] = ()

    @property
    def n_codes(self) -> int:
        """The number of codes after these merges."""
        return self.n_stored + sum(map(len, self.passes))

    def blocks(self, batches: Batches) -> Batches:
        """Apply the merges and yield the updated blocks."""
        for _, covers in self._replay(batches):
            yield _to_block_batch(*_compact_covers(covers))

    def rows(self, batches: Batches) -> Batches:
        """Apply the merges and yield batches with one row of ``items`` per cover."""
        for _, covers in self._replay(batches):
            sizes, codes = _compact_covers(covers)
            offsets = np.cumulative_sum(sizes, include_initial=True)
            items = pa.ListArray.from_arrays(offsets, codes.astype(np.int64))
            yield pa.record_batch({"items": items})

    def tallies(self, batches: Batches, afresh: np.ndarray, n_groups: int) -> Batches:
        """Recount pairs with a code in ``afresh``; for others, yield the last pass's decrements."""

        def iter_pair_counts() -> Iterator[PairCounts]:
            for before, after in self._replay(batches):
                yield from after.pairs(afresh.take(after.codes), 1)
                incremental_codes = np.where(
                    afresh.take(before.codes), REMOVED_CODE, before.codes
                )
                yield from before._replace(codes=incremental_codes).pairs(
                    before.codes != after.codes, -1
                )

        buffer, n_buffered = [], 0
        for pair_counts in iter_pair_counts():
            buffer.append(pair_counts)
            if (n_buffered := n_buffered + len(pair_counts[0])) >= PAIRS_PER_BATCH:
                yield _partition_by_group(*_merge_pair_counts(buffer), n_groups)
                buffer, n_buffered = [], 0
        if buffer:
            yield _partition_by_group(*_merge_pair_counts(buffer), n_groups)

    def _replay(self, batches: Batches) -> Iterator[tuple[Covers, Covers]]:
        """Replay the merges and yield each block's covers before and after the last pass."""
        merge_tables, next_code = [], self.n_stored
        for merges in self.passes:
            merge_tables.append(np.full((2, self.n_codes + 1), REMOVED_CODE, np.int32))
            merge_tables[-1][:, merges[:, 0]] = merges[:, 1], next_code + np.arange(
                len(merges)
            )
            next_code += len(merges)
        for block in (row for batch in batches for row in zip(*batch.columns)):
            sizes, codes = (column.values.to_numpy() for column in block)
            before = after = Covers(
                sizes, codes, np.repeat(np.arange(len(sizes)), sizes)
            )
            for table in merge_tables:
                before, after = after, after.merged(*table)
            yield before, after


def as_blocks(batches: Batches) -> Batches:
    """Pack each non-empty batch of covers, whose ``items`` are codes, into one block."""
    for batch in filter(len, batches):
        yield _to_block_batch(batch["items"].value_lengths(), batch["items"].flatten())


def assign_pair_group(first_code: Numbers, pair: Numbers, n_groups: int) -> Numbers:
    """Hash a packed pair and its first code to the group in which the pair is aggregated."""
    return (first_code * 1_000_003 + pair) % n_groups


def sum_pair_supports(
    batches: Batches, afresh: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield both codes and the total support of each pair, one group at a time.

    The input must be sorted by group. Old supports are discarded for the recounted codes, which are
    flagged in ``afresh``.
    """
    for batch in rebatch_by_group(batches):
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch["group"], prepend=-1, append=-1))
        ):
            _, is_old, pair_lists, supports = batch[start:end].columns
            pairs = pair_lists.flatten().to_numpy()
            supports = supports.flatten().to_numpy().copy()
            old_idx = np.flatnonzero(
                np.repeat(np.asarray(is_old), pair_lists.value_lengths().to_numpy())
            )
            supports[old_idx] *= ~(
                afresh[pairs[old_idx] >> 32] | afresh[pairs[old_idx] & 0xFFFFFFFF]
            )
            pairs, supports = _merge_pair_counts([(pairs, supports)])
            yield pairs >> 32, pairs & 0xFFFFFFFF, supports


def _compact_covers(covers: Covers) -> tuple[np.ndarray, np.ndarray]:
    is_present = covers.codes != REMOVED_CODE
    return (
        np.bincount(covers.owner[is_present], minlength=len(covers.sizes)),
        covers.codes[is_present],
    )


def _to_block_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    list_arrays = [
        pa.ListArray.from_arrays([0, len(column)], pa.array(column, pa.int32()))
        for column in columns
    ]
    return pa.record_batch(list_arrays, ["sizes", "codes"])


def _merge_pair_counts(partial_counts: list[PairCounts]) -> PairCounts:
    pairs, supports = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(pairs)
    starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return pairs[order[starts]], np.add.reduceat(supports[order], starts)


def _partition_by_group(
    pairs: np.ndarray, supports: np.ndarray, n_groups: int
) -> pa.RecordBatch:
    group_ids = assign_pair_group(pairs >> 32, pairs, n_groups).astype(
        np.min_scalar_type(n_groups)
    )
    order = np.argsort(group_ids, kind="stable")
    sizes = np.bincount(group_ids)
    offsets = np.cumulative_sum(sizes[sizes > 0], include_initial=True)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (pairs, supports)
    ]
    columns = [np.flatnonzero(sizes), np.zeros(len(offsets) - 1, bool), *list_arrays]
    return pa.record_batch(columns, ["group", "is_old", "pairs", "supports"])
