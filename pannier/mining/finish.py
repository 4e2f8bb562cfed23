"""NumPy implementation of pattern growth for groups small enough to fit in one Spark task.

``pannier.mining.growth`` counts, prunes, splits and shuffles the search. This module receives a
sorted stream of size-checked groups and extends many of them at a time without further shuffles.
Groups are stored in downcast integer columns and processed in blocks, so a large group needs little
more memory than a small one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

from pannier.runtime.batches import iter_group_chunks, expand_ranges, slice_by_size

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Approximate number of item entries processed at a time. A single long basket may exceed it.
BLOCK_CELLS = 200_000


class Itemsets(NamedTuple):
    """Equal-size itemsets as a matrix of ranks, each with a segment, minimum count and sums."""

    segment: np.ndarray
    min_count: np.ndarray
    prefix: np.ndarray
    sums: np.ndarray


class WeightedRows(NamedTuple):
    """Weighted baskets as slices of an item array, sorted by ``owner``, their itemset's index."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    weights: np.ndarray


class Cells(NamedTuple):
    """Rows exploded to one cell per item. ``key`` indexes the distinct (owner, item) ``keys``."""

    rows: WeightedRows
    row: np.ndarray
    item: np.ndarray
    keys: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, rows: WeightedRows, items: np.ndarray, width: int) -> Cells:
        row, position = expand_ranges(rows.start, rows.length)
        item = items[position]
        keys = (rows.owner.astype(np.int64) * width)[row] + item
        return cls(rows, row, item, *np.unique(keys, return_inverse=True))


class Block:
    """All rows for a batch of itemsets. Large blocks are exploded in chunks on each iteration."""

    def __init__(self, rows: WeightedRows, items: np.ndarray, width: int) -> None:
        self.items, self.width = items, width
        self._parts = [
            take(rows, chunk) for chunk in slice_by_size(rows.length, BLOCK_CELLS)
        ]
        self._whole = Cells.of(rows, items, width) if len(self._parts) == 1 else None

    def __iter__(self) -> Iterator[Cells]:
        for rows in self._parts:
            yield self._whole or Cells.of(rows, self.items, self.width)

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct cell keys in ascending order and the summed row weights per key."""
        keys = sums = None
        for cells in self:
            partial_sums = sum_by_index(
                cells.key, cells.rows.weights[cells.row], len(cells.keys)
            )
            if keys is None:
                keys, sums = cells.keys, partial_sums
            else:
                keys, inverse = np.unique(
                    np.concatenate([keys, cells.keys]), return_inverse=True
                )
                sums = sum_by_index(
                    inverse, np.concatenate([sums, partial_sums]), len(keys)
                )
        return keys, sums


Columns = TypeVar("Columns", Itemsets, WeightedRows)


@dataclass(frozen=True)
class GroupFinisher:
    """A ``mapInArrow`` function that emits each frequent prefix and its frequent extensions.

    The input is conditional rows with equal-size prefixes, sorted by ``group``, the hash of segment
    and prefix. The output has ``segment``, ``prefix``, the sums and ``absorbed``. The fields mirror
    those of ``SearchConstraints``.
    """

    max_size: int | None
    least_totals: dict[str, int]
    root_share: Fraction
    apart: Broadcast[pd.MultiIndex] | None
    budget: int | None = None
    absorb: bool = False
    look_ahead: bool = False

    @property
    def sums(self) -> list[str]:
        return ["support", *self.least_totals]

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batches in iter_group_chunks(batches):
            roots, chunks, items = read_groups(group_batches, self.sums)
            if roots.prefix.shape[1] == 1:
                numerator, denominator = self.root_share.as_integer_ratio()
                root_min_count = (
                    roots.sums[:, 0] * numerator + denominator - 1
                ) // denominator
                roots = roots._replace(
                    min_count=np.maximum(roots.min_count, root_min_count)
                )
            is_frequent = self._is_frequent(
                roots.sums, roots.min_count
            ) & self._is_affordable(roots)
            yield self._as_batch(
                take(roots, is_frequent), np.zeros(is_frequent.sum(), bool)
            )
            if roots.prefix.shape[1] != self.max_size:
                chunks = [
                    take(rows, is_frequent[rows.owner] & (rows.length > 0))
                    for rows in chunks
                ]
                yield from self._extend_all(roots, chunks, items)

    def _extend_all(
        self, parents: Itemsets, chunks: list[WeightedRows], items: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Extend depth-first, one block of whole itemsets at a time, to keep memory bounded."""
        width = int(items.max(initial=0)) + 1
        for rows in batch_by_itemset(chunks, len(parents.prefix)):
            extensions, next_level = self._extend(parents, Block(rows, items, width))
            yield extensions
            if next_level:
                yield from self._extend_all(*next_level)

    def _extend(
        self, parents: Itemsets, block: Block
    ) -> tuple[pa.RecordBatch, tuple | None]:
        """Return the frequent one-item extensions and the inputs for the next level, if any."""
        keys, sums = block.totals()
        parent, item = np.divmod(keys, block.width)
        is_frequent = self._is_frequent(sums, parents.min_count[parent])
        if self.apart is not None:
            pairs = pd.MultiIndex.from_arrays([parents.prefix[parent, -1], item])
            is_frequent &= self.apart.value.get_indexer(pairs) < 0
        parent = parent[is_frequent]
        prefix = np.column_stack([parents.prefix[parent], item[is_frequent]])
        children = take(parents, parent)._replace(prefix=prefix, sums=sums[is_frequent])

        within_budget = self._is_affordable(children)
        is_absorbed = self.absorb & (children.sums[:, 0] == parents.sums[parent, 0])
        if self.look_ahead:
            n_children = np.bincount(parent, minlength=len(parents.prefix))
            joint_sums = sum(
                _joint_sums(cells, keys, is_frequent, n_children) for cells in block
            )[parent]
            is_jointly_frequent = self._is_frequent(joint_sums, children.min_count)
            children.sums[is_jointly_frequent], is_absorbed = (
                joint_sums[is_jointly_frequent],
                is_absorbed | is_jointly_frequent,
            )
        extensions = self._as_batch(
            take(children, within_budget), is_absorbed[within_budget]
        )

        is_extendable = within_budget & ~is_absorbed
        if prefix.shape[1] == self.max_size or not is_extendable.any():
            return extensions, None
        child_by_key = np.full(len(keys), -1)
        child_by_key[is_frequent] = np.where(is_extendable, np.arange(len(parent)), -1)
        chunks, items = [], []
        for cells in block:
            cell_child = child_by_key[np.searchsorted(keys, cells.keys)][cells.key]
            valid_idx = np.flatnonzero(cell_child >= 0)
            weights = cells.rows.weights
            chunks.append(
                _build_conditional_rows(
                    cells.row[valid_idx], cell_child[valid_idx], parent, weights
                )
            )
            items.append(cells.item[valid_idx])
        return extensions, (children, *merge_item_arrays(chunks, items))

    def _is_frequent(self, sums: np.ndarray, min_count: np.ndarray) -> np.ndarray:
        meets_min_totals = (sums[:, 1:] >= list(self.least_totals.values())).all(axis=1)
        return (sums[:, 0] >= min_count) & meets_min_totals

    def _is_affordable(self, itemsets: Itemsets) -> np.ndarray:
        if self.budget is None:
            return np.ones(len(itemsets.prefix), bool)
        return (itemsets.prefix % (self.budget + 1)).sum(axis=1) <= self.budget

    def _as_batch(self, itemsets: Itemsets, is_absorbed: np.ndarray) -> pa.RecordBatch:
        n_itemsets, size = itemsets.prefix.shape
        prefix = pa.ListArray.from_arrays(
            np.arange(n_itemsets + 1) * size, itemsets.prefix.ravel()
        )
        names = ["segment", "prefix", *self.sums, "absorbed"]
        return pa.record_batch(
            [itemsets.segment, prefix, *itemsets.sums.T, is_absorbed], names
        )


def read_groups(
    batches: Iterable[pa.RecordBatch], sums: list[str]
) -> tuple[Itemsets, list[WeightedRows], np.ndarray]:
    """Return the distinct prefixes, one chunk of rows per batch, and the shared item array."""
    prefixes, chunks, items = [], [], []
    for batch in batches:
        prefix = batch["prefix"].flatten().to_numpy().reshape(len(batch), -1)
        weights = np.column_stack([batch[name].to_numpy() for name in sums])
        distinct_prefixes, order, owner = _deduplicate_itemsets(
            Itemsets(
                batch["segment"].to_numpy(),
                batch["min_count"].to_numpy(),
                prefix,
                weights,
            )
        )
        length = batch["rest"].value_lengths().to_numpy()
        start = np.cumsum(length) - length
        prefixes.append(distinct_prefixes)
        chunks.append(
            WeightedRows(
                *map(narrow, (owner, start[order], length[order], weights[order]))
            )
        )
        items.append(narrow(batch["rest"].flatten().to_numpy()))
    roots, order, owner = _deduplicate_itemsets(_concatenate(prefixes))
    root_ids_by_batch = np.split(
        narrow(owner[np.argsort(order)]), np.cumsum([len(p.sums) for p in prefixes])
    )
    chunks = [
        rows._replace(owner=root_ids[rows.owner])
        for rows, root_ids in zip(chunks, root_ids_by_batch)
    ]
    return roots, *merge_item_arrays(chunks, items)


def merge_item_arrays(
    chunks: list[WeightedRows], items: list[np.ndarray]
) -> tuple[list[WeightedRows], np.ndarray]:
    """Concatenate the per-chunk item arrays and shift each chunk's start offsets to match."""
    offsets = np.cumulative_sum(
        [len(chunk_items) for chunk_items in items], include_initial=True
    )
    shifted = [
        rows._replace(start=narrow(rows.start + offset))
        for rows, offset in zip(chunks, offsets)
    ]
    return shifted, np.concatenate(items)


def batch_by_itemset(
    chunks: list[WeightedRows], n_itemsets: int
) -> Iterator[WeightedRows]:
    """Rebatch the rows so each batch holds one whole itemset, or several that fit in a block."""
    n_cells = np.zeros(n_itemsets, np.int64)
    for rows in chunks:
        np.add.at(n_cells, rows.owner, rows.length.astype(np.int64))
    offsets = np.cumulative_sum(n_cells, include_initial=True)
    boundaries = [0]
    while (start := boundaries[-1]) < n_itemsets:
        boundaries.append(
            max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + BLOCK_CELLS, "right") - 1,
            )
        )
    splits_by_chunk = [np.searchsorted(rows.owner, boundaries) for rows in chunks]
    for i in np.flatnonzero(np.diff(offsets[boundaries])):
        yield _concatenate(
            [
                take(rows, slice(*splits[i : i + 2]))
                for rows, splits in zip(chunks, splits_by_chunk)
            ]
        )


def narrow(values: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` downcast to the smallest signed integer type that fits."""
    lower_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
    return values.astype(np.min_scalar_type(lower_bound))


def _deduplicate_itemsets(
    itemsets: Itemsets,
) -> tuple[Itemsets, np.ndarray, np.ndarray]:
    """Return the distinct itemsets, the input sort order, and each sorted row's itemset index.

    Compares segment and prefix directly, so hash collisions do not affect the result.
    """
    keys = np.column_stack([itemsets.segment, itemsets.prefix])
    order = np.lexsort(keys.T)
    is_first = np.diff(keys[order], axis=0, prepend=-1).any(axis=1)
    itemset_idx = np.cumsum(is_first) - 1
    totals = sum_by_index(itemset_idx, itemsets.sums[order], is_first.sum())
    return take(itemsets, order[is_first])._replace(sums=totals), order, itemset_idx


def _joint_sums(
    cells: Cells, keys: np.ndarray, is_frequent: np.ndarray, n_children: np.ndarray
) -> np.ndarray:
    """For each parent itemset, sum the weights of the rows that contain all its frequent keys."""
    rows = cells.rows
    is_frequent_cell = is_frequent[np.searchsorted(keys, cells.keys)][cells.key]
    n_frequent = np.bincount(cells.row[is_frequent_cell], minlength=len(rows.owner))
    has_all = n_frequent == n_children[rows.owner]
    return sum_by_index(rows.owner[has_all], rows.weights[has_all], len(n_children))


def _build_conditional_rows(
    cell_row: np.ndarray,
    cell_child: np.ndarray,
    parent: np.ndarray,
    weights: np.ndarray,
) -> WeightedRows:
    """Project each cell onto the preceding cells in its row, merging duplicate rows per child.

    The preceding cells are siblings of the child, so a bitmask of siblings uniquely identifies a
    row. If a child has more preceding siblings than there are bits, its rows are not deduplicated.
    """
    start = _run_starts(cell_row)
    n_bits = 62 - len(parent).bit_length()
    sibling_idx = (np.arange(len(parent)) - _run_starts(parent))[cell_child]
    bit = np.left_shift(1, np.minimum(sibling_idx, n_bits))
    # The cumulative sum may overflow, but the differences within a row are still correct.
    bits_before = np.cumsum(bit) - bit
    row_signature = np.where(
        sibling_idx <= n_bits, bits_before - bits_before[start], cell_row
    )

    cell_idx = np.flatnonzero(start != np.arange(len(start)))
    keys, inverse = np.unique(
        ((cell_child << n_bits) | row_signature)[cell_idx], return_inverse=True
    )
    representative_idx = np.empty(len(keys), np.int64)
    representative_idx[inverse] = cell_idx
    merged_weights = sum_by_index(inverse, weights[cell_row[cell_idx]], len(keys))
    columns = (
        keys >> n_bits,
        start[representative_idx],
        representative_idx - start[representative_idx],
        merged_weights,
    )
    return WeightedRows(*map(narrow, columns))


def _concatenate(parts: list[Columns]) -> Columns:
    return parts[0]._make(map(np.concatenate, zip(*parts)))


def take(columns: Columns, index: np.ndarray | slice) -> Columns:
    return columns._make(column[index] for column in columns)


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values, which must be non-negative."""
    is_run_start = np.diff(values, prepend=-1) != 0
    return np.maximum.accumulate(np.where(is_run_start, np.arange(len(values)), 0))


def sum_by_index(index: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` grouped by ``index``, using exact integer arithmetic."""
    sums = np.zeros((n_groups, values.shape[1]), np.int64)
    for column in range(values.shape[1]):
        np.add.at(
            sums[:, column], index, values[:, column].astype(np.int64, copy=False)
        )
    return sums
