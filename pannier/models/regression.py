"""Logistic regression on itemset indicator features, without materializing feature vectors.

A dense basket of a dozen items contains thousands of itemsets, so its vector would be hundreds of
times its size. Each pass therefore reads the distinct baskets directly. These are sorted by their
head: the items ranked below ``HEAD_RANKS``. For baskets with the same head, itemsets that match it
and share a tail (their remaining items) act as one feature, which leaves few checks per basket.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, lit

from pannier.models.descent import minimize
from pannier.operators.baskets import collapse_baskets
from pannier.runtime.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Approximate number of (basket, itemset) pairs that a task checks per batch.
MAX_CHECKS_PER_BATCH = 4_000_000

#: Items ranked below this threshold form the head.
HEAD_RANKS = 12

#: Maps margins and labels to per-basket losses and their derivatives with respect to the margin.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ContainmentMatcher:
    """Finds the non-empty itemsets contained in each basket by intersecting per-item bitmaps."""

    def __init__(self, itemsets: pa.Array) -> None:
        encoded = itemsets.flatten().dictionary_encode()
        sizes = itemsets.value_lengths().to_numpy()
        self.vocabulary = encoded.dictionary
        self.n_itemsets = len(itemsets)
        self.step = 64 * max(
            1, MAX_CHECKS_PER_BATCH // (64 * max(1, len(sizes), len(self.vocabulary)))
        )
        item_idx = encoded.indices.to_numpy()
        offsets = np.cumsum(sizes) - sizes
        self.first = item_idx[offsets]
        itemsets_by_pos = [
            np.flatnonzero(sizes > pos) for pos in range(1, sizes.max(initial=0))
        ]
        self.later = [
            (idx, item_idx[offsets[idx] + pos])
            for pos, idx in enumerate(itemsets_by_pos, 1)
        ]

    def pairs(self, baskets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (basket, itemset) indices of all matches, for up to ``step`` baskets."""
        basket_items = (
            pc.index_in(baskets.flatten(), self.vocabulary).fill_null(-1).to_numpy()
        )
        incidence = np.zeros(
            (len(self.vocabulary) + 1, -(-len(baskets) // 64) * 64), bool
        )
        incidence[basket_items, baskets.value_parent_indices().to_numpy()] = True
        item_bitmaps = np.packbits(incidence, axis=1).view(np.uint64)
        itemset_bitmaps = item_bitmaps[self.first]
        for itemset_idx, item_idx in self.later:
            itemset_bitmaps[itemset_idx] &= item_bitmaps[item_idx]
        matches = np.unpackbits(itemset_bitmaps.view(np.uint8).T.copy(), axis=0).view(
            bool
        )
        return np.divmod(np.flatnonzero(matches), max(1, self.n_itemsets))


class ItemsetFeatures:
    """Rank-encoded itemsets, each stored as a head bitmask and a tail id (0 when empty)."""

    def __init__(self, itemsets: pa.Array) -> None:
        heads, tails, tail_to_id = [], [], {(): 0}
        for itemset in itemsets:
            ranks = sorted(itemset.values.to_numpy().tolist())
            heads.append(sum(1 << rank for rank in ranks if rank < HEAD_RANKS))
            tails.append(
                tail_to_id.setdefault(
                    tuple(ranks[heads[-1].bit_count() :]), len(tail_to_id)
                )
            )
        self.head = np.array(heads, np.int32)
        self.tail = np.array(tails)
        self.tails = ContainmentMatcher(pa.array(list(tail_to_id)[1:], itemsets.type))

    def add_up(
        self, batches: Iterable[pa.RecordBatch], x: np.ndarray, loss_fn: Loss
    ) -> np.ndarray:
        """Return the gradient at ``x`` (coefficients and intercept), followed by the total loss."""
        totals = np.zeros(len(x) + 1)
        step = self.tails.step
        n_tails = self.tails.n_itemsets + 1
        for chunk in (
            batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
        ):
            head, label, weight = (
                chunk[name].to_numpy() for name in ("head", "label", "weight")
            )
            baskets, tails = self.tails.pairs(chunk["items"])
            for start, end in pairwise(
                np.flatnonzero(np.diff(head, prepend=-1, append=-1))
            ):
                match_slice = slice(*np.searchsorted(baskets, [start, end]))
                basket = baskets[match_slice] - start
                tail = tails[match_slice] + 1
                active_features = np.flatnonzero(self.head & ~head[start] == 0)
                active_tails = self.tail[active_features]
                tail_coefs = np.bincount(active_tails, x[active_features], n_tails)
                margin = (
                    x[-1]
                    + tail_coefs[0]
                    + np.bincount(basket, tail_coefs[tail], end - start)
                )
                losses, grads = weight[start:end] * loss_fn(margin, label[start:end])
                tail_grads = np.append(
                    grads.sum(), np.bincount(tail, grads[basket], n_tails)[1:]
                )
                totals[active_features] += tail_grads[active_tails]
                totals[-2:] += tail_grads[0], losses.sum()
        return totals


@dataclass(frozen=True)
class ItemsetRegression:
    """Fitted model: the itemsets retained by regularization, their coefficients and the intercept."""

    itemsets: pa.Array
    coefficients: np.ndarray
    intercept: float

    def probability(self, ranks_col: str) -> Column:
        """Return the predicted probability of label 1 for each basket in ``ranks_col``."""
        matcher = ContainmentMatcher(self.itemsets)
        coefficients = self.coefficients
        intercept = self.intercept

        def predict_batch(baskets: pa.Array) -> np.ndarray:
            basket, itemset = matcher.pairs(baskets)
            return _logistic(
                intercept + np.bincount(basket, coefficients[itemset], len(baskets))
            )

        @arrow_udf("double")
        def probability(baskets: pa.Array) -> pa.Array:
            offsets = range(0, len(baskets), matcher.step)
            return pa.array(
                np.concatenate(
                    [predict_batch(baskets[n : n + matcher.step]) for n in offsets]
                )
            )

        return probability(ranks_col)


def fit_regression(
    baskets: DataFrame,
    itemsets: pa.Array,
    regularization: float,
    l1_share: float,
    max_steps: int,
    tol: float,
) -> ItemsetRegression:
    """Fit an elastic-net logistic regression on standardized itemset features.

    ``baskets`` must be rank-encoded, with a 0/1 ``label`` in which both classes occur. Fitting is
    fastest when the lowest ranks belong to the items shared by the most itemsets.
    """
    features = ItemsetFeatures(itemsets)
    partitioned = _partition_by_head(baskets)
    x0 = np.zeros(len(itemsets) + 1)
    counts = _aggregate_loss_and_gradient(
        partitioned, features, x0, lambda margin, label: (label, np.ones(len(margin)))
    )
    n_baskets, n_positive = counts[-2:]
    mean = counts[:-2] / n_baskets
    std = np.sqrt(mean * (1 - mean) * n_baskets / (n_baskets - 1))
    scale = np.divide(1, std, out=np.zeros_like(mean), where=std > 0)
    penalty = np.append(np.full(len(itemsets), regularization), 0.0)

    def to_original_scale(x: np.ndarray) -> np.ndarray:
        coefficients = x[:-1] * scale
        return np.append(coefficients, x[-1] - (coefficients * mean).sum())

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        means = (
            _aggregate_loss_and_gradient(
                partitioned, features, to_original_scale(x), _log_loss
            )
            / n_baskets
        )
        gradient = np.append((means[:-2] - means[-2] * mean) * scale, means[-2])
        l2_grad = (1 - l1_share) * penalty * x
        return means[-1] + (l2_grad * x).sum() / 2, gradient + l2_grad

    x0[-1] = np.log(n_positive / (n_baskets - n_positive))
    fitted = to_original_scale(
        minimize(objective, x0, l1_share * penalty, max_steps, tol)
    )
    nonzero_idx = np.flatnonzero(fitted[:-1])
    return ItemsetRegression(
        itemsets.take(nonzero_idx), fitted[nonzero_idx], fitted[-1]
    )


def _partition_by_head(baskets: DataFrame) -> DataFrame:
    """Collapse duplicate baskets per label and range-partition them, one partition per core.

    A frequent head can span several partitions.
    """
    ranks = F.filter("items", lambda rank: rank < HEAD_RANKS)
    head = aggregate(
        ranks, lit(0), lambda mask, rank: mask + F.pow(2, rank).cast("int")
    )
    distinct = collapse_baskets(baskets, by=["label"]).withColumn("head", head)
    n_cores = baskets.sparkSession.sparkContext.defaultParallelism
    sort_cols = ["head", "items", "label"]
    return materialize(
        distinct.repartitionByRange(n_cores, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    )


def _aggregate_loss_and_gradient(
    baskets: DataFrame, features: ItemsetFeatures, x: np.ndarray, loss_fn: Loss
) -> np.ndarray:
    """Run ``ItemsetFeatures.add_up`` on each partition and sum the results on the driver."""

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = features.add_up(batches, x, loss_fn)
        yield pa.record_batch({"totals": [totals.tobytes()]})

    partial_sums = baskets.mapInArrow(aggregate_partition, "totals binary").collect()
    return sum(np.frombuffer(row["totals"]) for row in partial_sums)


def _log_loss(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margin) - label * margin, _logistic(margin) - label


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
