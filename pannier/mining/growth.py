"""Pattern-growth mining implemented as a loop of Spark jobs.

Each pass aggregates the conditional baskets by itemset, producing the frequent itemsets of one size
and the exact size of each group. Light groups, which fit in a single task, are shuffled once and
mined locally. Heavy groups stay distributed: items that cannot extend the itemset are pruned, the
resulting duplicate rows are merged, and the next pass projects them by one more item. As a result,
no task ever receives a group of unchecked size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    when,
    xxhash64,
)

from pannier.functions.ratios import ceil_fraction
from pannier.mining.finish import GroupFinisher
from pannier.mining.projection import (
    merge_duplicate_rows,
    project,
    project_long_baskets,
)
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import broadcast_if_small, join_lookup
from pannier.runtime.scratch import MeasuredTable, materialize, measure
from pannier.runtime.settings import LONG_BASKET_ITEMS, TASK_CELLS

ITEMSET_KEY = ["segment", "prefix"]

#: Target number of cells (item entries) per shuffle partition, streamed one group at a time.
CELLS_PER_PARTITION = 8_000_000
MAX_PARTITIONS = 200_000


@dataclass(frozen=True)
class RankedBaskets:
    """The conditional ``rows`` of the empty itemset, with upper bounds on their size.

    ``giants`` holds additional baskets too large for a single row; see ``project_long_baskets``.
    """

    rows: DataFrame
    n_cells: int
    longest: int
    giants: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        dictionary: ItemDictionary,
        giants: DataFrame | None = None,
    ) -> RankedBaskets:
        """Derive the size bounds from the statistics collected by ``frequent_dictionary``."""
        stats = dictionary.table.figures
        return cls(
            rows, stats["n_cells"], min(stats["longest"], dictionary.n_items), giants
        )

    @classmethod
    def from_stored(cls, rows: DataFrame) -> RankedBaskets:
        """Compute the size bounds by scanning ``rows``."""
        n_cells, max_length = rows.agg(
            F.sum(F.size("rest")), F.max(F.size("rest"))
        ).first()
        return cls(rows, n_cells or 0, max_length or 0)


@dataclass(frozen=True)
class SearchConstraints:
    """Search constraints in addition to the minimum support count; see ``frequent_itemsets``.

    An itemset's support must be at least ``root_share`` of the support of its root, the item with
    the highest rank. ``apart`` lists mutually exclusive rank pairs, with ``item > other``. If
    ``budget`` is set, each rank modulo ``budget + 1`` is the item's cost, and an itemset's total
    cost must not exceed the budget.

    With ``absorb``, a perfect extension (an item present in every basket of a prefix) is emitted
    once, flagged as ``absorbed``, and excluded from the search below that prefix. ``look_ahead``
    does the same for all remaining items if they are jointly frequent, using their joint support.
    """

    max_size: int | None = None
    least_totals: dict[str, int] = field(default_factory=dict)
    root_share: Fraction = Fraction(0)
    apart: MeasuredTable | None = None
    num_groups: int | None = None
    budget: int | None = None
    absorb: bool = False
    look_ahead: bool = False

    @property
    def sums(self) -> list[str]:
        """Names of the columns summed over the baskets containing an itemset."""
        return ["support", *self.least_totals]


def grow(
    baskets: RankedBaskets, search: SearchConstraints, roots: Column | None = None
) -> DataFrame:
    """Return all frequent itemsets, including singletons, as ``segment``, ``prefix`` and sums.

    A prefix starts with its highest rank. ``roots`` is an optional predicate on that first element
    that restricts the search to a subset of the itemsets.
    """
    # Groups can only be mined locally if the excluded pairs are small enough to broadcast.
    can_mine_locally = search.apart is None or search.apart.is_small
    max_task_cells = TASK_CELLS.of(baskets.rows.sparkSession) if can_mine_locally else 0
    conditional = _project_single_items(
        baskets, search.sums, is_read_again=baskets.n_cells > max_task_cells
    )
    if roots is not None:
        conditional = conditional.where(roots)
    batches = _grow_by_size(conditional, baskets.n_cells, max_task_cells, search)
    columns = [*ITEMSET_KEY, *search.sums, "absorbed"]
    itemsets = reduce(DataFrame.union, (batch.select(columns) for batch in batches))
    return itemsets if search.absorb else itemsets.drop("absorbed")


def _project_single_items(
    baskets: RankedBaskets, sums: list[str], is_read_again: bool
) -> DataFrame:
    """Build each item's conditional rows, choosing the projection by maximum basket length."""
    length_threshold = LONG_BASKET_ITEMS.of(baskets.rows.sparkSession)
    if baskets.giants is not None or baskets.longest > length_threshold:
        return project_long_baskets(
            materialize(baskets.rows), sums, length_threshold, baskets.giants
        )
    return project(materialize(baskets.rows) if is_read_again else baskets.rows, sums)


def _grow_by_size(
    conditional: DataFrame, n_cells: int, max_task_cells: int, search: SearchConstraints
) -> Iterator[DataFrame]:
    """Yield itemsets in batches. ``n_cells`` bounds the size of every group in ``conditional``."""
    is_light = col("group_cells") <= max_task_cells
    for size in itertools.count(1):
        if 0 < n_cells <= max_task_cells:
            yield _finish(conditional, n_cells, search)
            return
        if size == search.max_size:
            yield _find_frequent_groups(conditional, search, size)
            return

        groups = measure(
            _find_frequent_groups(conditional, search, size),
            light_cells=F.sum(when(is_light, col("group_cells"))),
            n_heavy=F.sum((~is_light).cast("long")),
        )
        group_lookup = groups.narrowed(groups.frame.drop(*search.sums, "absorbed"))
        rows = join_lookup(
            conditional.drop("min_count"), group_lookup, ITEMSET_KEY, load="group_cells"
        )
        yield groups.frame.where(~is_light)
        if groups.figures["light_cells"]:
            yield _finish(rows.where(is_light), groups.figures["light_cells"], search)
        if not groups.figures["n_heavy"]:
            return

        heavy_rows = rows.where(~is_light & (col("cells") > 1))
        # The final level is only counted, so pruning for it is not worth the cost.
        if size + 1 != search.max_size:
            heavy_rows, n_cells = yield from _prune_infrequent_items(
                heavy_rows, groups, search, size
            )
        conditional = project(heavy_rows, search.sums)


def _find_frequent_groups(
    conditional: DataFrame, search: SearchConstraints, size: int
) -> DataFrame:
    """Return one row per frequent prefix of ``size`` items, with its sums and ``group_cells``."""
    groups = (
        conditional.groupBy(*ITEMSET_KEY, "min_count")
        .agg(
            F.sum("cells").alias("group_cells"),
            *(F.sum(c).alias(c) for c in search.sums),
        )
        .where(col("support") >= col("min_count"))
        .withColumn("absorbed", lit(False))
    )
    for name, min_total in search.least_totals.items():
        groups = groups.where(col(name) >= min_total)
    if (budget := search.budget) is not None:
        cost = aggregate(
            "prefix", lit(0).cast("long"), lambda acc, rank: acc + rank % (budget + 1)
        )
        groups = groups.where(cost <= budget)
    if size == 1:
        root_min_count = ceil_fraction("support", search.root_share)
        return groups.withColumn("min_count", greatest("min_count", root_min_count))
    if search.apart is None:
        return groups
    is_excluded_pair = F.slice("prefix", -2, 2) == array("item", "other")
    return groups.join(broadcast_if_small(search.apart), is_excluded_pair, "anti")


def _prune_infrequent_items(
    rows: DataFrame, groups: MeasuredTable, search: SearchConstraints, size: int
) -> Generator[DataFrame, None, tuple[DataFrame, int]]:
    """Drop items that are not frequent extensions of a row's prefix, then merge duplicate rows.

    A prefix has few frequent extensions, so most of its rows merge before the shuffle. Yields the
    absorbed extensions and returns the pruned rows with an upper bound on their cell count.
    """
    children = _find_frequent_groups(project(rows, search.sums), search, size + 1)
    children = children.withColumn("stem", F.slice("prefix", 1, size))
    if search.absorb:
        parents = groups.frame.select(*ITEMSET_KEY, "support").toDF(
            "segment", "stem", "of_stem"
        )
        with_parent_support = join_lookup(
            children, groups.narrowed(parents), ["segment", "stem"]
        )
        is_perfect_extension = col("support") == col("of_stem")
        children = materialize(
            with_parent_support.withColumn("absorbed", is_perfect_extension)
        )
        yield children.where("absorbed")
    extensions = measure(
        children.where(~col("absorbed"))
        .groupBy("segment", "stem")
        .agg(sort_array(collect_list(col("prefix")[size])), F.sum("group_cells"))
        .toDF(*ITEMSET_KEY, "extensions", "load")
    )
    with_extensions = join_lookup(rows, extensions, ITEMSET_KEY, load="load")
    filtered = with_extensions.withColumn("rest", array_intersect("extensions", "rest"))
    pruned = measure(
        merge_duplicate_rows(filtered, search.sums), n_cells=F.sum(F.size("rest"))
    )
    rows = pruned.frame
    if search.look_ahead:
        frequent = rows.where(col("support") >= col("min_count"))
        all_extensions = extensions.frame.withColumnRenamed("extensions", "rest")
        jointly_frequent = measure(
            frequent.join(all_extensions, [*ITEMSET_KEY, "rest"], "semi")
        )
        yield project(jointly_frequent.frame, search.sums).withColumn(
            "absorbed", lit(True)
        )
        rows = join_lookup(rows, jointly_frequent, ITEMSET_KEY, "anti")
    return rows, pruned.figures["n_cells"]


def _finish(rows: DataFrame, n_cells: int, search: SearchConstraints) -> DataFrame:
    """Shuffle each group to one task, which emits its itemset and all frequent extensions."""
    sc = rows.sparkSession.sparkContext
    excluded_pairs = None
    if search.apart is not None and search.apart.n_rows:
        excluded_pairs = sc.broadcast(
            pd.MultiIndex.from_frame(search.apart.frame.toPandas())
        )
    constraints = (
        search.max_size,
        search.least_totals,
        search.root_share,
        excluded_pairs,
        search.budget,
    )
    finisher = GroupFinisher(*constraints, search.absorb, search.look_ahead)
    partitions_by_size = min(MAX_PARTITIONS, math.ceil(n_cells / CELLS_PER_PARTITION))
    group_hash = xxhash64(*ITEMSET_KEY).alias("group")
    schema = [
        "segment long",
        "prefix array<long>",
        *(f"`{name}` long" for name in search.sums),
    ]
    return (
        rows.select(group_hash, *ITEMSET_KEY, "min_count", "rest", *search.sums)
        .repartition(
            max(partitions_by_size, search.num_groups or sc.defaultParallelism), "group"
        )
        .sortWithinPartitions("group")
        .mapInArrow(finisher, ", ".join([*schema, "absorbed boolean"]))
    )
