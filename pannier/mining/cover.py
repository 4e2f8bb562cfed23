"""Greedy maximum coverage: select a few patterns that cover as many purchases as possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    col,
    desc,
    flatten,
    forall,
    lit,
    size,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from pannier.operators.baskets import collapse_baskets
from pannier.operators.items import ItemDictionary
from pannier.operators.matching import ItemsetIndex
from pannier.operators.patterns import label_patterns
from pannier.runtime.frames import create_small_dataframe, ensure_parallelism
from pannier.runtime.scratch import materialize

#: Number of top candidates collected after each pass, per requested pattern.
SHORTLIST_FACTOR = 20


def greedy_cover(baskets: DataFrame, patterns: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` patterns, each time taking the one that covers the most uncovered cells.

    A pattern covers the (basket, item) cells of its items in every basket that contains the whole
    pattern. Ties are broken by ascending label. Returns ``pick_no``, ``items``, ``pattern``,
    ``support`` and the marginal ``gain`` in cells.

    Each pass over the baskets can select several patterns. A gain can only decrease, and only when
    a selected pattern shares an item, so a candidate that outranks all overlapping candidates is
    guaranteed to be selected with its current gain. The result is the same as selecting one pattern
    at a time.
    """
    index = ItemsetIndex(label_patterns(patterns.select("items", "support")))
    dictionary = ItemDictionary.from_baskets(index.itemsets, 1)
    distinct_baskets = ensure_parallelism(
        materialize(collapse_baskets(dictionary.keep_ranked(baskets)))
    )
    picks: list[Row] = []
    while True:
        gains = _compute_marginal_gains(index, distinct_baskets, picks)
        shortlist = gains.orderBy(desc("gain"), "pattern", "items").take(
            SHORTLIST_FACTOR * k
        )
        updated_picks = sorted(
            [*picks, *_select_non_overlapping(shortlist)], key=_candidate_sort_key
        )[:k]
        if updated_picks == picks:
            break
        picks = updated_picks
    schema = StructType([StructField("pick_no", IntegerType()), *gains.schema])
    numbered_picks = [(pick_no, *pick) for pick_no, pick in enumerate(picks, start=1)]
    return create_small_dataframe(baskets.sparkSession, numbered_picks, schema)


def _compute_marginal_gains(
    index: ItemsetIndex, baskets: DataFrame, picks: Sequence[Row]
) -> DataFrame:
    """Return the patterns that would cover additional cells, with their marginal ``gain``."""
    candidates = index.itemsets.withColumn("gain", size("items") * col("support"))
    if picks:
        matching_picks = F.filter(
            lit([pick["items"] for pick in picks]),
            lambda pick: forall(pick, lambda item: array_contains("items", item)),
        )
        lost_gain = F.sum(size(array_intersect("itemset", "covered")) * col("weight"))
        covered_baskets = baskets.withColumn("covered", flatten(matching_picks)).filter(
            size("covered") > 0
        )
        losses = (
            index.match(covered_baskets)
            .groupBy("itemset_id")
            .agg(lost_gain.alias("lost"))
        )
        candidates = candidates.join(losses, "itemset_id", "left").withColumn(
            "gain", col("gain") - coalesce("lost", lit(0))
        )
    return candidates.filter(col("gain") > 0).select(
        "items", "pattern", "support", "gain"
    )


def _select_non_overlapping(shortlist: Sequence[Row]) -> list[Row]:
    """Return the candidates that share no item with any higher-ranked candidate."""
    seen_items: set = set()
    non_overlapping = []
    for candidate in shortlist:
        if seen_items.isdisjoint(candidate["items"]):
            non_overlapping.append(candidate)
        seen_items.update(candidate["items"])
    return non_overlapping


def _candidate_sort_key(pick: Row) -> tuple:
    return -pick["gain"], pick["pattern"], pick["items"]
