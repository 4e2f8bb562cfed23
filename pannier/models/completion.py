"""Basket completion from item co-occurrence, including baskets that match no frequent rule."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
)

from pannier.mining.pairs import symmetrize_pairs, frequent_pairs
from pannier.operators.baskets import dedupe_items
from pannier.operators.items import ItemDictionary
from pannier.operators.joins import join_lookup
from pannier.operators.ordering import top_per_group
from pannier.runtime.scratch import MeasuredTable, measure

#: Votes are stored as fixed-point integers so that sums do not depend on aggregation order.
VOTE_SCALE_FACTOR = 1_000_000


@dataclass(frozen=True)
class CompletionModel:
    """Item-to-item recommender that scores candidates by summing votes from a basket's items.

    ``votes`` holds the score (``vote``) of each pair of ranks ``item`` and ``related``. Ranks are
    ordered by popularity, so they also break ties and backfill when too few candidates are scored.
    """

    dictionary: ItemDictionary
    votes: MeasuredTable

    def complete(self, baskets: DataFrame, id_col: str, k: int) -> DataFrame:
        """Return the top ``k`` known items missing from each basket, with a 1-based ``place``."""
        encoded = self.dictionary.to_ranks(
            dedupe_items(baskets.select(id_col, "items"))
        )
        # Repartition by basket first so the many votes are summed and ranked without a shuffle.
        n_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        encoded = encoded.repartition(n_partitions, id_col)
        exploded = encoded.withColumn("item", explode_outer("items"))
        scores = (
            join_lookup(exploded, self.votes, ["item"])
            .filter(~array_contains("items", col("related")))
            .groupBy(id_col, "related")
            .agg(F.sum("vote").alias("vote"))
        )
        ordered_items = sort_array(collect_list(struct("place", "related")))["related"]
        top_k = top_per_group(scores, [id_col], [desc("vote"), "related"], k)
        candidates = top_k.groupBy(id_col).agg(ordered_items.alias("voted"))
        popular_items = array_except(sequence(lit(0), size("items") + k), "items")
        ranking = array_union(coalesce("voted", array()), popular_items)
        recommendations = encoded.join(candidates, id_col, "left").withColumn(
            "items", F.slice(ranking, 1, k)
        )
        return (
            self.dictionary.to_items(recommendations)
            .select(id_col, posexplode("items").alias("place", "item"))
            .withColumn("place", col("place") + 1)
        )


def train_completion(
    baskets: DataFrame,
    min_count: int = 2,
    shrinkage: int = 20,
    min_vote: Fraction = Fraction(1, 25),
) -> CompletionModel:
    """Train a completion model on item pairs that occur in at least ``min_count`` baskets.

    An item's vote for another is the fraction of its baskets that contain both, with
    ``shrinkage`` added to the denominator to down-weight rare items. Votes below ``min_vote``
    are dropped in favour of the popularity fallback.
    """
    baskets = dedupe_items(baskets.select("items"))
    dictionary = ItemDictionary.from_baskets(baskets, 1)
    vote = col("support") / (col("n_item") + shrinkage)
    votes = (
        symmetrize_pairs(frequent_pairs(baskets, min_count, rarest_share=min_vote))
        .filter(vote >= float(min_vote))
        .select(
            "item", "related", (vote * VOTE_SCALE_FACTOR).cast("long").alias("vote")
        )
    )
    for side in ("item", "related"):
        ranks = dictionary.table.narrowed(
            dictionary.ranks.selectExpr(f"item AS {side}", "rank")
        )
        votes = (
            join_lookup(votes, ranks, [side]).withColumn(side, col("rank")).drop("rank")
        )
    return CompletionModel(dictionary, measure(votes.select("item", "related", "vote")))


def hold_out_last_item(baskets: DataFrame) -> DataFrame:
    """Return baskets with two or more distinct items, with the last item moved to ``hidden``."""
    last_item = try_element_at(array_compact("items"), lit(-1))
    holdout = dedupe_items(baskets.withColumn("hidden", last_item)).filter(
        size("items") > 1
    )
    return holdout.withColumn("items", array_remove("items", col("hidden")))
