"""Balanced partitioning of items into zones, minimizing the number of zones per basket (fanout).

Uses local search on a smoothed fanout objective (Kabiljo et al., "Social Hash Partitioner", 2017).
Each pass computes every item's best zone in Spark and aggregates the proposed moves into a
fixed-size histogram. The driver then accepts the moves that fit within zone capacity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    col,
    get,
    inline,
    lit,
    size,
    when,
)

from pannier.functions.hashing import uniform_hash
from pannier.operators.baskets import collapse_baskets, dedupe_items
from pannier.operators.elements import ElementLookup
from pannier.operators.items import ItemDictionary
from pannier.runtime.frames import create_small_dataframe, ensure_parallelism
from pannier.runtime.scratch import MeasuredTable, materialize, measure

#: For the initial assignment, the N most frequent items get a bucket each; the rest share N more.
N_BUCKETS = 1024

#: Fraction of items that may move per pass, so that co-occurring items do not just swap zones.
MOVABLE_FRACTION = 0.7

#: Proposed moves are ranked by gain per basket, quantized to this many levels.
GAIN_STEPS = 500


def assign_zones(
    baskets: DataFrame,
    n_zones: int,
    max_load: float = 1.1,
    n_passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each ``item`` with its basket count ``n_baskets`` and its 0-based ``zone``.

    A zone's load is the sum of its items' ``n_baskets``, capped at ``max_load`` times the mean.
    Where individual items are too frequent for that, the cap excludes the zone's smallest item.
    """
    if n_zones < 1 or max_load < 1 + 2 * n_zones / N_BUCKETS:
        raise ValueError(
            f"{n_zones} zones cannot be held within {max_load} times the mean load"
        )
    baskets = dedupe_items(baskets.select("items"))
    distinct = ensure_parallelism(materialize(collapse_baskets(baskets)))
    zones, loads = _balanced_initial_assignment(
        ItemDictionary.from_baskets(baskets, 1), n_zones
    )
    capacity = max_load * sum(loads) / n_zones
    for pass_idx in range(n_passes):
        # Anneal the smoothing: early passes reward extra co-located items, the last uses true fanout.
        smoothing = 0.6 * (1 - (pass_idx + 1) / n_passes)
        proposals = measure(
            _propose_moves(distinct, zones, n_zones, smoothing, seed + pass_idx)
        )
        accepted = _accept_moves(proposals.frame, loads, capacity)
        joined = proposals.frame.join(
            broadcast(accepted), ["zone", "wish", "gain"], "left"
        )
        new_zone = when(col("granted"), col("wish")).otherwise(col("zone"))
        zones = proposals.narrowed(
            joined.select("item", "n_baskets", new_zone.alias("zone"))
        )
    return zones.frame


def _balanced_initial_assignment(
    dictionary: ItemDictionary, n_zones: int
) -> tuple[MeasuredTable, list[int]]:
    """Greedily assign item buckets to the least-loaded zone, in descending order of weight."""
    rank = col("rank")
    bucket = when(rank < N_BUCKETS, rank).otherwise(N_BUCKETS + rank % N_BUCKETS)
    items = dictionary.ranks.select("item", "occurrences", bucket)
    items = items.toDF("item", "n_baskets", "bundle")
    loads, assignments = [0] * n_zones, []
    weights = items.groupBy("bundle").sum("n_baskets").collect()
    for bucket_id, weight in sorted(weights, key=lambda row: (-row[1], row[0])):
        zone = loads.index(min(loads))
        loads[zone] += weight
        assignments.append((bucket_id, zone))
    bucket_zones = broadcast(
        create_small_dataframe(items.sparkSession, assignments, "bundle long, zone int")
    )
    return measure(items.join(bucket_zones, "bundle").drop("bundle")), loads


def _propose_moves(
    baskets: DataFrame, zones: MeasuredTable, n_zones: int, smoothing: float, seed: int
) -> DataFrame:
    """Return each item's current ``zone``, lowest-cost zone (``wish``) and ``gain`` from moving.

    An item's cost to a basket is ``smoothing ** k`` in a zone with k of the basket's other items.
    """
    with_zones = ElementLookup(zones).translate(
        baskets.withColumn("zones", col("items")), "zones", "item", "zone"
    )
    counts = [
        size("zones") - size(array_remove("zones", zone)) for zone in range(n_zones)
    ]
    exploded = with_zones.withColumn("counts", array(*counts)).select(
        "weight", "counts", inline(arrays_zip("items", "zones")).alias("item", "zone")
    )

    def compute_cost(zone: int) -> Column:
        n_other_items = col("counts")[zone] - (col("zone") == zone).cast("int")
        # Integer sums do not depend on aggregation order, which keeps the search deterministic.
        return F.sum(
            col("weight") * (GAIN_STEPS * F.pow(smoothing, n_other_items)).cast("long")
        )

    costs = exploded.groupBy("item", "zone").agg(
        F.sum("weight").alias("n_baskets"),
        array(*map(compute_cost, range(n_zones))).alias("costs"),
    )
    gain = ceil((get("costs", "zone") - array_min("costs")) / col("n_baskets"))
    return costs.select(
        "item",
        "n_baskets",
        "zone",
        (array_position("costs", array_min("costs")) - 1).cast("int").alias("wish"),
        when(uniform_hash("item", seed) <= MOVABLE_FRACTION, gain)
        .otherwise(0)
        .alias("gain"),
    )


def _accept_moves(proposals: DataFrame, loads: list[int], capacity: float) -> DataFrame:
    """Accept moves in descending order of gain, up to ``capacity``. Updates ``loads`` in place."""
    histogram = (
        proposals.filter(col("gain") > 0)
        .groupBy("gain", "zone", "wish")
        .sum("n_baskets")
    )
    candidates = sorted(histogram.collect(), reverse=True)
    accepted = set()
    n_accepted = -1
    # A move frees capacity in its source zone, so rejected moves are retried.
    while n_accepted < (n_accepted := len(accepted)):
        for gain, source, target, load in candidates:
            if (gain, source, target) not in accepted and loads[
                target
            ] + load <= capacity:
                accepted.add((gain, source, target))
                loads[source] -= load
                loads[target] += load
    accepted_df = create_small_dataframe(
        proposals.sparkSession, list(accepted), "gain long, zone int, wish int"
    )
    return accepted_df.withColumn("granted", lit(True))
