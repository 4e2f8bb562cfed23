"""A long-running mining job that checkpoints each step and resumes after an interruption."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sort_array, xxhash64

from pannier.functions.items import distinct_items
from pannier.functions.ratios import to_exact_decimal
from pannier.mining.growth import RankedBaskets, SearchConstraints, grow
from pannier.mining.itemsets import (
    decode_itemsets,
    frequent_dictionary,
    assign_single_segment,
    validate_num_groups,
)
from pannier.mining.projection import to_conditional_rows
from pannier.operators.items import ItemDictionary
from pannier.operators.thresholds import Threshold
from pannier.sources.stored import StoredTable

logger = logging.getLogger(__name__)


class RestartableMining:
    """Mines ``baskets`` in steps checkpointed under ``base_dir``, then publishes ``patterns``.

    The steps are the item dictionary, the encoded baskets and ``n_parts`` disjoint parts of the
    search space. Checkpoints are keyed by a fingerprint of the data and parameters, so they are
    never reused for a different input or threshold. A step is complete only once it is published.
    """

    def __init__(
        self, baskets: DataFrame, threshold: Threshold, base_dir: str, n_parts: int = 4
    ) -> None:
        validate_num_groups(n_parts)
        self.spark = baskets.sparkSession
        self.patterns = StoredTable(self.spark, f"{base_dir}/patterns")
        n_baskets, checksum = _content_checksum(baskets)
        min_count = threshold.min_count(n_baskets)
        run_key = f"{n_baskets}:{checksum}:{min_count}:{n_parts}"
        self.fingerprint = hashlib.sha256(run_key.encode()).hexdigest()[:32]
        self._work = f"{base_dir}/work/{self.fingerprint}"
        self._rows = assign_single_segment(
            baskets.select("items", lit(1).alias("support")), min_count
        )
        self._parts = [f"part-{index}" for index in range(n_parts)]

    def run(self, max_steps: int | None = None) -> list[str]:
        """Run up to ``max_steps`` pending steps and return their names.

        The pattern table is published once all steps are complete.
        """
        steps: dict[str, Callable[[], DataFrame]] = {
            "dictionary": lambda: frequent_dictionary(self._rows).ranks,
            "encoded": lambda: to_conditional_rows(
                self._dictionary.to_ranks(self._rows), ["support"]
            ),
            **{
                name: partial(self._mine_part, index)
                for index, name in enumerate(self._parts)
            },
        }
        pending = [name for name in steps if not self._step(name).exists()]
        steps_to_run = pending[:max_steps]
        logger.info("reusing %d of %d steps", len(steps) - len(pending), len(steps))
        for name in steps_to_run:
            self._step(name).replace(steps[name]())
        if steps_to_run == pending and not self.is_published():
            self._publish()
        return steps_to_run

    def is_published(self) -> bool:
        """Check whether ``patterns`` contains the result for this input and threshold."""
        return self.patterns.notes().get("fingerprint") == self.fingerprint

    def _step(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self._work}/{name}")

    @cached_property
    def _dictionary(self) -> ItemDictionary:
        return ItemDictionary.from_ranks(self._step("dictionary").read())

    @cached_property
    def _encoded(self) -> RankedBaskets:
        return RankedBaskets.from_stored(self._step("encoded").read())

    def _mine_part(self, index: int) -> DataFrame:
        """Mine the itemsets whose rarest item is assigned to this part, round-robin by rank."""
        return grow(
            self._encoded,
            SearchConstraints(),
            roots=col("prefix")[0] % len(self._parts) == index,
        )

    def _publish(self) -> None:
        mined = reduce(
            DataFrame.unionByName, (self._step(name).read() for name in self._parts)
        )
        itemsets = decode_itemsets(mined, self._dictionary, min_size=2).select(
            "items", "support"
        )
        self.patterns.replace(itemsets, notes={"fingerprint": self.fingerprint})


def _content_checksum(baskets: DataFrame) -> tuple[int, int]:
    """Return the basket count and a checksum that is independent of row and item order."""
    items = sort_array(distinct_items("items"))
    n_baskets, checksum = baskets.agg(
        count("*"), F.sum(to_exact_decimal(xxhash64(items)))
    ).first()
    return n_baskets, int(checksum or 0)
