"""Build a persisted pattern table from raw point-of-sale scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pannier.mining.itemsets import frequent_itemsets
from pannier.operators.baskets import group_into_baskets
from pannier.operators.thresholds import Threshold
from pannier.sources.stored import StoredTable


def mine_scans(scans: DataFrame, threshold: Threshold, output: str) -> DataFrame:
    """Group scans into baskets by receipt, mine them, and return the persisted patterns.

    Overwrites three tables under ``output``: ``quarantine`` (deduplicated scans with a null
    ``product_id``), ``baskets`` (one per receipt, empty if it has no valid scans) and ``patterns``
    (``items``, ``support`` and ``share``).
    """
    quarantine, baskets, patterns = (
        StoredTable(scans.sparkSession, f"{output}/{name}")
        for name in ("quarantine", "baskets", "patterns")
    )
    quarantine.replace(
        scans.filter(col("product_id").isNull()).dropDuplicates(["scan_id"])
    )
    baskets.replace(group_into_baskets(scans, ["receipt_id"], "product_id"))
    receipts = baskets.read()
    n_receipts = receipts.count()
    itemsets = frequent_itemsets(receipts, threshold.min_count(n_receipts))
    patterns.replace(itemsets.withColumn("share", col("support") / n_receipts))
    return patterns.read()
