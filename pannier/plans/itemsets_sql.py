"""DuckDB reference queries for the reports in ``pannier.plans.itemsets``."""

from pannier.plans.preparation_sql import SHARD_LISTS
from pannier.plans.sql_parts import (
    POSTS,
    PROFILES,
    PURCHASES,
    RECEIPTS,
    min_count_subquery,
    label,
    mined,
)

_PATTERN = f"{label('items')} AS pattern"
_SELECT_WITH_SIZE = f"SELECT {_PATTERN}, len(items)::INT AS n_items, support"

TRAIT_PATTERNS = f"{mined(PROFILES, 0.1)} {_SELECT_WITH_SIZE} FROM patterns"

SHORT_TRAIT_PATTERNS = f"""
{mined(PROFILES, 0.0002, extend_if="len(items) < 3")} {_SELECT_WITH_SIZE} FROM patterns
"""

RECEIPT_PATTERNS = f"""
{mined(RECEIPTS, 0.002)} {_SELECT_WITH_SIZE}, support / n AS share FROM patterns JOIN bars USING (segment)
"""

DEEP_PURCHASE_PATTERNS = f"{mined(PURCHASES, 0.001)} {_SELECT_WITH_SIZE} FROM patterns"

MERGED_SHARD_PATTERNS = f"""
{mined(SHARD_LISTS, 0, min_count_subquery("baskets", 0.002), segment="group_id")}
SELECT {_PATTERN}, max(support) AS support, min(support) AS least_support, count(*) AS n_reports
FROM patterns GROUP BY items
"""

WATCHED_SET_EXTENSIONS = f"""
{mined(PURCHASES, 0.001)}
SELECT set_id, {label("patterns.items")} AS pattern, patterns.support,
       anchor.support AS anchor_support
FROM watched_sets
JOIN frequent AS anchor ON anchor.items = list_sort(list_distinct(product_ids))
JOIN patterns ON list_has_all(patterns.items, anchor.items) AND patterns.items <> anchor.items
"""

OUTLET_PATTERNS = f"""
{mined(PURCHASES, 0, min_count_subquery("baskets", 0.0002, 3), segment="outlet_id")}
SELECT segment[1] AS outlet_id, {_PATTERN}, support FROM patterns
"""

PURCHASE_PATTERNS = (
    f"{mined(PURCHASES, 0.002)} SELECT {_PATTERN}, support FROM patterns"
)

TAG_PATTERNS = f"{mined(POSTS, 0.002)} SELECT {_PATTERN}, support FROM patterns"

TAG_PATTERN_COUNT = f"{mined(POSTS, 0.002)} SELECT count(*) AS n_patterns FROM patterns"
