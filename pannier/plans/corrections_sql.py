"""DuckDB reference queries for the reports in ``pannier.plans.corrections``."""

from pannier.plans.sql_parts import (
    CORRECTED_BASKETS,
    basket_set_ctes,
    label,
    mined,
    space_separated,
)

_OLD_AND_NEW_BASKETS = f"""
SELECT basket_id AS basket, product_ids AS items, 'old' AS state FROM baskets
UNION ALL SELECT basket, items, 'new' FROM ({CORRECTED_BASKETS})
"""

BASKETS_AFTER_CHANGES = f"""
WITH {basket_set_ctes(CORRECTED_BASKETS)}
SELECT basket AS basket_id, {space_separated("items")} AS products, change_id FROM sets
"""

PATTERN_CHANGES = f"""
{mined(_OLD_AND_NEW_BASKETS, 0.002, segment="state")}
SELECT {label("items")} AS pattern,
       max(support) FILTER (segment = ['old']) AS old_support,
       max(support) FILTER (segment = ['new']) AS new_support,
       CASE WHEN old_support IS NULL THEN 'insert' WHEN new_support IS NULL THEN 'delete'
            WHEN old_support <> new_support THEN 'update' ELSE 'same' END AS change_kind
FROM patterns GROUP BY items
"""

STALE_PATTERN_FINDINGS = f"""
{mined(_OLD_AND_NEW_BASKETS, 0.005, segment="state")},
stale AS (SELECT items, support AS stored_support FROM patterns WHERE segment = ['old']),
fresh AS (SELECT items, support FROM patterns WHERE segment = ['new']),
absent AS (SELECT * FROM fresh ANTI JOIN stale USING (items)),
findings AS (
    SELECT *, 'miscounted' AS finding FROM stale JOIN fresh USING (items)
    WHERE stored_support <> support
    UNION ALL
    SELECT stale.*, count(basket), 'infrequent' FROM stale ANTI JOIN fresh USING (items)
    LEFT JOIN sets ON state = 'new' AND list_has_all(sets.items, stale.items) GROUP BY ALL
    UNION ALL
    SELECT items, NULL, support, 'missing' FROM absent ANTI JOIN absent AS smaller
      ON list_has_all(absent.items, smaller.items) AND absent.items <> smaller.items
)
SELECT {label("items")} AS pattern, stored_support, support, finding FROM findings
"""
