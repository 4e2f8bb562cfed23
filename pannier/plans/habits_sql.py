"""DuckDB reference queries for the reports in ``pannier.plans.habits``."""

from pannier.plans.sql_parts import (
    PURCHASES,
    min_count_subquery,
    label,
    mined,
    space_separated,
)

_HISTORIES = """
SELECT shopper_id AS basket, flatten(list(product_ids)) AS items
FROM baskets WHERE shopper_id IS NOT NULL GROUP BY ALL
"""

_EVENTS = """
visits AS (SELECT * FROM baskets WHERE shopper_id IS NOT NULL AND bought_at IS NOT NULL),
holders AS (SELECT DISTINCT shopper_id FROM visits),
bought AS (
    SELECT * FROM (SELECT shopper_id, bought_at, unnest(product_ids) AS item FROM visits)
    WHERE item IS NOT NULL
)
"""

SHOPPER_PATTERNS = f"""
{mined(_HISTORIES, 0.02, 10)}
SELECT {label("items")} AS pattern, count(DISTINCT basket) AS support,
       count(DISTINCT basket) FILTER (list_has_all(product_ids, items)) AS same_basket_shoppers
FROM holds JOIN baskets ON shopper_id = basket WHERE len(items) > 1 GROUP BY items
"""

PURCHASE_SEQUENCES = f"""
WITH RECURSIVE {_EVENTS},
followed(shopper_id, steps, done) AS (
    SELECT shopper_id, [item], min(bought_at) FROM bought GROUP BY shopper_id, item
    UNION ALL
    SELECT shopper_id, list_append(steps, item), min(bought_at)
    FROM followed JOIN bought USING (shopper_id) WHERE bought_at > done AND len(steps) < 4
    GROUP BY shopper_id, steps, item
    QUALIFY count(*) OVER (PARTITION BY steps, item) >= {min_count_subquery("holders", 0.01)}
)
SELECT {space_separated("steps")} AS products, len(steps)::INT AS n_steps, count(*) AS support
FROM followed WHERE len(steps) > 1 GROUP BY steps
"""

PRODUCT_FOLLOW_UPS = f"""
WITH {_EVENTS},
firsts AS (
    SELECT shopper_id, item, min(bought_at)::DATE AS day, count(*) OVER (PARTITION BY item) AS n
    FROM bought GROUP BY shopper_id, item
)
SELECT a.item AS first_id, b.item AS next_id, count(*) AS support, count(*) / a.n AS confidence,
       avg(b.day - a.day) AS mean_days
FROM firsts AS a JOIN firsts AS b USING (shopper_id) WHERE b.day - a.day BETWEEN 1 AND 28
GROUP BY a.item, b.item, a.n
HAVING support >= {min_count_subquery("holders", 0.002)} AND 10 * support >= a.n
"""

REPURCHASE_CYCLES = f"""
{mined(PURCHASES, 0.002)},
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY items, shopper_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT holds.items, shopper_id, bought_at::DATE AS day
          FROM holds JOIN sets USING (basket))
    WHERE shopper_id IS NOT NULL AND day IS NOT NULL
)
SELECT {label("items")} AS pattern, support, count(DISTINCT shopper_id) AS n_buyers,
       count(DISTINCT shopper_id) FILTER (gap > 0) AS n_repeaters, avg(gap) AS mean_days
FROM patterns LEFT JOIN gaps USING (items) GROUP BY items, support
"""
