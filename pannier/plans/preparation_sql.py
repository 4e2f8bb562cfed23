"""DuckDB reference queries for the reports in ``pannier.plans.preparation``."""

from pannier.plans.sql_parts import (
    PROFILES,
    PURCHASES,
    RANKED_ENTRIES,
    basket_set_ctes,
    min_count_subquery,
    space_separated,
)

_MIN_COUNT = min_count_subquery("baskets", 0.002)

BASKET_SETS = f"""
WITH {basket_set_ctes(PURCHASES)}
SELECT basket_id, {space_separated("items")} AS products, len(items)::INT AS n_items,
       (coalesce(len(product_ids), 0) - len(items))::INT AS n_removed
FROM sets
"""

SHOPPER_TRAITS = f"WITH {basket_set_ctes(PROFILES)} SELECT basket AS shopper_id, item AS trait FROM cells"

FREQUENCY_LIST = f"""
WITH {RANKED_ENTRIES} SELECT item AS product_id, occurrences, rank AS item_rank FROM ranks
"""

PRUNED_BASKETS = f"""
WITH {RANKED_ENTRIES}
SELECT basket_id, coalesce(string_agg(item, ' ' ORDER BY rank), '') AS products,
       count(item)::INT AS n_items
FROM baskets LEFT JOIN (SELECT DISTINCT basket_id, item, rank FROM ranked) USING (basket_id)
GROUP BY basket_id
"""

COLLAPSED_BASKETS = f"""
WITH {basket_set_ctes(PURCHASES)},
kept AS (SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY item) >= {_MIN_COUNT}),
pruned AS (
    SELECT coalesce(string_agg(item, ' ' ORDER BY item), '') AS products
    FROM sets LEFT JOIN kept USING (basket) GROUP BY basket
)
SELECT products, count(*) AS weight FROM pruned GROUP BY products
"""

ENCODED_BASKETS = f"""
WITH {RANKED_ENTRIES}
SELECT basket_id, coalesce(string_agg(rank, ' ' ORDER BY rank), '') AS item_ranks
FROM baskets LEFT JOIN ranked USING (basket_id) GROUP BY basket_id
"""

PRODUCT_PREFIXES = f"""
WITH {RANKED_ENTRIES},
prefixes AS (
    SELECT item, string_agg(item, ' ') OVER (
        PARTITION BY basket_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM (SELECT DISTINCT basket_id, item, rank FROM ranked)
)
SELECT item AS product_id, coalesce(earlier, '') AS prefix, count(*) AS weight
FROM prefixes GROUP BY ALL
"""

SHARD_LISTS = f"""
WITH {RANKED_ENTRIES}
SELECT basket_id AS basket, touched.group_id, list(item ORDER BY rank) AS items
FROM (SELECT DISTINCT basket_id, group_id FROM ranked) AS touched JOIN ranked USING (basket_id)
WHERE ranked.group_id <= touched.group_id GROUP BY ALL
"""

SHARDS = f"""
SELECT basket AS basket_id, group_id, {space_separated("items")} AS products FROM ({SHARD_LISTS})
"""

DENSE_CORE = f"""
WITH RECURSIVE {basket_set_ctes(PURCHASES)},
passes(pass, basket, item, n_before) AS (
    SELECT 0, basket, item, -1::BIGINT FROM cells
    UNION ALL
    SELECT pass + 1, basket, item, count(*) OVER () FROM passes
    QUALIFY count(*) OVER () <> n_before AND count(*) OVER (PARTITION BY basket) >= 4
        AND count(*) OVER (PARTITION BY item) >= {_MIN_COUNT}
),
settled AS (SELECT * FROM passes QUALIFY count(*) OVER (PARTITION BY pass) = n_before)
SELECT basket AS basket_id, string_agg(item, ' ' ORDER BY item) AS products
FROM settled GROUP BY basket
"""
