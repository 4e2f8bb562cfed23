"""DuckDB reference queries for the reports in ``pannier.plans.merchandising``."""

from pannier.plans.sql_parts import (
    PURCHASES,
    RECEIPTS,
    basket_set_ctes,
    label,
    mined,
    pair_count_ctes,
)

_PATTERN = f"{label('items')} AS pattern"
_PATTERN_ITEMS = "(SELECT *, unnest(items) AS item FROM patterns)"

WATCHED_SET_SUPPORTS = f"""
WITH {basket_set_ctes(PURCHASES)}
SELECT set_id, len(wanted)::INT AS n_items, count(basket) AS support,
       count(basket) / (SELECT nullif(count(*), 0) FROM sets) AS share
FROM (SELECT set_id, list_distinct(coalesce(product_ids, [])) AS wanted FROM watched_sets)
LEFT JOIN sets ON list_has_all(items, wanted) GROUP BY set_id, wanted
"""

COHESIVE_PRODUCTS = f"""
{mined(PURCHASES, 0.0001)},
singles AS (SELECT item, count(*) AS n FROM cells GROUP BY item)
SELECT {_PATTERN}, support, support / max(n) AS cohesion
FROM {_PATTERN_ITEMS} JOIN singles USING (item) GROUP BY items, support HAVING 10 * support >= 3 * max(n)
"""

AFFORDABLE_BUNDLES = f"""
{mined(RECEIPTS, 0.001)}
SELECT {_PATTERN}, support, sum(price_cents)::BIGINT AS total_cents,
       count(DISTINCT category_id)::INT AS n_categories
FROM {_PATTERN_ITEMS} JOIN products ON product_id = item AND price_cents >= 100
GROUP BY items, support HAVING count(*) = len(items) AND total_cents <= 1500 AND n_categories >= 2
"""

HIGH_REVENUE_PATTERNS = f"""
{mined(RECEIPTS, 0.0001)},
takings AS (
    SELECT DISTINCT scan_id, receipt_id AS basket, product_id AS item,
           greatest(amount_cents, 0) AS cents
    FROM till_scans WHERE product_id IS NOT NULL
)
SELECT {_PATTERN}, count(DISTINCT basket) AS support, sum(cents)::BIGINT AS revenue_cents
FROM (SELECT *, unnest(items) AS item FROM holds WHERE len(items) > 1)
JOIN takings USING (basket, item)
GROUP BY items HAVING 500 * sum(cents) >= (SELECT sum(cents) FROM takings)
"""

_ANCESTOR_CLOSURE = """
WITH RECURSIVE links AS (
    SELECT node, 'c' || parent_id AS ancestor
    FROM (SELECT 'c' || category_id AS node, parent_id FROM categories
          UNION ALL SELECT 'p' || product_id, category_id FROM products)
    WHERE parent_id IN (SELECT category_id FROM categories)
),
lineage AS (
    SELECT * FROM links
    UNION
    SELECT lineage.node, links.ancestor FROM lineage JOIN links ON links.node = lineage.ancestor
)
SELECT * FROM lineage
"""

_RECEIPTS_WITH_ANCESTORS = f"""
SELECT receipt_id AS basket, flatten(list(['p' || product_id, ancestor])) AS items
FROM till_scans LEFT JOIN ({_ANCESTOR_CLOSURE}) ON node = 'p' || product_id GROUP BY ALL
"""

_UNRELATED_ITEM_FILTER = f"""
NOT list_has_any(items, coalesce((
    SELECT list(pair[2])
    FROM (SELECT unnest([[node, ancestor], [ancestor, node]]) AS pair FROM ({_ANCESTOR_CLOSURE}))
    WHERE pair[1] = item AND pair[2] < pair[1]
), []))
"""

CATEGORY_PATTERNS = f"""
{mined(_RECEIPTS_WITH_ANCESTORS, 0.02, extend_if=_UNRELATED_ITEM_FILTER)} SELECT {_PATTERN}, support FROM patterns
"""

RELATED_PRODUCTS = f"""
{pair_count_ctes(PURCHASES)}
SELECT item_a AS product_id,
       (row_number() OVER (PARTITION BY item_a ORDER BY support / n_either DESC, item_b))::INT
           AS place,
       item_b AS related_id, support, support / n_either AS similarity
FROM pairs WHERE support >= 2 QUALIFY place <= 10
"""

RIVAL_PRODUCTS = f"""
{pair_count_ctes(RECEIPTS)},
sold AS (SELECT * FROM singles JOIN products ON product_id = item),
candidates AS (
    SELECT a.item AS item_a, b.item AS item_b, category_id, a.n * b.n AS product,
           (SELECT count(*) FROM sets) AS n
    FROM sold AS a JOIN sold AS b USING (category_id) WHERE a.item < b.item
)
SELECT item_a AS product_a, item_b AS product_b, category_id, coalesce(support, 0) AS support,
       product / n AS expected
FROM candidates LEFT JOIN pairs USING (item_a, item_b)
WHERE product >= 5 * n AND 2 * n * coalesce(support, 0) <= product
"""

PRODUCT_FAMILIES = f"""
{pair_count_ctes(PURCHASES)},
links AS (SELECT item_a, item_b FROM pairs WHERE support >= 5 AND 20 * support >= n_either),
reached(item, origin) AS (
    SELECT item_a, item_a FROM links
    UNION SELECT item_b, origin FROM reached JOIN links ON item_a = item WHERE origin < item_b
)
SELECT item AS product_id, min(origin) AS family_id,
       count(*) OVER (PARTITION BY min(origin)) AS family_size,
       (SELECT count(*) FROM links WHERE item_a = item) AS n_links
FROM reached GROUP BY item
"""
