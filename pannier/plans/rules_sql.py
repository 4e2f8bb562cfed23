"""DuckDB reference queries for the reports in ``pannier.plans.rules``."""

from pannier.plans.sql_parts import ITEM_RULES, PURCHASES, label, mined

_FREQUENT = mined(PURCHASES, 0.002)
_N_BASKETS = "(SELECT count(*) FROM baskets)"

PURCHASE_RULES = f"""
{_FREQUENT}
SELECT {label("body.items")} AS antecedent, {label("head.items")} AS consequent, whole.support,
       whole.support / body.support AS confidence, confidence * {_N_BASKETS} / head.support AS lift
FROM patterns AS whole
JOIN frequent AS body ON list_has_all(whole.items, body.items) AND 2 * whole.support >= body.support
JOIN frequent AS head
  ON head.items = list_filter(whole.items, lambda x: NOT list_contains(body.items, x))
"""

PRODUCTIVE_RULES = f"""
{_FREQUENT}, {ITEM_RULES},
versions AS (
    SELECT antecedent AS simpler, item, support AS joint, antecedent_support AS base FROM rules
    UNION ALL SELECT [], items[1], support, {_N_BASKETS} FROM frequent WHERE len(items) = 1
)
SELECT {label("rules.antecedent")} AS antecedent, item AS product_id, support, confidence,
       max(joint / base) AS best_simpler
FROM rules JOIN versions USING (item)
WHERE confidence >= 0.5 AND list_has_all(rules.antecedent, simpler) AND simpler <> rules.antecedent
GROUP BY ALL HAVING bool_and(20 * support * base >= 21 * joint * antecedent_support)
"""

RECOMMENDATIONS = f"""
{_FREQUENT}, {ITEM_RULES}
SELECT basket AS basket_id,
       (row_number() OVER (PARTITION BY basket ORDER BY max(confidence) DESC, item))::INT AS place,
       item AS product_id, max(confidence) AS confidence
FROM holds JOIN rules ON antecedent = items AND confidence >= 0.5
ANTI JOIN cells USING (basket, item)
GROUP BY basket, item QUALIFY place <= 3
"""

RULE_HOLDOUT = f"""
{mined(f"{PURCHASES} WHERE bought_at < '2024-03-01'", 0.002)}, {ITEM_RULES},
cases AS (
    SELECT basket_id, hidden, list_filter(ids, lambda x: x <> hidden) AS visible
    FROM (
        SELECT basket_id, list_distinct(product_ids) AS ids, unnest(ids) AS hidden
        FROM baskets WHERE bought_at >= '2024-03-01' AND len(list_distinct(product_ids)) > 1
    )
),
suggestions AS (
    SELECT item = hidden AS hit, max(100 * support // antecedent_support) AS best_pct
    FROM (SELECT *, unnest(visible) AS shown FROM cases) JOIN rules ON antecedent[1] = shown
    WHERE list_has_all(visible, antecedent) AND NOT list_contains(visible, item)
    GROUP BY basket_id, hidden, item
)
SELECT *, n_hits / nullif(n_suggested, 0) AS hit_precision,
       n_hits / nullif(n_cases, 0) AS hit_recall
FROM (
    SELECT level_pct, (SELECT count(*) FROM cases) AS n_cases, count(hit) AS n_suggested,
           count(*) FILTER (hit) AS n_hits
    FROM (SELECT unnest([10, 30, 50, 70, 90]) AS level_pct)
    LEFT JOIN suggestions ON best_pct >= level_pct GROUP BY level_pct
)
"""

BASKET_COVERAGE = f"""
{_FREQUENT},
held AS (
    SELECT basket, count(*) AS n, len(list_distinct(flatten(list(items)))) AS n_explained,
           sum(support) / (SELECT sum(support) FROM patterns) AS share
    FROM holds JOIN patterns USING (items) GROUP BY basket
)
SELECT basket_id, coalesce(n, 0) AS n_patterns,
       (len(items) - coalesce(n_explained, 0))::INT AS n_unexplained,
       coalesce(share, 0) AS typicality
FROM sets LEFT JOIN held USING (basket)
"""
