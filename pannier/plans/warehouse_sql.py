"""DuckDB queries for the reports in ``pannier.plans.warehouse``."""

from pannier.plans.sql_parts import basket_set_ctes, min_count_subquery, label, mined

_SELECT_PATTERNS = f"SELECT {label('items')} AS pattern, support FROM patterns"
_ORDERED_PARTS = "FROM lineitem LEFT JOIN part ON l_partkey = p_partkey GROUP BY ALL"
_BRAND_BASKETS = f"SELECT l_orderkey AS basket, list(p_brand) AS items {_ORDERED_PARTS}"
_SIZE_BASKETS = f"SELECT l_orderkey AS basket, list(p_size) AS items {_ORDERED_PARTS}"
_PART_BASKETS = (
    "SELECT l_orderkey AS basket, list(l_partkey) AS items FROM lineitem GROUP BY ALL"
)
_BRAND_BASKETS_WITH_STATUS = (
    f"SELECT * FROM ({_BRAND_BASKETS}) LEFT JOIN orders ON o_orderkey = basket"
)
_BRAND_MIN_COUNT = min_count_subquery(f"({_BRAND_BASKETS})", 0.003, 1)

_BRAND_SHARDS = f"""
WITH {basket_set_ctes(_BRAND_BASKETS)},
grouped AS (
    SELECT item, (row_number() OVER (ORDER BY count(*) DESC, item) - 1)
                 // ceil(count(*) OVER () / 4)::BIGINT AS group_id
    FROM cells GROUP BY item HAVING count(*) >= {_BRAND_MIN_COUNT}
),
placed AS (SELECT * FROM cells JOIN grouped USING (item))
SELECT basket, touched.group_id, list(item) AS items
FROM (SELECT DISTINCT basket, group_id FROM placed) AS touched JOIN placed USING (basket)
WHERE placed.group_id <= touched.group_id GROUP BY ALL
"""

_USER_DAYS = """
SELECT user_id || '/' || ts::DATE AS basket, list(event_type) AS items
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

_ORDER_ATTRIBUTES = """
SELECT o_orderkey AS basket,
       ['status=' || o_orderstatus, 'priority=' || o_orderpriority, 'year=' || year(o_orderdate),
        'segment=' || c_mktsegment, 'price=' || quartile] AS items
FROM orders LEFT JOIN customer ON o_custkey = c_custkey
LEFT JOIN (
    SELECT o_orderkey,
           1 + 4 * (rank() OVER (ORDER BY o_totalprice) - 1) // count(*) OVER () AS quartile
    FROM orders WHERE NOT isnan(o_totalprice)
) USING (o_orderkey)
"""

BRAND_PATTERNS = f"{mined(_BRAND_BASKETS, 0.003, 1)} {_SELECT_PATTERNS}"
SIZE_PATTERNS = f"{mined(_SIZE_BASKETS, 0.005, 1)} {_SELECT_PATTERNS}"
PART_PATTERNS = f"{mined(_PART_BASKETS, 0, 2)} {_SELECT_PATTERNS}"
DAILY_EVENT_PATTERNS = f"{mined(_USER_DAYS, 0.01, 1)} {_SELECT_PATTERNS}"
ORDER_ATTRIBUTE_PATTERNS = f"{mined(_ORDER_ATTRIBUTES, 0.005)} {_SELECT_PATTERNS}"

BRAND_PATTERNS_BY_STATUS = f"""
{mined(_BRAND_BASKETS_WITH_STATUS, 0, min_count_subquery(f"({_BRAND_BASKETS})", 0.001, 2), segment="o_orderstatus")}
SELECT segment[1] AS status, {label("items")} AS pattern, support FROM patterns
"""

SHARDED_BRAND_PATTERNS = f"""
{mined(_BRAND_SHARDS, 0, _BRAND_MIN_COUNT, segment="group_id")}
SELECT {label("items")} AS pattern, max(support) AS support, count(*) AS n_reports
FROM patterns GROUP BY items
"""
