"""DuckDB queries for the reports in ``pannier.plans.summaries``."""

from pannier.plans.sql_parts import (
    POSTS,
    PROFILES,
    PURCHASES,
    label,
    mined,
    pair_count_ctes,
    utf16_key,
)

_SELECT_WITH_SIZE = (
    f"SELECT {label('items')} AS pattern, len(items)::INT AS n_items, support"
)

_SUBSETS = """
subsets AS (
    SELECT list_filter(items, lambda x: x <> item) AS items, support
    FROM (SELECT *, unnest(items) AS item FROM patterns)
)
"""

CLOSED_TRAIT_PATTERNS = f"""
{mined(PROFILES, 0.05)}, {_SUBSETS} {_SELECT_WITH_SIZE} FROM patterns ANTI JOIN subsets USING (items, support)
"""

MAXIMAL_TRAIT_PATTERNS = f"""
{mined(PROFILES, 0.02)}, {_SUBSETS} {_SELECT_WITH_SIZE} FROM patterns ANTI JOIN subsets USING (items)
"""

TRAIT_GENERATORS = f"""
{mined(PROFILES, 0.05)},
redundant AS (
    SELECT whole.items FROM (SELECT *, unnest(items) AS item FROM patterns) AS whole
    JOIN frequent AS part
      ON part.items = list_filter(whole.items, lambda x: x <> item) AND part.support = whole.support
)
{_SELECT_WITH_SIZE} FROM frequent ANTI JOIN redundant USING (items) WHERE support < (SELECT n FROM bars)
"""

_SUPPORT_OF_500TH_PAIR = f"""
({pair_count_ctes(PURCHASES)}
 SELECT support FROM pairs WHERE item_a < item_b ORDER BY support DESC LIMIT 1 OFFSET 499)
"""

TOP_PURCHASE_PATTERNS = f"""
{mined(PURCHASES, 0, f"coalesce({_SUPPORT_OF_500TH_PAIR}, 1)")}
SELECT (row_number() OVER (ORDER BY support DESC, n_items, pattern))::INT AS place, pattern, support
FROM ({_SELECT_WITH_SIZE} FROM patterns) QUALIFY place <= 500
"""

TOP_PATTERNS_PER_TAG = f"""
{mined(POSTS, 0.0005)}
SELECT item,
       (row_number() OVER (PARTITION BY item ORDER BY support DESC, {utf16_key("pattern")}))::INT
           AS place,
       pattern, support
FROM (SELECT unnest(items) AS item, {label("items")} AS pattern, support FROM patterns)
QUALIFY place <= 5
"""

THRESHOLD_SWEEP = f"""
{mined(PURCHASES, 0.005, 1)},
levels AS (
    SELECT threshold, n_baskets,
           greatest(1, floor(n_baskets * threshold::DOUBLE))::BIGINT AS min_count
    FROM (
        SELECT unnest(['0.005', '0.01', '0.02', '0.05', '0.1', '0.5']) AS threshold,
               (SELECT count(*) FROM baskets) AS n_baskets
    )
)
SELECT levels.*, count(*) FILTER (len(items) = 1) AS n_frequent_items,
       count(*) FILTER (len(items) > 1) AS n_patterns,
       coalesce(max(len(items)) FILTER (len(items) > 1), 0)::INT AS max_size
FROM levels LEFT JOIN frequent ON support >= min_count GROUP BY ALL
"""

NEGATIVE_BORDER = f"""
{mined(PURCHASES, 0.005)},
candidates AS (
    SELECT list_sort(list_concat(part.items, single.items)) AS items
    FROM frequent AS part JOIN frequent AS single
      ON len(single.items) = 1 AND NOT list_has_any(part.items, single.items)
    GROUP BY ALL HAVING count(*) = max(len(part.items)) + 1
),
seen AS (
    SELECT list_append(items, item) AS items, count(*) AS n
    FROM holds JOIN kept USING (basket) WHERE item > holds.items[-1] GROUP BY ALL
)
{_SELECT_WITH_SIZE} FROM (
    SELECT items, coalesce(n, 0) AS support
    FROM candidates ANTI JOIN frequent USING (items) LEFT JOIN seen USING (items)
)
"""
