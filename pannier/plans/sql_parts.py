"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL enumerates every occurrence of every frequent itemset level by level. This is only practical
for small tables, but it shares no logic with the miner, so it serves as an independent reference.
"""

from __future__ import annotations

PURCHASES = "SELECT basket_id AS basket, product_ids AS items, * FROM baskets"
PROFILES = "SELECT shopper_id AS basket, traits AS items, lapsed FROM shoppers"
RECEIPTS = "SELECT receipt_id AS basket, list(product_id) AS items FROM till_scans GROUP BY ALL"

POSTS = """
SELECT line_id AS basket, file_name,
       list_filter(string_split(line, ','), lambda piece: piece <> '') AS items
FROM tag_lines
"""

TAG_TOKENS = """
SELECT line_id,
       CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []
            ELSE string_split(rtrim(line, ','), ',') END AS tokens
FROM tag_lines
"""

ID_LINES = r"""
SELECT *, CASE WHEN bad_token IS NULL THEN TRY_CAST(tokens AS BIGINT[]) END AS ids
FROM (
    SELECT *, list_filter(tokens, lambda token:
        NOT regexp_full_match(token, '[+-]?[0-9]+') OR TRY_CAST(token AS BIGINT) IS NULL
    )[1] AS bad_token
    FROM (SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens FROM id_lines)
)
"""

CORRECTED_BASKETS = """
SELECT basket_id AS basket, change_id,
       CASE WHEN kind = 'put' THEN winners.product_ids ELSE baskets.product_ids END AS items
FROM baskets FULL JOIN (
    SELECT * FROM basket_changes WHERE kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY changed_at DESC, change_id DESC) = 1
) AS winners USING (basket_id)
WHERE kind IS DISTINCT FROM 'delete'
"""

RANKED_ENTRIES = """
entries AS (
    SELECT basket_id, unnest(product_ids) AS item, generate_subscripts(product_ids, 1) AS position
    FROM baskets
),
ranks AS (
    SELECT item, count(*) AS occurrences,
           row_number() OVER (ORDER BY count(*) DESC, item) - 1 AS rank
    FROM entries WHERE item IS NOT NULL GROUP BY item
    HAVING count(*) >= (SELECT greatest(5, floor(count(*) * 0.002::DOUBLE)) FROM baskets)
),
ranked AS (
    SELECT *, rank // (SELECT ceil(count(*) / 8)::BIGINT FROM ranks) AS group_id
    FROM entries JOIN ranks USING (item)
)
"""

ITEM_RULES = """
rules AS (
    SELECT body.items AS antecedent, item, whole.support, body.support AS antecedent_support,
           whole.support / body.support AS confidence
    FROM (SELECT *, unnest(items) AS item FROM patterns) AS whole
    JOIN frequent AS body ON body.items = list_filter(whole.items, lambda x: x <> item)
)
"""


def utf16_key(text_expr: str) -> str:
    """Build a sort key for UTF-16 order, where U+E000 to U+FFFF sort after all other characters."""
    return rf"regexp_replace({text_expr}, '([\x{{E000}}-\x{{FFFF}}])', chr(1114111) || '\1', 'g')"


def label(items_expr: str) -> str:
    """Build SQL that formats a list as a space-separated label, with items in UTF-16 order."""
    keyed_items = (
        f"list_transform({items_expr}::VARCHAR[], lambda x: [{utf16_key('x')}, x])"
    )
    return space_separated(
        f"list_transform(list_sort({keyed_items}), lambda pair: pair[2])"
    )


def space_separated(items_expr: str) -> str:
    """Build SQL that joins list items with spaces; an empty list yields an empty string."""
    return f"coalesce(list_aggregate({items_expr}, 'string_agg', ' '), '')"


def basket_set_ctes(baskets_sql: str, segment: str = "0") -> str:
    """Build the ``sets`` and ``cells`` CTEs from a query that returns ``basket`` and ``items``."""
    return f"""
    sets AS (
        SELECT * REPLACE (list_sort(list_distinct(coalesce(items, []))) AS items),
               [{segment}] AS segment
        FROM ({baskets_sql})
    ),
    cells AS (SELECT segment, basket, unnest(items) AS item FROM sets)
    """


def mined(
    baskets_sql: str,
    min_support: float,
    min_count_floor: int | str = 5,
    segment: str = "0",
    extend_if: str = "true",
) -> str:
    """Build a WITH clause that mines frequent itemsets from ``baskets_sql`` per ``segment``.

    Defines the CTEs ``sets``, ``cells``, ``bars`` (``n`` and ``min_count`` per segment), ``holds``
    (frequent itemsets per basket), ``frequent``, and ``patterns`` (excluding singletons).
    """
    return f"""
    WITH RECURSIVE {basket_set_ctes(baskets_sql, segment)},
    bars AS (
        SELECT segment, count(*) AS n,
               greatest({min_count_floor}, floor(count(*) * {min_support}::DOUBLE))::BIGINT AS min_count
        FROM sets GROUP BY segment
    ),
    kept AS (
        SELECT * FROM cells JOIN bars USING (segment)
        QUALIFY count(*) OVER (PARTITION BY segment, item) >= min_count
    ),
    holds(segment, basket, items) AS (
        SELECT segment, basket, [item] FROM kept
        UNION ALL
        SELECT segment, basket, list_append(items, item)
        FROM holds JOIN kept USING (segment, basket)
        WHERE item > items[-1] AND {extend_if}
        QUALIFY count(*) OVER (PARTITION BY segment, items, item) >= min_count
    ),
    frequent AS (SELECT segment, items, count(*) AS support FROM holds GROUP BY ALL),
    patterns AS (SELECT * FROM frequent WHERE len(items) > 1)
    """


def pair_count_ctes(baskets_sql: str) -> str:
    """Build a WITH clause with item counts (``singles``) and pair counts in both orders (``pairs``)."""
    return f"""
    WITH RECURSIVE {basket_set_ctes(baskets_sql)},
    singles AS (SELECT item, count(*) AS n FROM cells GROUP BY item),
    pairs AS (
        SELECT item_a, item_b, support, a.n AS n_a, b.n AS n_b, a.n + b.n - support AS n_either
        FROM (
            SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
            FROM cells AS a JOIN cells AS b ON a.basket = b.basket AND a.item <> b.item GROUP BY ALL
        )
        JOIN singles AS a ON a.item = item_a JOIN singles AS b ON b.item = item_b
    )
    """


def min_count_subquery(table: str, min_support: float, min_count_floor: int = 5) -> str:
    """Build a subquery that converts relative ``min_support`` to a minimum count for ``table``."""
    return f"(SELECT greatest({min_count_floor}, floor(count(*) * {min_support}::DOUBLE))::BIGINT FROM {table})"
