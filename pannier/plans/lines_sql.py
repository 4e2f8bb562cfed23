"""DuckDB reference queries for the reports in ``pannier.plans.lines``."""

from pannier.plans.sql_parts import (
    ID_LINES,
    POSTS,
    TAG_TOKENS,
    basket_set_ctes,
    min_count_subquery,
    label,
    mined,
    space_separated,
)

TAG_LINE_TOKENS = f"""
SELECT line_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token
FROM ({TAG_TOKENS})
"""

ID_LINE_TOKENS = f"""
SELECT line_id, {space_separated("tokens")} AS tokens, len(lines.tokens)::INT AS n_tokens
FROM ({ID_LINES}) AS lines
"""

PARSED_ID_LINES = f"""
SELECT line_id,
       CASE WHEN ids IS NULL THEN 'rejected' WHEN len(ids) = 0 THEN 'blank' ELSE 'ok' END AS status,
       CASE WHEN ids IS NOT NULL THEN {space_separated("ids")} END AS ids,
       bad_token
FROM ({ID_LINES})
"""

LINE_ITEM_IDS = f"""
SELECT line_id, (generate_subscripts(ids, 1) - 1)::INT AS id_no, unnest(ids) AS item_id
FROM ({ID_LINES})
"""

EXPORTED_ITEM_COUNTS = f"""
SELECT item_id, count(*) AS occurrences FROM ({LINE_ITEM_IDS}) GROUP BY item_id
"""

FILE_THRESHOLDS = """
SELECT file_name, count(*) AS n_baskets,
       greatest(5, floor(count(*) * 0.005::DOUBLE))::BIGINT AS min_count
FROM id_lines GROUP BY file_name
"""

_FILE_BASKETS = f"SELECT line_id AS basket, ids AS items, file_name FROM ({ID_LINES})"

PATTERNS_PER_FILE = f"""
{mined(_FILE_BASKETS, 0.005, segment="file_name")}
SELECT segment[1] AS file_name, {label("items")} AS pattern, support, n AS n_lines
FROM patterns JOIN bars USING (segment)
"""

FILE_PROFILES = f"""
WITH {basket_set_ctes(POSTS, "file_name")},
vocabulary AS (SELECT segment[1] AS file_name, item, count(*) AS n FROM cells GROUP BY ALL),
sized AS (
    SELECT file_name, len(items) AS size,
           100 * count(*) OVER (PARTITION BY file_name ORDER BY len(items))
               >= 99 * count(*) OVER (PARTITION BY file_name) AS covers
    FROM sets
)
SELECT file_name, count(*) AS n_baskets, count(*) FILTER (size = 0) AS n_empty,
       (SELECT count(*) FROM vocabulary WHERE file_name = sized.file_name) AS n_items,
       (SELECT count(*) FROM vocabulary WHERE file_name = sized.file_name AND n = 1)
           AS n_rare_items,
       avg(size) AS mean_size, (min(size) FILTER (covers))::INT AS p99_size,
       max(size)::INT AS max_size
FROM sized GROUP BY file_name
"""

TAG_COUNTS = f"""
SELECT item, count(*) AS occurrences, count(DISTINCT basket) AS n_baskets
FROM (SELECT basket, unnest(items) AS item FROM ({POSTS})) GROUP BY item
"""

TAG_RANKS = f"""
SELECT item, n_baskets, row_number() OVER (ORDER BY n_baskets DESC, item) - 1 AS item_rank
FROM ({TAG_COUNTS})
"""

FREQUENT_TAGS = f"""
SELECT item, n_baskets FROM ({TAG_COUNTS}) WHERE n_baskets >= {min_count_subquery("tag_lines", 0.005, 1)}
"""

TAG_SET_LABELS = f"""
WITH {basket_set_ctes(POSTS)} SELECT basket AS line_id, {label("items")} AS pattern FROM sets
"""
