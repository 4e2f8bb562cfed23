"""DuckDB queries for the reports in ``pannier.plans.tags``."""

from pannier.plans.sql_parts import POSTS, pair_count_ctes

SIGNIFICANT_TAG_PAIRS = f"""
{pair_count_ctes(POSTS)}
SELECT item_a, item_b, support, support * n / (n_a * n_b) AS lift,
       n * (support * n - n_a * n_b) ** 2 / ((n - n_a) * (n - n_b) * n_a * n_b) AS chi_square
FROM (SELECT *, (SELECT count(*)::HUGEINT FROM sets) AS n FROM pairs)
WHERE item_a < item_b AND support >= 5 AND lift > 1 AND chi_square >= 30
"""

SIMILAR_TAGS = f"""
{pair_count_ctes(POSTS)}
SELECT item_a, item_b, support / n_either AS est_similarity
FROM pairs WHERE item_a < item_b AND least(n_a, n_b) >= 5 AND 2 * support >= n_either
"""
