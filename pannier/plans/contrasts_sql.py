"""DuckDB reference queries for the reports in ``pannier.plans.contrasts``."""

from pannier.plans.sql_parts import PROFILES, PURCHASES, label, mined

_PATTERN = f"{label('itemset')} AS pattern"
_DATED_PURCHASES = f"{PURCHASES} WHERE bought_at IS NOT NULL"
_PURCHASES_WITH_AREA = (
    f"{PURCHASES} JOIN outlets USING (outlet_id) WHERE area IS NOT NULL"
)


def _period_supports_cte(period_expr: str) -> str:
    """Build the ``counted`` CTE with pattern ``support`` and basket count ``n`` per period."""
    return f"""
    counted AS (
        SELECT itemset, {period_expr} AS period, count(*) AS n,
               count(*) FILTER (list_has_all(items, itemset)) AS support
        FROM (SELECT DISTINCT items AS itemset FROM patterns) JOIN sets ON ({period_expr}) IS NOT NULL
        GROUP BY ALL
    )
    """


LAPSE_SUBGROUPS = f"""
{mined(f"{PROFILES} WHERE lapsed IS NOT NULL", 0.05)},
counted AS (
    SELECT holds.items AS itemset, count(*) AS support, count(*) FILTER (lapsed) AS n_lapsed,
           (SELECT count(*) FROM sets) AS n, (SELECT count(*) FROM sets WHERE lapsed) AS all_lapsed
    FROM holds JOIN sets USING (basket) GROUP BY holds.items
)
SELECT {_PATTERN}, support, n_lapsed, n_lapsed / support / (all_lapsed / n) AS lift
FROM counted WHERE all_lapsed > 0 AND 2 * n_lapsed * n >= 3 * support * all_lapsed
"""

WEEKLY_TRENDS = f"""
{mined(PURCHASES, 0.002)}, {_period_supports_cte("date_trunc('week', bought_at)::DATE")}
SELECT {_PATTERN}, period AS week_start, support AS week_support, support / n AS share FROM counted
"""

SEASONAL_PATTERNS = f"""
{mined(_DATED_PURCHASES, 0.002, segment="bought_at >= '2024-03-01'")}, {_period_supports_cte("segment[1]")}
SELECT {_PATTERN}, early.support AS early_support, late.support AS late_support,
       if(late.support * early.n > early.support * late.n, 'rising', 'falling') AS trend
FROM counted AS early JOIN counted AS late USING (itemset)
WHERE late.period AND NOT early.period
  AND (late.support * early.n >= 2 * early.support * late.n
       OR early.support * late.n >= 2 * late.support * early.n)
"""

AREA_CONTRAST = f"""
{mined(_PURCHASES_WITH_AREA, 0.005, segment="area")}, {_period_supports_cte("area")}
SELECT {_PATTERN}, period AS area, support, (sum(support) OVER areas)::BIGINT AS total_support,
       support / n / (sum(support) OVER areas / sum(n) OVER areas) AS ratio
FROM counted WINDOW areas AS (PARTITION BY itemset)
"""
