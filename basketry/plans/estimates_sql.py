"""DuckDB reference queries for :mod:`basketry.plans.estimates` jobs with exact SQL equivalents."""

from basketry.plans.quotes_sql import (
    BASKET_MONTHS,
    MONTHLY_TORNQVIST,
    tornqvist_links_sql,
)

CHAIN_DRIFT_GEKS = f"""
WITH month_pairs AS (
    SELECT basket_id, a.month_start AS earlier, b.month_start
    FROM {BASKET_MONTHS} a JOIN {BASKET_MONTHS} b USING (basket_id)),
bilateral AS MATERIALIZED (FROM {tornqvist_links_sql("month_pairs")}),
from_first AS (FROM bilateral QUALIFY earlier = min(earlier) OVER (PARTITION BY basket_id)),
geks AS (
    SELECT t.basket_id, t.month_start, geomean(f.link * t.link) AS index_geks
    FROM from_first f JOIN bilateral t ON t.basket_id = f.basket_id AND t.earlier = f.month_start
    GROUP BY ALL)
SELECT basket_id, month_start, index_geks, index_level AS index_chain,
    index_level / index_geks - 1 AS drift
FROM ({MONTHLY_TORNQVIST}) LEFT JOIN geks USING (basket_id, month_start)
"""

RAKE_WEIGHTS = """
WITH RECURSIVE cells AS (
    SELECT basket_id, category, households, official_weight,
        sum(weight_2025) / sum(sum(weight_2025)) OVER (PARTITION BY basket_id) AS start_share
    FROM basket_wide JOIN baskets USING (basket_id) JOIN category_tree USING (category)
    WHERE weight_2025 > 0 AND households > 0 AND official_weight > 0 GROUP BY 1, 2, 3, 4),
passes AS (
    SELECT 0 AS pass, basket_id, category, start_share, households,
        official_weight
            * (SELECT sum(households) FROM baskets SEMI JOIN cells USING (basket_id))
            / (SELECT sum(official_weight) FROM category_tree SEMI JOIN cells USING (category))
            AS target,
        start_share * households AS cell
    FROM cells
    UNION ALL
    SELECT pass + 1, basket_id, category, start_share, households, target,
        scaled * households / sum(scaled) OVER (PARTITION BY basket_id)
    FROM (SELECT *, cell * target / sum(cell) OVER (PARTITION BY category) AS scaled FROM passes)
    WHERE pass < 20)
SELECT basket_id, category, start_share, cell / households AS raked_share
FROM passes WHERE pass = 20
"""
