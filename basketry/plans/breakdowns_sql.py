"""DuckDB reference queries for :mod:`basketry.plans.breakdowns`."""

from basketry.plans.common_sql import (
    LONG_BASKETS,
    chained,
    fixed,
    fixed_refused,
    repeats,
)
from basketry.plans.indices_sql import CHAINED_INDEX, FIXED_BASE_INDEX

_CATEGORISED = f"(FROM {LONG_BASKETS} WHERE category IS NOT NULL)"
_ELIGIBLE_ITEMS = f"""(
    SELECT *, price / base_price AS relative FROM {LONG_BASKETS}
    WHERE item IS NOT NULL AND base_weight > 0 AND base_price > 0 AND price > 0)"""

CATEGORY_INDICES = f"""
SELECT basket_id, category, year, index_fixed, f.yoy AS yoy_fixed, index_chain, c.yoy AS yoy_chain
FROM {fixed(_CATEGORISED, "basket_id, category")} f
JOIN {chained(_CATEGORISED, "basket_id, category")} c USING (basket_id, category, year)
SEMI JOIN (FROM basket_wide WHERE item IS NOT NULL) USING (basket_id, category)
"""

CATEGORY_CONTRIBUTIONS = f"""
WITH terms AS (
    SELECT *, base_weight / nullif(sum(base_weight) OVER (PARTITION BY basket_id, year), 0)
        * (price / base_price) AS term
    FROM {LONG_BASKETS} WHERE basket_id NOT IN {fixed_refused(LONG_BASKETS)}),
parts AS (
    SELECT basket_id, category, year, coalesce(sum(term), 0) AS level_part,
        sum(level_part) OVER (PARTITION BY basket_id, year) AS whole
    FROM terms WHERE item IS NOT NULL GROUP BY basket_id, category, year)
SELECT basket_id, category, year, level_part,
    (level_part - lag(level_part) OVER own) / nullif(lag(whole) OVER own, 0) AS contribution
FROM parts WINDOW own AS (PARTITION BY basket_id, category ORDER BY year)
"""

INDEX_WITHOUT_CATEGORY = f"""
SELECT basket_id, g.category, year, weighted_avg(relative, base_weight) AS index_all,
    weighted_avg(relative, if(r.category IS DISTINCT FROM g.category, base_weight, NULL))
        AS index_without,
    index_all - index_without AS effect
FROM (SELECT DISTINCT basket_id, category, year FROM {_ELIGIBLE_ITEMS} WHERE year > 2020) g
JOIN {_ELIGIBLE_ITEMS} r USING (basket_id, year)
GROUP BY basket_id, g.category, year
"""

CATEGORY_TREE_ROLLUP = f"""
WITH RECURSIVE belongs(own, above) AS (
    SELECT DISTINCT category, category FROM basket_wide
    UNION
    SELECT own, parent FROM belongs JOIN category_tree ON category = above WHERE parent IS NOT NULL)
SELECT basket_id, above AS category, year, count(*) AS n_items, sum(r.base_weight) AS base_weight,
    weighted_avg(relative, r.base_weight) AS index_level
FROM {_ELIGIBLE_ITEMS} r JOIN belongs ON own = r.category GROUP BY basket_id, above, year
"""

TOP_ITEM_DRIVERS = f"""
WITH moves AS (
    SELECT *, price / prev_price - 1 AS price_change,
        prev_weight / nullif(sum(prev_weight) OVER (PARTITION BY basket_id, year), 0) AS share
    FROM {LONG_BASKETS} WHERE basket_id NOT IN ({repeats(LONG_BASKETS)}))
SELECT basket_id, year,
    row_number() OVER (
        PARTITION BY basket_id, year ORDER BY round(abs(share * price_change), 12) DESC, item
    ) AS place,
    item, category, price_change, share * price_change AS contribution
FROM moves WHERE item IS NOT NULL AND price > 0 AND prev_price > 0 AND share IS NOT NULL
QUALIFY place <= 5
"""

COHORT_AREA_ROLLUP = f"""
SELECT ['cohort_area', 'cohort', 'area', 'all'][1 + grouping(cohort, area)] AS grain,
    cohort, area, year, count(*) AS n_baskets, sum(b.households)::BIGINT AS households,
    weighted_avg(f.index_fixed, b.households) AS index_fixed,
    weighted_avg(c.index_chain, b.households) AS index_chain
FROM ({FIXED_BASE_INDEX}) f JOIN ({CHAINED_INDEX}) c USING (basket_id, year)
JOIN baskets b USING (basket_id)
WHERE f.index_fixed IS NOT NULL AND b.households > 0
GROUP BY CUBE (cohort, area), year
"""

COHORT_WEIGHT_TILT = """
WITH used AS (
    SELECT *, weight_2020 / sum(weight_2020) OVER (PARTITION BY basket_id) AS share
    FROM basket_wide JOIN baskets USING (basket_id) JOIN category_tree USING (category)
    WHERE item IS NOT NULL AND weight_2020 > 0 AND price_2020 > 0 AND price_2025 > 0
        AND cohort IS NOT NULL AND official_weight > 0)
SELECT cohort, category,
    sum(share) / sum(sum(share)) OVER (PARTITION BY cohort) AS cohort_share,
    official_weight / sum(official_weight) OVER (PARTITION BY cohort) AS official_share,
    weighted_avg(price_2025 / price_2020, share) AS category_level,
    (cohort_share - official_share) * (category_level - 1) AS tilt_effect
FROM used GROUP BY cohort, category, official_weight
"""
