"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.validation`."""

from basketry.plans.common_sql import LONG_BASKETS, fixed_refused, growth_sql
from basketry.plans.indices_sql import CHAINED_INDEX, FIXED_BASE_INDEX

ALIGNED_LEVELS = f"""
SELECT basket_id, year, index_fixed, index_chain, official_index
FROM ({FIXED_BASE_INDEX})
FULL JOIN ({CHAINED_INDEX}) USING (basket_id, year)
FULL JOIN (
    SELECT DISTINCT basket_id, year, official_index
    FROM baskets JOIN official_yearly USING (series_id)
) USING (basket_id, year)
"""

GAPS = "index_fixed - official_index AS diff_fixed, index_chain - official_index AS diff_chain"

COMPARE_TO_OFFICIAL = f"""
SELECT *, {GAPS} FROM ({ALIGNED_LEVELS})
WHERE basket_id IN (SELECT basket_id FROM ({CHAINED_INDEX}))
    AND basket_id NOT IN {fixed_refused(LONG_BASKETS)}
"""

REBASED_COMPARISON = f"""
WITH compared AS MATERIALIZED ({COMPARE_TO_OFFICIAL})
SELECT * EXCLUDE (fixed_base, official_base), {GAPS}, fixed_base, official_base
FROM (
    SELECT basket_id, c.year, c.index_fixed / nullif(b.index_fixed, 0) AS index_fixed,
        c.index_chain, c.official_index / nullif(b.official_index, 0) AS official_index,
        b.index_fixed AS fixed_base, b.official_index AS official_base
    FROM compared c LEFT JOIN (FROM compared WHERE year = 2020) b USING (basket_id))
"""

COMPARED_GROWTH = f"""
SELECT *, {growth_sql("index_fixed")} AS yoy_fixed, {growth_sql("index_chain")} AS yoy_chain,
    {growth_sql("official_index")} AS yoy_official
FROM ({COMPARE_TO_OFFICIAL})
"""

_PER_SERIES = f"""(
SELECT basket_id, year, official_index, yoy_official,
    unnest(['index_fixed', 'index_chain', 'official_index']) AS series,
    unnest([index_fixed, index_chain, official_index]) AS index_level,
    unnest([yoy_fixed, yoy_chain, yoy_official]) AS yoy
FROM ({COMPARED_GROWTH}))"""

LATEST_SUMMARY = f"""
SELECT basket_id, year, diff_fixed, diff_chain, yoy_fixed, yoy_chain, yoy_official
FROM ({COMPARED_GROWTH}) QUALIFY year = max(year) OVER (PARTITION BY basket_id)
"""

CHECK_BASE_LEVEL = f"""
SELECT basket_id, series, index_level AS base_level,
    coalesce(abs(index_level - 1) <= 1e-9, false) AS ok
FROM {_PER_SERIES} WHERE year = 2020
"""

TRACKING_STATS = f"""
WITH paired AS (
    SELECT *, index_level - official_index AS gap FROM {_PER_SERIES}
    WHERE series <> 'official_index')
SELECT basket_id, series, count(gap) AS n_years,
    CASE WHEN max(index_level + 0 * gap) - min(index_level + 0 * gap) >= 1e-9
          AND max(official_index + 0 * gap) - min(official_index + 0 * gap) >= 1e-9
         THEN corr(index_level, official_index) END AS correlation,
    avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap
FROM paired GROUP BY ALL
"""

GROWTH_GAPS = f"""
SELECT basket_id, year, series, yoy, yoy_official, yoy - yoy_official AS yoy_gap,
    CASE WHEN abs(yoy_gap) <= 1e-9 THEN 'equal' WHEN yoy_gap > 0 THEN 'hotter'
         WHEN yoy_gap < 0 THEN 'cooler' END AS direction
FROM {_PER_SERIES} WHERE series <> 'official_index'
"""

DASHBOARD_EXTRACT = f"""
SELECT basket_id, year, series, index_level, yoy,
    if(series <> 'official_index', index_level - official_index, NULL) AS level_gap,
    if(series <> 'official_index', yoy - yoy_official, NULL) AS yoy_gap,
    cohort, area
FROM {_PER_SERIES} LEFT JOIN baskets USING (basket_id) WHERE index_level IS NOT NULL
"""
