"""DuckDB reference queries for :mod:`basketry.plans.official`."""

from basketry.plans.common_sql import growth_sql

OFFICIAL_YEARLY = "(SELECT DISTINCT * FROM official_yearly)"
OFFICIAL_MONTHLY = """(
    SELECT DISTINCT *, make_date(year, month_no, 1) AS month_start
    FROM official_monthly WHERE official_index > 0)"""

REBASE_SERIES = f"""
SELECT o.series_id, o.year, o.official_index, b.official_index AS base_level,
    o.official_index / nullif(base_level, 0) AS rebased_index
FROM {OFFICIAL_YEARLY} o LEFT JOIN {OFFICIAL_YEARLY} b ON b.series_id = o.series_id AND b.year = 2020
"""

SERIES_GROWTH = f"""
SELECT series_id, year, lag(year) OVER (PARTITION BY series_id ORDER BY year) AS previous_year,
    {growth_sql("official_index", "series_id")} AS yoy, stated_yoy, stated_yoy - yoy AS stated_gap
FROM (SELECT * RENAME (yoy AS stated_yoy) FROM {OFFICIAL_YEARLY})
"""

ANNUALIZE_OFFICIAL = f"""
WITH means AS (
    SELECT series_id, year, count(*) AS n_months, avg(official_index) AS mean_level
    FROM {OFFICIAL_MONTHLY} GROUP BY ALL)
SELECT *,
    mean_level / (SELECT mean_level FROM means b WHERE b.series_id = m.series_id AND b.year = 2020)
        AS official_index,
    {growth_sql("mean_level", "series_id")} AS yoy
FROM means m
"""

SEASONAL_ADJUSTMENT = f"""
WITH trends AS (
    SELECT series_id, m.year, m.month_no, m.official_index,
        CASE WHEN count(*) = 13 THEN weighted_avg(
            n.official_index, if(abs(date_diff('month', m.month_start, n.month_start)) = 6, 0.5, 1)
        ) END AS trend
    FROM {OFFICIAL_MONTHLY} m JOIN {OFFICIAL_MONTHLY} n USING (series_id)
    WHERE abs(date_diff('month', m.month_start, n.month_start)) <= 6 GROUP BY ALL),
raw AS (SELECT series_id, month_no, avg(official_index / trend) AS ratio FROM trends GROUP BY ALL),
factors AS (
    SELECT series_id, month_no,
        CASE WHEN count(ratio) OVER own = 12 THEN ratio / avg(ratio) OVER own END AS seasonal_factor
    FROM raw WINDOW own AS (PARTITION BY series_id))
SELECT series_id, year, month_no, trend, seasonal_factor,
    official_index / seasonal_factor AS adjusted_index
FROM trends JOIN factors USING (series_id, month_no)
"""
