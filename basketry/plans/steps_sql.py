"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.steps`."""

from basketry.plans.common_sql import LONG_BASKETS, repeats, shares
from basketry.plans.loading_sql import parse_decimal_sql
from basketry.plans.panels_sql import (
    BASE_RELATIVES,
    PANEL_CHAINED_INDEX,
    PANEL_FIXED_INDEX,
    join_prior_year_sql,
)
from basketry.plans.reports_sql import (
    REPORT_CELLS,
    REPORT_CHART_SERIES,
    UNPIVOTED_LEVELS,
    format_level_sql,
    format_rate_sql,
)
from basketry.plans.validation_sql import (
    ALIGNED_LEVELS,
    COMPARE_TO_OFFICIAL,
    COMPARED_GROWTH,
    GAPS,
)

UNPIVOT_PRICES = f"SELECT basket_id, item, category, year, price FROM {LONG_BASKETS}"

UNPIVOT_WEIGHTS = f"SELECT basket_id, item, year, weight FROM {LONG_BASKETS}"

BASE_PRICES = (
    "SELECT basket_id, item, price AS base_price FROM basket_panel WHERE year = 2020"
)

BASE_WEIGHT_SHARES = f"""
SELECT basket_id, item, share AS base_share FROM {shares("basket_panel")} WHERE year = 2020
"""

ATTACH_BASE_WEIGHTS = f"""
SELECT basket_id, item, year, price, base_share
FROM basket_panel JOIN ({BASE_RELATIVES}) USING (basket_id, item, year)
"""

ATTACH_LAGGED_WEIGHTS = f"""
SELECT basket_id, item, year, price, prev_share
FROM {join_prior_year_sql("basket_panel")} WHERE prev_year IS NOT NULL
"""

WEIGHTED_LEVEL = f"SELECT basket_id, year, index_fixed FROM ({PANEL_FIXED_INDEX})"

_PANEL_FROM_BASE_YEAR = "(FROM basket_panel WHERE year >= 2020)"

_LINKED_YEARS = f"""(
SELECT DISTINCT basket_id, year FROM basket_panel WHERE basket_id NOT IN ({repeats(_PANEL_FROM_BASE_YEAR)}
    UNION SELECT basket_id FROM {_PANEL_FROM_BASE_YEAR} a JOIN {_PANEL_FROM_BASE_YEAR} b USING (basket_id, item)
    WHERE b.year = a.year + 1 AND a.price = 0 AND b.price IS NOT NULL))"""

CHAIN_LINKS = f"""
SELECT basket_id, year, sum(prev_share * relative) AS link
FROM {_LINKED_YEARS} LEFT JOIN {join_prior_year_sql(_PANEL_FROM_BASE_YEAR)} USING (basket_id, year)
WHERE year > 2020 GROUP BY ALL
"""

SEED_BASE_LINK = (
    f"{CHAIN_LINKS} UNION ALL SELECT DISTINCT basket_id, 2020, 1 FROM {_LINKED_YEARS}"
)

CHAIN_PRODUCT = (
    f"SELECT basket_id, year, link, index_chain FROM ({PANEL_CHAINED_INDEX})"
)

ALIGN_SERIES = ALIGNED_LEVELS

LEVEL_GAPS = f"SELECT *, {GAPS} FROM ({ALIGNED_LEVELS})"

MULTI_SERIES_GROWTH = COMPARED_GROWTH

STACK_SERIES = f"""
FROM (SELECT basket_id, year, {UNPIVOTED_LEVELS} FROM ({COMPARE_TO_OFFICIAL})) WHERE index_level IS NOT NULL
"""

PEAK_LEVEL = f"SELECT basket_id, max(index_level) AS peak_level FROM ({STACK_SERIES}) GROUP BY ALL"

LATEST_PERIOD = f"""
FROM ({COMPARE_TO_OFFICIAL}) QUALIFY year = max(year) OVER (PARTITION BY basket_id)
"""

FORMAT_REPORT = f"""
SELECT * REPLACE (
    {format_level_sql("index_level")} AS index_level,
    {format_rate_sql("yoy")} AS yoy,
    {format_level_sql("peak_level")} AS peak_level)
FROM ({REPORT_CHART_SERIES})
"""

COERCE_NUMERIC = f"""
SELECT report_id, edition, line_no, series, written.index_level AS cell,
    {parse_decimal_sql("written.index_level")} AS index_level
FROM (SELECT *, {UNPIVOTED_LEVELS} FROM {REPORT_CELLS}) written
"""

PUBLISH_TABLE = COMPARE_TO_OFFICIAL

EXPORT_CSV = COMPARE_TO_OFFICIAL
