"""DuckDB reference queries for :mod:`basketry.plans.panels`."""

from basketry.defaults import YEARS
from basketry.plans.common_sql import (
    LONG_BASKETS,
    chained,
    fixed,
    fixed_refused,
    repeats,
    shares,
)

UNPIVOT_BASKET = (
    f"SELECT basket_id, item, category, year, price, weight FROM {LONG_BASKETS}"
)

_PIVOT_COLUMNS = ", ".join(
    f"any_value({measure}) FILTER (year = {year}) AS {measure}_{year}"
    for measure in ("price", "weight")
    for year in YEARS
)

PANEL_TO_WIDE = f"""
WITH used AS (FROM basket_panel WHERE item IS NOT NULL AND year BETWEEN 2020 AND 2025)
SELECT basket_id, item, any_value(category ORDER BY year DESC) AS category, {_PIVOT_COLUMNS}
FROM used WHERE basket_id NOT IN ({repeats("used")}) GROUP BY ALL
"""

PERIOD_WEIGHT_SHARES = (
    f"SELECT basket_id, item, year, weight, share FROM {shares('basket_panel')}"
)

BASE_RELATIVES = f"""
SELECT basket_id, item, p.year, b.price AS base_price, p.price / b.price AS relative,
    b.share AS base_share
FROM basket_panel p JOIN {shares("basket_panel")} b USING (basket_id, item)
WHERE b.year = 2020 AND basket_id NOT IN {fixed_refused("basket_panel")}
"""


def join_prior_year_sql(panel: str) -> str:
    """Build SQL that left-joins each row to its prior-year row, excluding rejected baskets."""
    return f"""(
    WITH pairs AS (
        SELECT p.basket_id, p.item, p.year, p.price, b.year AS prev_year, b.price AS prev_price,
            p.price / b.price AS relative, b.share AS prev_share
        FROM {panel} p LEFT JOIN {shares(panel)} b
            ON b.basket_id = p.basket_id AND b.item = p.item AND b.year = p.year - 1
        WHERE p.item IS NOT NULL)
    FROM pairs WHERE basket_id NOT IN ({repeats(panel)}
        UNION SELECT basket_id FROM pairs WHERE prev_price = 0 AND price IS NOT NULL))"""


PERIOD_RELATIVES = f"""
SELECT basket_id, item, year, relative, prev_share FROM {join_prior_year_sql("basket_panel")}
"""

PANEL_FIXED_INDEX = f"FROM {fixed('basket_panel')}"

PANEL_CHAINED_INDEX = f"FROM {chained('basket_panel')}"
