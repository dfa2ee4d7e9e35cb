"""Shared DuckDB SQL fragments for long-format baskets and the fixed-base and chained indices.

Unlike the Spark plans, these use the textbook approach: compute shares, then join across years.
"""

from basketry.defaults import YEARS


def unpivot_sql(wide_table: str, keys: str = "basket_id") -> str:
    """Build SQL to unpivot each row by year, adding ``row_id`` and base- and prior-year values."""
    union_sql = " UNION ALL ".join(
        f"SELECT row_id, {keys}, item, category, {year}::BIGINT AS year,"
        f" price_{year} AS price, weight_{year} AS weight FROM numbered"
        for year in YEARS
    )
    return f"""(
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {wide_table})
    SELECT *,
        first_value(price) OVER own AS base_price, first_value(weight) OVER own AS base_weight,
        lag(price) OVER own AS prev_price, lag(weight) OVER own AS prev_weight
    FROM ({union_sql}) WINDOW own AS (PARTITION BY row_id ORDER BY year))"""


def shares(panel: str, by: str = "basket_id") -> str:
    """Build SQL that adds each row's ``share`` of the total weight for its group and year."""
    total_weight = f"sum(weight) OVER (PARTITION BY {by}, year)"
    return f"(SELECT *, weight / nullif({total_weight}, 0) AS share FROM {panel})"


def growth_sql(level_col: str, by: str = "basket_id", order_by: str = "year") -> str:
    """Build a SQL expression for a column's growth rate relative to the previous row."""
    return f"({level_col} / nullif(lag({level_col}) OVER (PARTITION BY {by} ORDER BY {order_by}), 0) - 1)"


def repeats(panel: str, by: str = "basket_id") -> str:
    """Build SQL that selects groups with duplicate rows for the same item and year."""
    return f"""SELECT {by} FROM {panel} WHERE item IS NOT NULL
        GROUP BY {by}, item, year HAVING count(*) > 1"""


def fixed_refused(panel: str, by: str = "basket_id") -> str:
    """Build SQL that selects groups that fail validation for the fixed-base index."""
    return f"""({repeats(panel, by)}
        UNION SELECT {by} FROM {panel} WHERE item IS NOT NULL AND year = 2020 AND price = 0)"""


def fixed(panel: str, by: str = "basket_id") -> str:
    """Build SQL for the fixed-base index: ``year, index_fixed, yoy`` for each year with data."""
    return f"""(
    WITH source AS MATERIALIZED (FROM {panel}),
    base AS (SELECT {by}, item, price AS p0, share AS s0 FROM {shares("source", by)}
             WHERE year = 2020),
    levels AS (
        SELECT {by}, year, sum(s0 * (price / p0)) AS index_fixed
        FROM source LEFT JOIN base USING ({by}, item)
        ANTI JOIN {fixed_refused("source", by)} USING ({by})
        GROUP BY ALL)
    SELECT *, {growth_sql("index_fixed", by)} AS yoy FROM levels)"""


def chained(panel: str, by: str = "basket_id", groups: str | None = None) -> str:
    """Build SQL for the chained index: ``year, link, index_chain, yoy``.

    The result covers the base year and each later year with data.
    """
    return f"""(
    WITH everything AS MATERIALIZED (FROM {panel}),
    source AS (FROM everything WHERE year >= 2020),
    prior AS (SELECT {by}, item, year + 1 AS year, price AS p0, share AS s0
              FROM {shares("source", by)}),
    pairs AS (FROM source LEFT JOIN prior USING ({by}, item, year) WHERE year > 2020),
    links AS (
        SELECT {by}, year, sum(s0 * (price / p0)) AS link FROM pairs GROUP BY ALL
        UNION ALL SELECT DISTINCT {by}, 2020, 1 FROM {groups or "everything"}),
    refused AS (
        {repeats("source", by)}
        UNION SELECT {by} FROM pairs WHERE p0 = 0 AND price IS NOT NULL
        UNION SELECT {by} FROM links WHERE link <= 0),
    levels AS (
        SELECT *, exp(sum(ln(link)) OVER (PARTITION BY {by} ORDER BY year)) AS index_chain
        FROM links ANTI JOIN refused USING ({by}))
    SELECT *, {growth_sql("index_chain", by)} AS yoy FROM levels)"""


LONG_BASKETS = unpivot_sql("basket_wide")

VALID_QUOTES = """(
    SELECT DISTINCT * FROM price_quotes WHERE item IS NOT NULL AND price > 0 AND quantity > 0)"""
