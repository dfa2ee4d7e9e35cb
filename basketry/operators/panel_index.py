"""Fixed-base and chained Laspeyres indices for unbalanced long-format panels.

The rules match :mod:`basketry.operators.wide_index`, and a missing row is treated as having a null
price and weight. Rows are shuffled once, by basket, to look up their base and prior prices, and
skewed baskets are salted by item. Later stages shuffle only sums per basket and year. Weights are
normalized after aggregation, so totals are never joined back to the item rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, row_number, try_divide

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.functions.years import alias_exprs, stack
from basketry.operators.relatives import (
    aggregate_item_years,
    with_base_values,
    with_prior_values,
)
from basketry.operators.screening import first_matching_reason
from basketry.operators.series import chain_product, with_growth
from basketry.scale.skew import repartition_by_group


def compute_yearly_levels(
    item_years: DataFrame,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_items, index_fixed, link``, error flags and summed ``counts`` per basket and year.

    ``item_years`` has one row per basket, item and year, with ``n_rows``, ``price`` and ``weight``.
    Spark prunes whichever index column the caller does not use.
    """
    measures = ["price", "weight"]
    cleaned = item_years.withColumn("price", expr("if(item IS NULL, NULL, price)"))
    enriched = with_prior_values(
        with_base_values(cleaned, measures, base, by), measures, by
    )
    yearly_sums = enriched.groupBy(*by, "year").agg(
        *alias_exprs(
            n_items="count(item)",
            total="sum(weight)",
            fixed_sum="sum(base_weight * try_divide(price, base_price))",
            link_sum=f"sum(if(year > {base}, prev_weight * try_divide(price, prev_price), NULL))",
            repeated_item="bool_or(item IS NOT NULL AND n_rows > 1)",
            zero_base_price="bool_or(base_price = 0)",
            zero_prior_price="bool_or(prev_price = 0 AND price IS NOT NULL)",
            **{column: f"sum({column})" for column in counts},
        )
    )
    basket_window = Window.partitionBy(*by)
    base_total = expr(f"max(if(year = {base}, total, NULL))").over(basket_window)
    prior_total = lag("total").over(basket_window.orderBy("year"))
    return yearly_sums.withColumns(
        {
            "index_fixed": try_divide("fixed_sum", base_total),
            "link": try_divide("link_sum", prior_total),
        }
    ).drop("total", "fixed_sum", "link_sum")


def _apply_rejection_rules(
    levels: DataFrame, error_flags: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Reject all years of a basket, using the first of ``error_flags`` set in any year as the reason."""
    basket_window = Window.partitionBy(*by)
    flagged = levels.withColumns(
        {flag: F.max(flag).over(basket_window) for flag in error_flags}
    )
    return flagged.withColumn(
        "refusal", first_matching_reason(**{flag: flag for flag in error_flags})
    )


def compute_fixed_levels(
    item_years: DataFrame,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Compute ``year, index_fixed, refusal`` from item-year aggregates, summing ``counts`` per year."""
    levels = compute_yearly_levels(item_years, base, by, counts)
    return _apply_rejection_rules(
        levels, ["repeated_item", "zero_base_price"], by
    ).select(*by, "year", *counts, "index_fixed", "refusal")


def fixed_index(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute ``year, index_fixed, refusal, yoy`` for every year with data, even before the base."""
    return with_growth(
        compute_fixed_levels(aggregate_item_years(panel, by), base, by),
        {"index_fixed": "yoy"},
        by,
    )


def compute_chained_levels(
    item_years: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute ``year, link, index_chain, yoy, refusal`` from item-year aggregates.

    Every basket gets a base-year row, even without data for that year, and a row for each later
    year with data. Years before the base are ignored, including their validation errors.
    """
    error_flags = {
        "repeated_item": expr(f"year >= {base} AND repeated_item"),
        "zero_prior_price": expr(f"year > {base} AND zero_prior_price"),
        "nonpositive_link": expr("link <= 0"),
    }
    # Generate the base-year row from each basket's first row to avoid a second scan.
    base_and_link_rows = stack(
        [
            {"year": f"{base}L", "link": "1D", "wanted": "place = 1"},
            {"year": "bigint(year)", "link": "link", "wanted": f"year > {base}"},
        ]
    )
    links = (
        _apply_rejection_rules(
            compute_yearly_levels(item_years, base, by).withColumns(error_flags),
            list(error_flags),
            by,
        )
        .withColumn("place", row_number().over(Window.partitionBy(*by).orderBy("year")))
        .select(*by, base_and_link_rows, "refusal")
        .filter("wanted")
    )
    return with_growth(chain_product(links, by), {"index_chain": "yoy"}, by).select(
        *by, "year", "link", "index_chain", "yoy", "refusal"
    )


def chained_index(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Aggregate a panel by item and year, then apply :func:`compute_chained_levels`."""
    return compute_chained_levels(aggregate_item_years(panel, by), base, by)


def compute_unit_value_indices(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute ``year, n_items`` and both index levels for a panel aggregated from sales.

    Such a panel has one positive price per item and year, so no rejection rules are needed. The
    chained level is null before the base year.
    """
    item_years = repartition_by_group(panel, by, member="item").withColumn(
        "n_rows", lit(1)
    )
    levels = chain_product(compute_yearly_levels(item_years, base, by), by)
    return levels.selectExpr(
        *by,
        "year",
        "n_items",
        "index_fixed",
        f"if(year >= {base}, index_chain, NULL) AS index_chain",
    )
