"""Impute missing prices from the price movements of similar items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.years import (
    build_year_columns,
    positive_price_relative,
    stack_years,
)
from basketry.operators.wide_index import build_combined_series, summarise_baskets
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join, with_group_aggregates


def _compute_price_movements(
    wide_df: DataFrame, years: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Compute the imputation factor ``movement_YYYY`` and its ``source_YYYY`` per basket and category."""

    def build_log_aggs(year: int) -> dict[str, str]:
        log_relative = f"ln({positive_price_relative(year)})"
        return {
            f"sum_{year}": f"sum({log_relative})",
            f"n_{year}": f"count({log_relative})",
        }

    def build_movement_exprs(year: int) -> dict[str, str]:
        category_mean = f"try_divide(sum_{year}, n_{year})"
        basket_mean = f"try_divide(all_sum_{year}, all_n_{year})"
        return {
            f"movement_{year}": f"exp(coalesce({category_mean}, {basket_mean}, 0))",
            f"source_{year}": f"""CASE WHEN n_{year} > 0 THEN 'category'
                WHEN all_n_{year} > 0 THEN 'basket' ELSE 'carried' END""",
        }

    basket_aggs = {
        f"all_{column}": F.sum(column)
        for year in years
        for column in build_log_aggs(year)
    }
    category_sums = (
        wide_df.filter("item IS NOT NULL")
        .groupBy(*by, "category")
        .agg(*build_year_columns(years, build_log_aggs))
    )
    with_basket_sums = with_group_aggregates(
        category_sums, by, basket_aggs, sized_by=wide_df
    )
    return with_basket_sums.select(
        *by, "category", *build_year_columns(years, build_movement_exprs)
    )


def impute_prices(
    wide_df: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Impute missing prices from earlier years, recording the method used in ``basis_YYYY``.

    A null or non-positive price is replaced by the previous year's price, observed or imputed,
    times the geometric mean of the observed price relatives in the same basket and category. The
    fallback is the basket-wide mean, then carrying the previous price forward.
    """
    first_year, *later_years = years
    imputed_columns = {}
    last_price = f"if(price_{first_year} > 0, price_{first_year}, NULL)"
    for year in later_years:
        estimate = f"{last_price} * movement_{year}"
        last_price = f"if(price_{year} > 0, price_{year}, {estimate})"
        should_impute = f"item IS NOT NULL AND (price_{year} > 0) IS NOT TRUE AND {estimate} IS NOT NULL"
        imputed_columns[f"price_{year}"] = expr(
            f"if({should_impute}, {estimate}, price_{year})"
        )
        imputed_columns[f"basis_{year}"] = expr(
            f"if({should_impute}, source_{year}, NULL)"
        )
    movements = _compute_price_movements(wide_df, later_years, by)
    joined = salted_join(wide_df, movements, [*by, "category"], "left", null_safe=True)
    return joined.withColumns(imputed_columns).select(
        *wide_df.columns, *(f"basis_{year}" for year in later_years)
    )


def get_imputed_prices(
    imputed_df: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return one row per price imputed by :func:`impute_prices`, with years since last observed."""

    def build_imputation_exprs(year: int) -> dict[str, str]:
        last_observed = " ".join(
            f"WHEN basis_{y} IS NULL THEN {y}" for y in range(year, years[0], -1)
        )
        return {
            "imputed_price": f"price_{year}",
            "basis": f"basis_{year}",
            "years_missing": f"{year}L - CASE {last_observed} ELSE {years[0]} END",
        }

    return imputed_df.select(
        *by, "item", stack_years(years[1:], build_imputation_exprs)
    ).filter("basis IS NOT NULL")


def compute_imputation_effect(
    wide_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute both indices after imputation, and the raw indices' relative deviation as ``drag_*``.

    ``drag_*`` is null for a basket that was rejected for a zero price before imputation.
    """
    raw_series, imputed_series = (
        build_combined_series(summarise_baskets(df, years, years[0]), years, years[0])
        for df in (wide_df, materialize(impute_prices(wide_df, years)))
    )
    join_keys = [*BASKET_KEYS, "year"]
    raw_levels = raw_series.selectExpr(
        *join_keys, "index_fixed AS raw_fixed", "index_chain AS raw_chain"
    )
    return imputed_series.join(raw_levels, join_keys, "left").selectExpr(
        *join_keys,
        "index_fixed",
        "index_chain",
        "try_divide(raw_fixed, index_fixed) - 1 AS drag_fixed",
        "try_divide(raw_chain, index_chain) - 1 AS drag_chain",
    )
