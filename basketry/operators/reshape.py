"""Convert between wide format (one row per item) and long format (one row per item and year)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.years import (
    measure_columns,
    alias_exprs,
    build_year_columns,
    positive_price_relative,
    stack_years,
)
from basketry.operators.screening import first_matching_reason


def to_long(
    wide: DataFrame,
    years: Sequence[int] = YEARS,
    measures: Sequence[str] = ("price", "weight"),
    keep: Sequence[str] = (*BASKET_KEYS, "item", "category"),
) -> DataFrame:
    """Unpivot year columns into rows in one scan with no shuffle, keeping nulls and duplicates."""
    return wide.select(
        *keep, stack_years(years, lambda y: {m: f"{m}_{y}" for m in measures})
    )


def to_wide(
    panel: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Pivot to one row per basket and non-null item, with the item's latest non-null category.

    ``refusal`` flags items with multiple rows in one year, which wide format cannot represent.
    """

    def build_pivot_exprs(year: int) -> dict[str, str]:
        measure_exprs = {
            f"{m}_{year}": f"max(if(year = {year}, {m}, NULL))"
            for m in ("price", "weight")
        }
        return {f"rows_{year}": f"count_if(year = {year})", **measure_exprs}

    latest_category = alias_exprs(
        category="max_by(category, year) FILTER (WHERE category IS NOT NULL)"
    )
    rejection_reason = first_matching_reason(
        repeated_item=" OR ".join(f"rows_{year} > 1" for year in years)
    )
    return (
        panel.filter(col("item").isNotNull() & col("year").isin(list(years)))
        .groupBy(*by, "item")
        .agg(*latest_category, *build_year_columns(years, build_pivot_exprs))
        .select(
            *by,
            "item",
            "category",
            *measure_columns(years),
            rejection_reason.alias("refusal"),
        )
    )


def compute_yearly_relatives(
    wide: DataFrame, keep: Sequence[str], years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute ``year, relative, prev_weight`` where prices are positive in consecutive years."""

    def build_relative_exprs(year: int) -> dict[str, str]:
        return {
            "relative": positive_price_relative(year),
            "prev_weight": f"weight_{year - 1}",
        }

    relatives = wide.filter("item IS NOT NULL").select(
        *keep, stack_years(years[1:], build_relative_exprs)
    )
    return relatives.filter("relative IS NOT NULL")
