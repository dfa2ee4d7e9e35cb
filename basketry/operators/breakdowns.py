"""Index breakdowns by category and item.

Items are pre-aggregated per category, so only those sums are combined with the basket totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, expr, rint, when

from basketry.defaults import BASE_YEAR, BASKET_KEYS, YEARS
from basketry.functions.years import (
    alias_exprs,
    build_year_columns,
    positive_price_relative,
    stack_years,
)
from basketry.operators.formulas import matched_sums
from basketry.operators.hierarchy import find_ancestors
from basketry.operators.wide_index import (
    build_combined_series,
    summarise_baskets,
    append_duplicate_markers,
)
from basketry.scale.ordered import get_top_n_per_group
from basketry.scale.skew import salted_join, with_group_aggregates

# Contributions are rounded to this many decimals for ranking; ties are broken by item.
RANKING_DECIMALS = 12
_DOMINANT_SHARE = 0.99


def category_indices(
    wide: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute the fixed and chained indices per category, treating each as a separate basket."""
    keys = [*by, "category"]
    summary = summarise_baskets(wide.filter("category IS NOT NULL"), years, base, keys)
    return build_combined_series(summary.filter("n_items > 0"), years, base, keys)


def category_contributions(
    wide: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute each category's contribution to the fixed index level and to its growth.

    Baskets with duplicate items or a zero base price are excluded.
    """

    def build_value_sum(year: int) -> dict[str, str]:
        term = f"weight_{base} * try_divide(price_{year}, price_{base})"
        return {f"value_{year}": f"coalesce(sum(if(item IS NULL, NULL, {term})), 0)"}

    def normalise(column: str) -> str:
        return f"coalesce(try_divide({column}, all_weight), 0)"

    def build_contribution_exprs(year: int) -> dict[str, str]:
        change = f"{normalise(f'value_{year}')} - {normalise(f'value_{year - 1}')}"
        contribution = f"try_divide({change}, {normalise(f'all_value_{year - 1}')})"
        return {
            "level_part": normalise(f"value_{year}"),
            "contribution": contribution if year > years[0] else "double(NULL)",
        }

    categories = (
        append_duplicate_markers(wide, by)
        .groupBy(*by, "category")
        .agg(
            *alias_exprs(
                n_items="count(item)",
                weight=f"sum(weight_{base})",
                faults=f"count(extra_rows) + count_if(item IS NOT NULL AND price_{base} = 0)",
            ),
            *build_year_columns(years, build_value_sum),
        )
    )
    measures = ["weight", "faults", *(f"value_{year}" for year in years)]
    return (
        with_group_aggregates(
            categories, by, {f"all_{c}": F.sum(c) for c in measures}, sized_by=wide
        )
        .filter("all_faults = 0 AND n_items > 0")
        .select(*by, "category", stack_years(years, build_contribution_exprs))
    )


def _sum_by_category(
    wide: DataFrame, years: Sequence[int], base: int, by: Sequence[str]
) -> DataFrame:
    return wide.groupBy(*by, "category").agg(
        *build_year_columns(years, lambda y: matched_sums(y, base))
    )


def _unpivot_years(
    sums: DataFrame, years: Sequence[int], by: Sequence[str]
) -> DataFrame:
    by_year = stack_years(
        years, lambda y: {c: f"{c}_{y}" for c in ("n", "weight_sum", "value")}
    )
    return sums.select(*by, "category", by_year).filter("n > 0")


def index_without_category(
    wide: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute the matched fixed index with each category excluded in turn."""
    base, *later_years = years
    keys = [*by, "year"]
    measures = ("value", "weight_sum")
    sums = _unpivot_years(
        _sum_by_category(wide, later_years, base, by), later_years, by
    )
    with_totals = with_group_aggregates(
        sums, keys, {f"all_{m}": F.sum(m) for m in measures}
    )

    # Subtracting a dominant category from the total loses precision, so sum the others directly.
    def is_dominant(measure: str) -> Column:
        return col(measure) > _DOMINANT_SHARE * col(f"all_{measure}")

    def sum_others(measure: str) -> Column:
        remainder = col(f"all_{measure}") - col(measure)
        return when(is_dominant(measure), col(f"minor_{measure}")).otherwise(remainder)

    minor_sums = {f"minor_{m}": F.sum(when(~is_dominant(m), col(m))) for m in measures}
    return (
        with_group_aggregates(with_totals, keys, minor_sums, sized_by=sums)
        .select(
            *by,
            "category",
            "year",
            expr("all_value / all_weight_sum AS index_all"),
            (sum_others("value") / sum_others("weight_sum")).alias("index_without"),
        )
        .withColumn("effect", expr("index_all - index_without"))
    )


def roll_up_category_tree(
    wide: DataFrame,
    tree: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute the matched fixed index at every level of the category tree.

    Items are pre-aggregated per category, so only those sums are replicated to the ancestors.
    """
    category_sums = _sum_by_category(
        wide.filter("category IS NOT NULL"), years, base, by
    )
    measures = [column for year in years for column in matched_sums(year, base)]
    rolled_up = (
        salted_join(
            category_sums, find_ancestors(tree), ["category"], "left", sized_by=wide
        )
        .groupBy(*by, coalesce("ancestor", "category").alias("category"))
        .agg(*alias_exprs(**{column: f"sum({column})" for column in measures}))
    )
    return _unpivot_years(rolled_up, years, by).selectExpr(
        *by,
        "category",
        "year",
        "n AS n_items",
        "weight_sum AS base_weight",
        "value / weight_sum AS index_level",
    )


def get_top_contributors(
    wide: DataFrame,
    n: int = 5,
    years: Sequence[int] = YEARS,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Return the ``n`` items with the largest absolute contribution to each year's chain link."""
    totals = (
        append_duplicate_markers(wide, by)
        .groupBy(*by)
        .agg(
            count("extra_rows").alias("n_repeated"),
            *build_year_columns(
                years[:-1], lambda year: {f"total_{year}": f"sum(weight_{year})"}
            ),
        )
        .filter("n_repeated = 0")
    )

    def build_change_exprs(year: int) -> dict[str, str]:
        return {
            "price_change": f"{positive_price_relative(year)} - 1",
            "share": f"try_divide(weight_{year - 1}, total_{year - 1})",
        }

    candidates = (
        salted_join(wide.filter("item IS NOT NULL"), totals, by)
        .select(*by, "item", "category", stack_years(years[1:], build_change_exprs))
        .withColumn("contribution", expr("share * price_change"))
        .filter("contribution IS NOT NULL")
    )
    order = [rint(F.abs("contribution") * 10**RANKING_DECIMALS).desc(), asc("item")]
    return get_top_n_per_group(candidates, [*by, "year"], order, n).select(
        *by, "year", "place", "item", "category", "price_change", "contribution"
    )
