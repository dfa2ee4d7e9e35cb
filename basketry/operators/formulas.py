"""Alternative index formulas for wide baskets, for comparison with the two Laspeyres indices.

These formulas use only positive prices and weights, so they never reject a basket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.years import (
    all_positive,
    alias_exprs,
    build_year_columns,
    stack_years,
)
from basketry.operators.reshape import compute_yearly_relatives
from basketry.scale.ordered import compute_running_totals

TRIM_FRACTION = 0.08
# Just under 0.5, so a cumulative share of exactly 0.5 is not missed due to floating-point error.
MEDIAN_SHARE = 0.499999999


def matched_sums(year: int, weight_year: int, prefix: str = "") -> dict[str, str]:
    """Build SQL aggregates over items priced in both years and weighted in ``weight_year``.

    ``n_YYYY`` counts the items, ``weight_sum_YYYY`` sums their weights and ``value_YYYY`` sums
    their weighted price relatives. All three are additive across groups, and the index is
    ``value_YYYY / weight_sum_YYYY``.
    """
    weight = f"weight_{weight_year}"
    price = f"price_{year}"
    reference_price = f"price_{weight_year}"
    is_matched = f"item IS NOT NULL AND {all_positive(weight, price, reference_price)}"
    return {
        f"{prefix}n_{year}": f"count_if({is_matched})",
        f"{prefix}weight_sum_{year}": f"sum(if({is_matched}, {weight}, NULL))",
        f"{prefix}value_{year}": f"sum(if({is_matched}, {weight} * ({price} / {reference_price}), NULL))",
    }


def _product_sql(links: Sequence[str]) -> str:
    return " * ".join(f"coalesce({link}, 1D)" for link in links) or "1D"


def compute_matched_indices(
    wide_df: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute both indices over matched items, excluding unpriced items and their weights."""
    base, *later_years = years

    def build_level_exprs(year: int) -> dict[str, str]:
        links = [
            f"link_value_{y} / link_weight_sum_{y}" for y in later_years if y <= year
        ]
        return {
            "n_fixed": f"n_{year}",
            "n_link": f"link_n_{year}" if links else "0L",
            "index_fixed": f"value_{year} / weight_sum_{year}",
            "index_chain": _product_sql(links),
        }

    sums = wide_df.groupBy(*by).agg(
        *build_year_columns(years, lambda year: matched_sums(year, base)),
        *build_year_columns(
            later_years, lambda year: matched_sums(year, year - 1, "link_")
        ),
    )
    return sums.select(*by, stack_years(years, build_level_exprs))


def compute_superlative_indices(
    wide_df: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute chained Laspeyres, Paasche, Fisher and Tornqvist levels.

    ``bias`` is the Laspeyres level minus the Fisher level.
    """
    formulas = ("laspeyres", "paasche", "fisher", "tornqvist")

    def build_link_exprs(year: int) -> dict[str, str]:
        prev_weight = f"weight_{year - 1}"
        curr_weight = f"weight_{year}"
        curr_price = f"price_{year}"
        prev_price = f"price_{year - 1}"
        is_matched = f"item IS NOT NULL AND {all_positive(prev_weight, curr_weight, curr_price, prev_price)}"

        def build_weighted_mean(value: str, weight: str) -> str:
            total_weight = f"sum(if({is_matched}, {weight}, NULL))"
            return f"(sum(if({is_matched}, {weight} * {value}, NULL)) / {total_weight})"

        laspeyres = build_weighted_mean(f"({curr_price} / {prev_price})", prev_weight)
        paasche = f"(1 / {build_weighted_mean(f'({prev_price} / {curr_price})', curr_weight)})"
        log_relative = f"ln({curr_price} / {prev_price})"
        return {
            f"laspeyres_{year}": laspeyres,
            f"paasche_{year}": paasche,
            f"fisher_{year}": f"sqrt({laspeyres} * {paasche})",
            f"tornqvist_{year}": f"exp(({build_weighted_mean(log_relative, prev_weight)} + {build_weighted_mean(log_relative, curr_weight)}) / 2)",
        }

    def build_level_exprs(year: int) -> dict[str, str]:
        link_years = range(years[0] + 1, year + 1)
        return {
            name: _product_sql([f"{name}_{link_year}" for link_year in link_years])
            for name in formulas
        }

    return (
        wide_df.groupBy(*by)
        .agg(*build_year_columns(years[1:], build_link_exprs))
        .select(*by, stack_years(years, build_level_exprs))
        .withColumn("bias", expr("laspeyres - fisher"))
    )


def compute_trimmed_inflation(
    wide_df: DataFrame,
    years: Sequence[int] = YEARS,
    by: Sequence[str] = BASKET_KEYS,
    trim: float = TRIM_FRACTION,
) -> DataFrame:
    """Compute the weighted median and trimmed mean price change, removing ``trim`` from each tail.

    Rows are sorted by ascending change and each covers an interval of the cumulative weight share,
    so a row that spans a trim boundary is partially weighted.
    """
    keys = [*by, "year"]
    changes = (
        compute_yearly_relatives(wide_df, by, years)
        .filter("prev_weight > 0")
        .selectExpr(*keys, "relative - 1 AS change", "prev_weight")
    )
    running_totals = compute_running_totals(
        changes, keys, ["change"], {"weight": col("prev_weight"), "n_items": lit(1)}
    )
    share_start = "before / total"
    share_end = "(before + weight) / total"
    retained_share = f"greatest(0D, least({share_end}, 1 - {trim}D) - greatest({share_start}, {trim}D))"
    return running_totals.groupBy(*keys).agg(
        *alias_exprs(
            n_items="sum(n_items)",
            median_change=f"min(if({share_end} >= {MEDIAN_SHARE}D, change, NULL))",
            trimmed_change=f"sum(change * {retained_share}) / sum({retained_share})",
        )
    )
