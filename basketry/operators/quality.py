"""Data quality checks to run on baskets before an index is published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lit

from basketry.defaults import BASE_YEAR, BASKET_KEYS, TOLERANCE, YEARS
from basketry.functions.years import (
    alias_exprs,
    build_year_columns,
    positive_price_relative,
    stack,
    stack_years,
)
from basketry.operators.relatives import with_prior_values
from basketry.operators.reshape import compute_yearly_relatives
from basketry.operators.weights import with_shares
from basketry.operators.wide_index import laspeyres, append_duplicate_markers
from basketry.scale.quantiles import compute_exact_quantiles
from basketry.scale.scratch import materialize
from basketry.scale.skew import repartition_by_group, get_partition_keys, salted_join

OUTLIER_GROUP_KEYS = ("category", "year")
IQR_MULTIPLIER = 3.0
# Approximate quantiles have a relative rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000


def compute_quality_metrics(
    wide_df: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute data quality issue counts and the weight share with a price, per basket and year."""

    def build_agg_exprs(year: int) -> dict[str, str]:
        price, weight = f"price_{year}", f"weight_{year}"
        return {
            f"prices_{year}": f"count({price})",
            f"nonpositive_{year}": f"count_if({price} <= 0)",
            f"weights_{year}": f"count({weight})",
            f"negative_{year}": f"count_if({weight} < 0)",
            f"total_{year}": f"sum({weight})",
            f"priced_{year}": f"coalesce(sum(if({price} IS NULL, NULL, {weight})), 0)",
            f"unpriced_{year}": f"coalesce(sum(if({price} IS NULL, {weight}, NULL)), 0)",
        }

    def build_metric_exprs(year: int) -> dict[str, str]:
        return {
            "n_rows": "all_rows",
            "n_missing_price": f"all_rows - prices_{year}",
            "n_nonpositive_price": f"nonpositive_{year}",
            "n_missing_weight": f"all_rows - weights_{year}",
            "n_negative_weight": f"negative_{year}",
            "n_null_item": "all_rows - items",
            "n_duplicate_rows": "repeats",
            "share_sum": f"try_divide(priced_{year} + unpriced_{year}, total_{year})",
            "priced_share": f"try_divide(priced_{year}, total_{year})",
        }

    row_counts = alias_exprs(
        all_rows="count_if(extra_rows IS NULL)",
        items="count(item)",
        repeats="coalesce(sum(extra_rows), 0)",
    )
    totals = (
        append_duplicate_markers(wide_df, by)
        .groupBy(*by)
        .agg(*row_counts, *build_year_columns(years, build_agg_exprs))
    )
    return totals.select(*by, stack_years(years, build_metric_exprs))


def _find_nonpositive_link_items(
    wide_df: DataFrame, years: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Find items with a non-positive contribution in years whose chain link is non-positive."""

    def build_invalid_link_total(year: int) -> dict[str, str]:
        link = laspeyres(year, year - 1)
        return {f"total_{year}": f"if({link} <= 0, sum(weight_{year - 1}), NULL)"}

    def build_contribution_expr(year: int) -> dict[str, str]:
        relative = f"try_divide(price_{year}, price_{year - 1})"
        return {"term": f"{relative} * try_divide(weight_{year - 1}, total_{year})"}

    totals = wide_df.groupBy(*by).agg(
        *build_year_columns(years, build_invalid_link_total)
    )
    invalid_baskets = materialize(
        totals.dropna("all", subset=[f"total_{year}" for year in years])
    )
    return (
        salted_join(wide_df.filter("item IS NOT NULL"), invalid_baskets, by)
        .select(
            *by,
            "item",
            lit("nonpositive_link").alias("reason"),
            stack_years(years, build_contribution_expr),
        )
        .filter("term <= 0")
        .groupBy(*by, "item", "reason", "year")
        .agg(*alias_exprs(n_rows="count(*)"))
    )


def refusal_causes(
    wide_df: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Return ``item, reason, year, n_rows`` for every item that causes its basket to be rejected.

    ``year`` is the year of the zero price or non-positive link, and is null for a duplicate
    item. ``n_rows`` is the number of affected rows.
    """
    error_counts = {
        ("repeated_item", "NULL"): "if(count(*) > 1, count(*), 0)",
        ("zero_base_price", base): f"count_if(price_{base} = 0)",
    }
    for year in range(base, years[-1]):
        has_zero_prior_price = f"price_{year} = 0 AND price_{year + 1} IS NOT NULL"
        error_counts["zero_prior_price", year] = f"count_if({has_zero_prior_price})"
    causes = stack(
        {
            "reason": f"'{reason}'",
            "year": f"bigint({year})",
            "n_rows": f"{reason}_{year}",
        }
        for reason, year in error_counts
    )
    item_errors = (
        wide_df.filter("item IS NOT NULL")
        .groupBy(*by, "item")
        .agg(
            *alias_exprs(
                **{
                    f"{reason}_{year}": sql
                    for (reason, year), sql in error_counts.items()
                }
            )
        )
        .select(*by, "item", causes)
        .filter("n_rows > 0")
    )
    later_years = range(base + 1, years[-1] + 1)
    return (
        item_errors.unionByName(_find_nonpositive_link_items(wide_df, later_years, by))
        if later_years
        else item_errors
    )


def price_outliers(
    wide_df: DataFrame,
    years: Sequence[int] = YEARS,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Find price relatives more than ``iqr_multiplier`` IQRs outside their category's quartiles."""
    relatives = compute_yearly_relatives(
        wide_df, [*BASKET_KEYS, "item", "category"], years
    ).drop("prev_weight")
    quartiles = materialize(
        compute_exact_quantiles(
            relatives, OUTLIER_GROUP_KEYS, "relative", {"q1": 0.25, "q3": 0.75}
        )
    )
    is_outlier = f"greatest(q1 - relative, relative - q3) > {iqr_multiplier} * (q3 - q1) + {TOLERANCE}"
    return (
        salted_join(relatives, quartiles, OUTLIER_GROUP_KEYS, null_safe=True)
        .filter(is_outlier)
        .select(*BASKET_KEYS, "item", "category", "year", "relative", "q1", "q3")
    )


def estimate_relative_quantiles(
    wide_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each category's price relatives in one pass."""

    def build_percentile_aggs(year: int) -> dict[str, str]:
        relative = positive_price_relative(year)
        percentiles = f"percentile_approx({relative}, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
        return {f"n_{year}": f"count({relative})", f"points_{year}": percentiles}

    def unpack_percentiles(year: int) -> dict[str, str]:
        percentiles = {
            name: f"points_{year}[{i}]" for i, name in enumerate(["p05", "p50", "p95"])
        }
        return {"n_relatives": f"n_{year}", **percentiles}

    return (
        wide_df.filter("item IS NOT NULL")
        .groupBy("category")
        .agg(*build_year_columns(years[1:], build_percentile_aggs))
        .select("category", stack_years(years[1:], unpack_percentiles))
        .filter("n_relatives > 0")
    )


def compute_turnover(panel: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Count items added, removed and retained year over year, and measure the shift in weight shares.

    Shares sum to 1 in both years, so half the total absolute change equals the sum of the
    increases. Removed items therefore need no rows of their own.
    """
    valid_df = panel.filter("item IS NOT NULL AND weight > 0").select(
        *by, "item", "year", "weight"
    )
    partitioned = repartition_by_group(
        with_shares(valid_df, by=by), by, member="item", sized_by=valid_df
    )
    item_shares = partitioned.groupBy(
        *get_partition_keys(partitioned, *by, "item", "year")
    ).agg(*alias_exprs(share="sum(share)"))
    yearly_stats = (
        with_prior_values(item_shares, ["share"], by)
        .groupBy(*by, "year")
        .agg(
            *alias_exprs(
                n_items="count(*)",
                n_stayed="count(prev_share)",
                weight_shift="least(1D, sum(greatest(share - coalesce(prev_share, 0), 0)))",
            )
        )
    )
    year_window = Window.partitionBy(*by).orderBy("year")
    return (
        yearly_stats.withColumns(
            {f"prev_{c}": lag(c).over(year_window) for c in ("year", "n_items")}
        )
        .filter("prev_year = year - 1")
        .selectExpr(
            *by,
            "year",
            "n_items - n_stayed AS n_entered",
            "prev_n_items - n_stayed AS n_left",
            "n_stayed",
            "weight_shift",
        )
    )
