"""Prepare official price series. Duplicate rows are counted once throughout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, when

from basketry.defaults import BASE_YEAR, BASKET_KEYS, SERIES
from basketry.functions.years import alias_exprs
from basketry.operators.series import rebase, with_growth
from basketry.scale.skew import repartition_by_group, salted_join

MONTHS_PER_YEAR = 12


def _deduplicate_series_rows(official: DataFrame, *columns: str) -> DataFrame:
    return repartition_by_group(official.select(*SERIES, *columns), SERIES).distinct()


def get_yearly_levels(official: DataFrame) -> DataFrame:
    """Return the published ``series_id, year, official_index`` rows, deduplicated."""
    return _deduplicate_series_rows(official, "year", "official_index")


def get_monthly_levels(official: DataFrame) -> DataFrame:
    """Return the positive monthly levels, with ``month`` as a sequential index across years."""
    levels = _deduplicate_series_rows(
        official.filter("official_index > 0"), "year", "month_no", "official_index"
    )
    return levels.withColumn("month", expr(f"year * {MONTHS_PER_YEAR} + month_no - 1"))


def join_series_to_baskets(series_df: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join each basket to its series. The join is salted because many baskets may share a series."""
    basket_series_keys = baskets.filter("series_id IS NOT NULL").select(
        *BASKET_KEYS, *SERIES
    )
    return salted_join(basket_series_keys, series_df, SERIES).drop(*SERIES)


def recompute_growth(official: DataFrame) -> DataFrame:
    """Recompute growth from the index levels and compare it with the published growth."""
    deduplicated = _deduplicate_series_rows(
        official, "year", "official_index", "yoy"
    ).withColumnRenamed("yoy", "stated_yoy")
    previous_year = lag("year").over(Window.partitionBy(*SERIES).orderBy("year"))
    return with_growth(deduplicated, {"official_index": "yoy"}, SERIES).select(
        *SERIES,
        "year",
        previous_year.alias("previous_year"),
        "yoy",
        "stated_yoy",
        *alias_exprs(stated_gap="stated_yoy - yoy"),
    )


def annualize(monthly_df: DataFrame, base: int = BASE_YEAR) -> DataFrame:
    """Average monthly levels by year and rebase to 1 in the base year, including partial years."""
    yearly_means = (
        get_monthly_levels(monthly_df)
        .groupBy(*SERIES, "year")
        .agg(*alias_exprs(n_months="count(*)", mean_level="avg(official_index)"))
    )
    rebased = with_growth(
        rebase(yearly_means, "mean_level", base, SERIES), {"mean_level": "yoy"}, SERIES
    )
    return rebased.selectExpr(
        *SERIES,
        "year",
        "n_months",
        "mean_level",
        "rebased_index AS official_index",
        "yoy",
    )


def adjust_seasonally(monthly_df: DataFrame) -> DataFrame:
    """Apply classical multiplicative seasonal adjustment using a centred 12-month moving average.

    The trend requires a complete 13-month window, and the seasonal factors require a level-to-trend
    ratio for every calendar month; otherwise they are null.
    """
    series_window = Window.partitionBy(*SERIES)
    half_year = MONTHS_PER_YEAR // 2
    outer_window = series_window.orderBy("month").rangeBetween(-half_year, half_year)
    inner_window = series_window.orderBy("month").rangeBetween(
        1 - half_year, half_year - 1
    )
    month_window = Window.partitionBy(*SERIES, "month_no")

    # Adding the 13-month and 11-month sums gives the two endpoint months half weight.
    weighted_sum = F.sum("official_index").over(outer_window) + F.sum(
        "official_index"
    ).over(inner_window)
    trend = when(
        count("*").over(outer_window) == MONTHS_PER_YEAR + 1,
        weighted_sum / (2 * MONTHS_PER_YEAR),
    )
    raw_factor = expr("avg(official_index / trend)").over(month_window)
    deduplicated_factor = when(
        col("year") == F.min("year").over(month_window), raw_factor
    )
    has_all_months = count("once_per_month").over(series_window) == MONTHS_PER_YEAR
    seasonal_factor = when(
        has_all_months, col("raw_factor") / avg("once_per_month").over(series_window)
    )
    return (
        get_monthly_levels(monthly_df)
        .withColumn("trend", trend)
        .withColumns({"raw_factor": raw_factor, "once_per_month": deduplicated_factor})
        .withColumn("seasonal_factor", seasonal_factor)
        .selectExpr(
            *SERIES,
            "year",
            "month_no",
            "trend",
            "seasonal_factor",
            "official_index / seasonal_factor AS adjusted_index",
        )
    )
