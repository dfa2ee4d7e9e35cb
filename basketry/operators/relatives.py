"""Price relatives for long panels: each price divided by the item's base- or prior-year price.

Windows are partitioned by basket and item. They expect one row per year, as produced by
:func:`aggregate_item_years`, so each partition is bounded by the number of years.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, when

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.functions.years import alias_exprs
from basketry.operators.screening import first_matching_reason, get_rejections
from basketry.operators.weights import with_shares, compute_yearly_totals
from basketry.scale.skew import repartition_by_group, get_partition_keys, salted_join


def _item_window(item_years: DataFrame, by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*get_partition_keys(item_years, *by, "item")).orderBy(
        "year"
    )


def aggregate_item_years(
    panel: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Aggregate a panel to one row per basket, item and year, counting input rows in ``n_rows``.

    Weights are summed, so totals still include rows with a null item. A price aggregated from
    several rows is never used, because baskets with duplicate items are rejected.
    """
    partitioned = repartition_by_group(panel, by, member="item")
    return partitioned.groupBy(
        *get_partition_keys(partitioned, *by, "item", "year")
    ).agg(*alias_exprs(n_rows="count(*)", price="max(price)", weight="sum(weight)"))


def base_prices(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return ``item, base_price`` for every base-year row."""
    return panel.filter(col("year") == base).selectExpr(
        *by, "item", "price AS base_price"
    )


def with_base_values(
    item_years: DataFrame,
    columns: Sequence[str],
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Add ``base_COLUMN``: the item's value in the base year."""
    window = _item_window(item_years, by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return item_years.withColumns(
        {
            f"base_{column}": expr(f"max(if(year = {base}, {column}, NULL))").over(
                window
            )
            for column in columns
        }
    )


def with_prior_values(
    item_years: DataFrame, columns: Sequence[str], by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Add ``prev_COLUMN``: the item's value in the prior year, or null if that year is missing."""
    window = _item_window(item_years, by)
    is_consecutive = lag("year").over(window) == col("year") - 1
    return item_years.withColumns(
        {
            f"prev_{column}": when(is_consecutive, lag(column).over(window))
            for column in columns
        }
    )


def find_base_rejections(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return baskets whose base-year relatives are undefined, with the rejection reason."""
    item_years = aggregate_item_years(panel.filter("item IS NOT NULL"), by)
    reason = first_matching_reason(
        repeated_item="n_rows > 1", zero_base_price=f"year = {base} AND price = 0"
    )
    return get_rejections(item_years.withColumn("refusal", reason), by)


def find_prior_rejections(
    panel: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return baskets whose year-over-year relatives are undefined, with the rejection reason."""
    item_years = with_prior_values(
        aggregate_item_years(panel.filter("item IS NOT NULL"), by), ["price"], by
    )
    reason = first_matching_reason(
        repeated_item="n_rows > 1",
        zero_prior_price="prev_price = 0 AND price IS NOT NULL",
    )
    return get_rejections(item_years.withColumn("refusal", reason), by)


def compute_fixed_terms(
    panel: DataFrame,
    rejections: DataFrame,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute ``base_price, relative, base_share`` for all years of items with a base-year row.

    Baskets in ``rejections``, as returned by :func:`find_base_rejections`, are excluded.
    """
    totals = compute_yearly_totals(
        panel.filter(col("year") == base), rejections, by
    ).drop("year")
    items = panel.filter("item IS NOT NULL").select(
        *by, "item", "year", "price", "weight"
    )
    return (
        with_base_values(
            salted_join(items, totals, by), ["year", "price", "weight"], base, by
        )
        .filter("base_year IS NOT NULL")
        .selectExpr(
            *by,
            "item",
            "year",
            "base_price",
            "try_divide(price, base_price) AS relative",
            "try_divide(base_weight, total_weight) AS base_share",
        )
    )


def compute_link_terms(
    panel: DataFrame, rejections: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Compute ``relative, prev_share`` for rows with an item; both null without a prior-year row.

    Baskets in ``rejections``, as returned by :func:`find_prior_rejections`, are excluded.
    """
    shares = with_shares(
        panel.select(*by, "item", "year", "price", "weight"), rejections, by
    )
    return with_prior_values(
        shares.filter("item IS NOT NULL"), ["price", "share"], by
    ).selectExpr(
        *by, "item", "year", "try_divide(price, prev_price) AS relative", "prev_share"
    )


def weighted_level(terms: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Sum the terms from :func:`compute_fixed_terms` into ``index_fixed``, skipping nulls."""
    return terms.groupBy(*by, "year").agg(
        *alias_exprs(index_fixed="sum(relative * base_share)")
    )


def chain_links(
    terms: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Sum the terms from :func:`compute_link_terms` into one ``link`` per year after the base."""
    post_base_terms = terms.filter(col("year") > base)
    return post_base_terms.groupBy(*by, "year").agg(
        *alias_exprs(link="sum(relative * prev_share)")
    )
