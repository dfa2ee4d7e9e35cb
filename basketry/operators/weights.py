"""Compute weight shares for long panels and join them to prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.scale.skew import salted_join


def compute_yearly_totals(
    panel: DataFrame,
    rejections: DataFrame | None = None,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute ``total_weight`` per basket and year, excluding baskets in ``rejections``.

    Excluding them here lets the inner join that attaches the totals also filter out their rows.
    """
    totals = panel.groupBy(*by, "year").agg(F.sum("weight").alias("total_weight"))
    return totals if rejections is None else totals.join(rejections, list(by), "anti")


def with_shares(
    panel: DataFrame,
    rejections: DataFrame | None = None,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Add ``share``: the weight divided by the basket's yearly total, or null if that is zero.

    Totals are aggregated and joined back, as a window would put a whole basket-year in one task.
    """
    return (
        salted_join(panel, compute_yearly_totals(panel, rejections, by), [*by, "year"])
        .withColumn("share", try_divide("weight", "total_weight"))
        .drop("total_weight")
    )


def compute_base_shares(
    panel: DataFrame,
    rejections: DataFrame | None = None,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute ``item, base_share`` for every base-year row."""
    base_rows = panel.filter(col("year") == base).select(*by, "item", "year", "weight")
    return with_shares(base_rows, rejections, by).selectExpr(
        *by, "item", "share AS base_share"
    )


def attach_base_shares(
    panel: DataFrame, shares: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Inner join ``base_share`` to all years of each item. Items must not be duplicated."""
    return salted_join(panel.filter("item IS NOT NULL"), shares, [*by, "item"])


def attach_prior_shares(
    panel: DataFrame, shares: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Add ``prev_share`` to rows whose item has a row in the immediately preceding year.

    Unmatched rows are dropped. Items must be unique per basket and year.
    """
    prior_shares = shares.selectExpr(
        *by, "item", "year + 1 AS year", "share AS prev_share"
    )
    return salted_join(
        panel.filter("item IS NOT NULL"), prior_shares, [*by, "item", "year"]
    )
