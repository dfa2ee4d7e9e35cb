"""Jobs that process transaction-level data: price quotes and order lines."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import BASE_YEAR
from basketry.operators import quotes, stickiness
from basketry.operators.cohorts import estimate_quote_coverage
from basketry.operators.panel_index import compute_unit_value_indices
from basketry.operators.screening import accepted
from basketry.operators.series import align_series
from basketry.operators.wide_index import build_chained_series, summarise_baskets
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table, read_tables

__all__ = [
    "index_from_quotes",
    "monthly_tornqvist",
    "monthly_validation_windows",
    "price_stickiness",
    "real_spending",
    "approx_quote_coverage",
    "shipment_price_index",
]

SHIPMENT_BASE_YEAR = 1995


def index_from_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write yearly unit values and spending to ``quote_panel`` and compute both indices from it."""
    yearly_panel = quotes.build_yearly_panel(
        read_table(spark, data_dir, "price_quotes")
    )
    panel = TableStore(spark, output_dir).replace("quote_panel", yearly_panel)
    return compute_unit_value_indices(panel.filter(f"year >= {BASE_YEAR}"))


def monthly_tornqvist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly chained Tornqvist index per basket, reflecting changing spending shares."""
    index = quotes.monthly_tornqvist(read_table(spark, data_dir, "price_quotes"))
    return quotes.with_month_start(index)


def monthly_validation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly basket inflation with official inflation over rolling 12-month windows."""
    price_quotes, baskets, official = read_tables(
        spark, data_dir, "price_quotes", "baskets", "official_monthly"
    )
    windows = quotes.compute_rolling_validation(
        quotes.monthly_tornqvist(price_quotes), baskets, official
    )
    return quotes.with_month_start(windows)


def price_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly price change frequency, magnitude and spell duration by category and year."""
    return stickiness.price_stickiness(
        *read_tables(spark, data_dir, "price_quotes", "item_catalog")
    )


def real_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate yearly basket spending to base-year prices using the chained and official indices."""
    price_quotes, wide, baskets, official = read_tables(
        spark, data_dir, "price_quotes", "basket_wide", "baskets", "official_yearly"
    )
    chained = accepted(build_chained_series(summarise_baskets(wide)))
    return quotes.real_spending(price_quotes, chained, baskets, official)


def approx_quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct item and outlet counts in each cohort's quotes, by year and overall."""
    return estimate_quote_coverage(
        *read_tables(spark, data_dir, "price_quotes", "baskets")
    )


def shipment_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed and chained indices from order lines, aligned with a mean order value index."""
    lines, parts, orders = read_tables(spark, data_dir, "lineitem", "part", "orders")
    indices = compute_unit_value_indices(
        quotes.build_shipment_panel(lines, parts), SHIPMENT_BASE_YEAR, by=()
    )
    return align_series(
        indices, quotes.compute_order_value_index(orders, SHIPMENT_BASE_YEAR), by=()
    )
