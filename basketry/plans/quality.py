"""Jobs that check basket data quality, impute prices and track item turnover and replacements."""

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import quality
from basketry.operators.hierarchy import resolve_final_successors
from basketry.operators.imputation import (
    impute_prices,
    compute_imputation_effect,
    get_imputed_prices,
)
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table

__all__ = [
    "audit_basket",
    "refusal_causes",
    "price_outliers",
    "approx_relative_quantiles",
    "impute_missing_prices",
    "imputed_index",
    "basket_turnover",
    "replacement_chains",
]


def audit_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing prices, invalid weights and duplicate items per basket and year."""
    return quality.compute_quality_metrics(read_table(spark, data_dir, "basket_wide"))


def refusal_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that cause a basket to fail index validation so its owner can correct them."""
    return quality.refusal_causes(read_table(spark, data_dir, "basket_wide"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each category's yearly price changes for review before publishing."""
    return quality.price_outliers(read_table(spark, data_dir, "basket_wide"))


def approx_relative_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of yearly price changes per category across all baskets."""
    return quality.estimate_relative_quantiles(
        read_table(spark, data_dir, "basket_wide")
    )


def impute_missing_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing prices from similar items' price changes to avoid downward index bias.

    Overwrites ``completed_baskets``, which the index operators can read like any wide-format
    table, and returns the imputed prices.
    """
    imputed = impute_prices(read_table(spark, data_dir, "basket_wide"))
    return get_imputed_prices(
        TableStore(spark, output_dir).replace("completed_baskets", imputed)
    )


def imputed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both indices with imputed prices, and the effect of imputation on each level."""
    return compute_imputation_effect(read_table(spark, data_dir, "basket_wide"))


def basket_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year item entries, exits and weight changes for each basket."""
    return quality.compute_turnover(read_table(spark, data_dir, "basket_panel"))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each item's final successor so price histories can be linked across replacements."""
    return resolve_final_successors(read_table(spark, data_dir, "item_catalog"))
