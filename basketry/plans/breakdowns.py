"""Jobs that break down indices by category and item, or aggregate them by cohort and area."""

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import breakdowns, cohorts
from basketry.operators.wide_index import build_combined_series, summarise_baskets
from basketry.sources.tables import read_table, read_tables

__all__ = [
    "category_indices",
    "category_contributions",
    "index_without_category",
    "category_tree_rollup",
    "top_item_drivers",
    "cohort_area_rollup",
    "cohort_weight_tilt",
]


def category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fixed-base and chained sub-indices per basket and category."""
    return breakdowns.category_indices(read_table(spark, data_dir, "basket_wide"))


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's contribution to its basket's fixed-base index level and growth."""
    return breakdowns.category_contributions(read_table(spark, data_dir, "basket_wide"))


def index_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out indices to measure each category's effect on its basket's index."""
    return breakdowns.index_without_category(read_table(spark, data_dir, "basket_wide"))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each basket's index to every level of a category hierarchy of arbitrary depth."""
    return breakdowns.roll_up_category_tree(
        *read_tables(spark, data_dir, "basket_wide", "category_tree")
    )


def top_item_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by absolute chained-index contribution per basket and year."""
    return breakdowns.get_top_contributors(read_table(spark, data_dir, "basket_wide"))


def cohort_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate household-weighted indices by cohort, by area, by both and overall."""
    wide, baskets = read_tables(spark, data_dir, "basket_wide", "baskets")
    return cohorts.roll_up_household_levels(
        build_combined_series(summarise_baskets(wide)), baskets
    )


def cohort_weight_tilt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inflation attributable to differences between cohort and official weights."""
    tables = read_tables(spark, data_dir, "basket_wide", "baskets", "category_tree")
    return cohorts.compute_weight_effect(*tables)
