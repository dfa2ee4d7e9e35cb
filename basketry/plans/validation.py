"""Jobs that compare the indices of wide-format baskets with their official series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from basketry.defaults import BASKET_KEYS
from basketry.operators import comparison
from basketry.operators.cohorts import roll_up_household_levels
from basketry.operators.official import join_series_to_baskets, get_yearly_levels
from basketry.operators.screening import accepted, get_rejections
from basketry.operators.wide_index import (
    build_combined_series,
    build_chained_series,
    build_fixed_series,
    summarise_baskets,
)
from basketry.scale.scratch import materialize
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table, read_tables

__all__ = [
    "compare_to_official",
    "rebased_comparison",
    "latest_summary",
    "check_base_level",
    "tracking_stats",
    "growth_gaps",
    "dashboard_extract",
]


def read_official_by_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly official index levels for each basket in the ``baskets`` table."""
    official, baskets = read_tables(spark, data_dir, "official_yearly", "baskets")
    return join_series_to_baskets(get_yearly_levels(official), baskets)


def build_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result of :func:`compare_to_official` as one query plan, without writing tables."""
    summary = summarise_baskets(read_table(spark, data_dir, "basket_wide"))
    return comparison.compare(
        build_combined_series(summary), read_official_by_basket(spark, data_dir)
    )


def _materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = materialize(summarise_baskets(read_table(spark, data_dir, "basket_wide")))
    return summary.withColumn("refusal", coalesce("fixed_refusal", "chain_refusal"))


def compare_to_official(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both indices to each basket's official series and compute the signed level gaps.

    Overwrites ``fixed`` and ``chained``, then rebuilds ``comparison`` from their stored levels.
    The comparison has a row for every year present in any of the three series. Baskets rejected
    by either index are excluded from it and written to ``refused``.
    """
    store = TableStore(spark, output_dir)
    summary = _materialize_summary(spark, data_dir)
    fixed_df, chained_df, rejected_df = store.replace_all(
        fixed=accepted(build_fixed_series(summary)),
        chained=accepted(build_chained_series(summary)),
        refused=get_rejections(summary),
    )
    comparison_df = comparison.compare(
        fixed_df, chained_df, read_official_by_basket(spark, data_dir)
    )
    return store.replace(
        "comparison", comparison_df.join(rejected_df, list(BASKET_KEYS), "anti")
    )


def rebased_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebase the comparison to 1 in the base year, for official series with a different base."""
    levels = comparison.rebase_series(build_comparison(spark, data_dir))
    return TableStore(spark, output_dir).replace("rebased_comparison", levels)


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two level gaps and three growth rates for each basket's latest year."""
    return comparison.latest_summary(build_comparison(spark, data_dir))


def check_base_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each basket's fixed, chained and official series equal 1 in the base year."""
    return comparison.check_base_level(build_comparison(spark, data_dir))


def tracking_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation and gap statistics for each index against the official series."""
    return comparison.tracking_stats(build_comparison(spark, data_dir))


def growth_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each index's year-over-year growth with official inflation."""
    return comparison.growth_gaps(build_comparison(spark, data_dir))


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three dashboard tables for levels, growth and gaps, and return ``dashboard_series``.

    ``dashboard_series`` has a row per basket, year and series with a non-null level, plus cohort
    and area for filtering. ``dashboard_baskets`` lists every basket, with the rejection reason if
    it is excluded. ``dashboard_groups`` has the household-weighted levels of cohorts and areas.
    """
    summary = _materialize_summary(spark, data_dir)
    baskets = read_table(spark, data_dir, "baskets")
    levels = build_combined_series(summary)
    facts = comparison.build_series_facts(
        comparison.compare(levels, read_official_by_basket(spark, data_dir))
    )
    dimensions = baskets.select(*BASKET_KEYS, "cohort", "area")
    basket_status = summary.select(*BASKET_KEYS, "n_items", "refusal")
    series, _, _ = TableStore(spark, output_dir).replace_all(
        dashboard_series=facts.join(dimensions, list(BASKET_KEYS), "left"),
        dashboard_baskets=basket_status.join(baskets, list(BASKET_KEYS), "left"),
        dashboard_groups=roll_up_household_levels(levels, baskets),
    )
    return series
