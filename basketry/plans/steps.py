"""Standalone jobs for each step from raw prices to a published comparison.

The index jobs fuse these steps so that shares and price relatives are never materialized as rows.
Running them separately shows how a value is derived. Steps that require one price per item and
year exclude the baskets that the index would reject.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry.defaults import (
    BASE_YEAR,
    BASKET_KEYS,
    GROWTH_COLUMN_BY_LEVEL,
    LEVEL_COLUMNS,
)
from basketry.operators import comparison, relatives, report_views, series, weights
from basketry.operators.reshape import to_long
from basketry.operators.screening import accepted
from basketry.operators.wide_index import (
    build_chained_series,
    build_fixed_series,
    summarise_baskets,
)
from basketry.plans.validation import build_comparison, read_official_by_basket
from basketry.scale.scratch import materialize
from basketry.sources import csv_files, reports
from basketry.sources.store import TableStore, derive_namespace
from basketry.sources.tables import read_table

__all__ = [
    "unpivot_prices",
    "unpivot_weights",
    "base_prices",
    "base_weight_shares",
    "attach_base_weights",
    "attach_lagged_weights",
    "weighted_level",
    "chain_links",
    "seed_base_link",
    "chain_product",
    "align_series",
    "level_gaps",
    "multi_series_growth",
    "stack_series",
    "peak_level",
    "latest_period",
    "format_report",
    "coerce_numeric",
    "publish_table",
    "export_csv",
]


def unpivot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the yearly price columns of wide baskets into rows, keeping nulls."""
    return to_long(read_table(spark, data_dir, "basket_wide"), measures=["price"])


def unpivot_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the yearly weight columns of wide baskets into rows, keeping nulls."""
    wide = read_table(spark, data_dir, "basket_wide")
    return to_long(wide, measures=["weight"], keep=[*BASKET_KEYS, "item"])


def base_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base-year price of each panel item."""
    return relatives.base_prices(read_table(spark, data_dir, "basket_panel"))


def base_weight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel item's share of its basket's base-year weight."""
    return weights.compute_base_shares(read_table(spark, data_dir, "basket_panel"))


def attach_base_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to its item's base-year share, used as its weight in the fixed index."""
    panel = read_table(spark, data_dir, "basket_panel")
    shares = weights.compute_base_shares(panel, relatives.find_base_rejections(panel))
    return weights.attach_base_shares(
        panel.select(*BASKET_KEYS, "item", "year", "price"), shares
    )


def attach_lagged_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each price to its item's prior-year share, used as its weight in a chain link."""
    panel = read_table(spark, data_dir, "basket_panel").drop("category")
    shares = weights.with_shares(
        panel.drop("price"), relatives.find_prior_rejections(panel)
    )
    return weights.attach_prior_shares(panel.drop("weight"), shares)


def _get_accepted_basket_years(panel: DataFrame, rejections: DataFrame) -> DataFrame:
    return (
        panel.select(*BASKET_KEYS, "year")
        .distinct()
        .join(rejections, list(BASKET_KEYS), "anti")
    )


def weighted_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed index as the sum of base share times price relative; null if no terms."""
    panel = read_table(spark, data_dir, "basket_panel")
    rejections = materialize(relatives.find_base_rejections(panel))
    terms = relatives.compute_fixed_terms(panel, rejections)
    return relatives.weighted_level(
        series.union_series(terms, _get_accepted_basket_years(panel, rejections))
    )


def _compute_links_and_years(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the chain links and all years of accepted baskets, including pre-base years."""
    panel = read_table(spark, data_dir, "basket_panel")
    panel_from_base = panel.filter(col("year") >= BASE_YEAR)
    rejections = materialize(relatives.find_prior_rejections(panel_from_base))
    terms = relatives.compute_link_terms(panel_from_base, rejections)
    basket_years = _get_accepted_basket_years(panel, rejections)
    return relatives.chain_links(series.union_series(terms, basket_years)), basket_years


def chain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's link as the sum of prior-year share times one-year price relative."""
    return _compute_links_and_years(spark, data_dir)[0]


def seed_base_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each basket's links with a base-year link of 1, regardless of the years it covers."""
    return series.seed_base_link(*_compute_links_and_years(spark, data_dir))


def chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chained index as a cumulative product, for baskets with only positive links."""
    min_link = F.min("link").over(Window.partitionBy(*BASKET_KEYS))
    links = (
        seed_base_link(spark, data_dir)
        .withColumn("lowest", min_link)
        .filter("lowest > 0")
    )
    return series.chain_product(links.drop("lowest"))


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align fixed, chained and official levels for each basket and year present in any series."""
    summary = summarise_baskets(read_table(spark, data_dir, "basket_wide"))
    return series.align_series(
        accepted(build_fixed_series(summary)),
        accepted(build_chained_series(summary)),
        read_official_by_basket(spark, data_dir),
    )


def level_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the official level from each aligned index, even if only one index is accepted."""
    return comparison.level_gaps(align_series(spark, data_dir))


def multi_series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add growth rates for all three series to the comparison."""
    return series.with_growth(build_comparison(spark, data_dir), GROWTH_COLUMN_BY_LEVEL)


def stack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the comparison's non-null levels to one row per basket, year and series."""
    return series.stack_series(
        build_comparison(spark, data_dir), [*BASKET_KEYS, "year"]
    )


def peak_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's maximum level across all three series and all years."""
    return series.peak_level(build_comparison(spark, data_dir))


def latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest comparison row for each basket, even if its levels are null."""
    return series.latest_period(build_comparison(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report's chart points as labels: levels to three decimals, growth in percent."""
    points = report_views.build_chart_series(
        read_table(spark, data_dir, "report_lines")
    )
    return report_views.format_report(
        points, levels=["index_level", "peak_level"], rates=["yoy"]
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and parsed numeric value of each level cell in the published files."""
    lines = read_table(spark, data_dir, "report_lines")
    cells = reports.read_cells(lines, reports.read_headers(lines)).unpivot(
        [*reports.REPORT_FILE_KEYS, "line_no"], list(LEVEL_COLUMNS), "series", "cell"
    )
    return reports.coerce_numeric(
        cells.withColumn("index_level", col("cell")), ["index_level"]
    )


def publish_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the comparison in a catalog namespace, and read it back by its qualified name."""
    location = TableStore(spark, output_dir).location
    store = TableStore(spark, location, derive_namespace(location))
    store.replace("comparison", build_comparison(spark, data_dir))
    return spark.table(f"{store.namespace}.comparison")


def export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the comparison as CSV ordered by basket and year, and read it back."""
    store = TableStore(spark, output_dir)
    comparison_df = store.replace("comparison", build_comparison(spark, data_dir))
    csv_files.export_csv(
        comparison_df, store.path("exports/comparison"), [*BASKET_KEYS, "year"]
    )
    return csv_files.read_export(
        spark, store.path("exports/comparison"), comparison_df.schema
    )
