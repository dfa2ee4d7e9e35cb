"""Jobs that prepare official price series."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import SERIES
from basketry.operators import official
from basketry.operators.series import rebase
from basketry.sources.csv_files import export_csv
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table

__all__ = [
    "rebase_series",
    "series_growth",
    "annualize_official",
    "seasonal_adjustment",
]


def rebase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each official series to 1 in the base year so that levels are comparable."""
    levels = official.get_yearly_levels(read_table(spark, data_dir, "official_yearly"))
    return rebase(levels, "official_index", by=SERIES)


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute growth from each official series' levels and compare it with the published rate."""
    return official.recompute_growth(read_table(spark, data_dir, "official_yearly"))


def annualize_official(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly official levels by year, rebase to the base year and export as CSV."""
    store = TableStore(spark, output_dir)
    monthly = read_table(spark, data_dir, "official_monthly")
    yearly = store.replace("official_annual", official.annualize(monthly))
    sort_cols = [*SERIES, "year"]
    export_csv(
        yearly.select(*sort_cols, "official_index", "yoy"),
        store.path("exports/official"),
        sort_cols,
    )
    return yearly


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the monthly official series so that months are comparable."""
    return official.adjust_seasonally(read_table(spark, data_dir, "official_monthly"))
