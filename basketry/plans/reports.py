"""Jobs that process published comparison files."""

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import report_views
from basketry.sources.reports import read_headers, read_levels
from basketry.sources.tables import read_table

__all__ = [
    "read_result_csv",
    "report_summary",
    "report_chart_series",
    "report_edition_changes",
]


def read_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse published files into typed rows regardless of column order, padding or line endings."""
    lines = read_table(spark, data_dir, "report_lines")
    return read_levels(lines, read_headers(lines))


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last year of each report's latest edition, formatted for display."""
    return report_views.summary(read_table(spark, data_dir, "report_lines"))


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's level and growth chart points, with the peak level used for scaling."""
    return report_views.build_chart_series(read_table(spark, data_dir, "report_lines"))


def report_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index levels added, removed or changed between consecutive report editions."""
    return report_views.diff_editions(read_table(spark, data_dir, "report_lines"))
