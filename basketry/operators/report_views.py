"""Report views over published result files: summaries, chart series and edition diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col

from basketry import files
from basketry.defaults import GROWTH_COLUMN_BY_LEVEL, LEVEL_COLUMNS, TOLERANCE
from basketry.functions.formatting import format_level, format_rate, format_year
from basketry.functions.years import alias_exprs, stack
from basketry.operators.comparison import GAP_COLUMN_BY_INDEX, latest_summary
from basketry.operators.series import peak_level
from basketry.scale.ordered import with_previous
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join
from basketry.sources.csv_files import read_lines
from basketry.sources.reports import (
    REPORT_KEYS,
    get_latest_editions,
    read_headers,
    read_levels,
)


def format_report(
    df: DataFrame, levels: Sequence[str] = (), rates: Sequence[str] = ()
) -> DataFrame:
    """Format level and rate columns as display strings."""
    formatted_levels = {column: format_level(col(column)) for column in levels}
    return df.withColumns(
        formatted_levels | {column: format_rate(col(column)) for column in rates}
    )


def read_latest_levels(lines: DataFrame) -> DataFrame:
    """Parse the data lines of each report's highest-numbered edition into typed rows."""
    return read_levels(lines, get_latest_editions(read_headers(lines))).drop("edition")


def _format_last_line(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    latest = latest_summary(levels, by, order="line_no")
    formatted = format_report(
        latest,
        list(GAP_COLUMN_BY_INDEX.values()),
        list(GROWTH_COLUMN_BY_LEVEL.values()),
    )
    return formatted.withColumn("year", format_year(col("year"))).withColumnRenamed(
        "year", "last_year"
    )


def summary(lines: DataFrame) -> DataFrame:
    """Format each report's last line for display: year, gaps and growth from the previous line."""
    return _format_last_line(read_latest_levels(lines), REPORT_KEYS)


def summarise_report_files(spark: SparkSession, location: str) -> DataFrame:
    """Summarise published CSV files at or below ``location``, with one row per ``file_path``.

    Each row has ``n_lines`` (data lines), ``n_null_levels`` (missing or unparseable levels),
    ``peak_level`` and the formatted :func:`summary` columns, which are null without a data line.
    """
    if not files.exists(spark, location):
        raise FileNotFoundError(f"report location {location} does not exist")
    file_keys = ["file_path"]
    lines = materialize(read_lines(spark, location))
    headers = materialize(read_headers(lines, file_keys))
    levels = read_levels(lines, headers, file_keys)
    metric_exprs = alias_exprs(
        n_lines="count(*)",
        n_null_levels=" + ".join(
            f"count_if({level} IS NULL)" for level in LEVEL_COLUMNS
        ),
        peak_level=f"max(greatest({', '.join(LEVEL_COLUMNS)}))",
    )
    return (
        headers.select(*file_keys)
        .join(levels.groupBy(*file_keys).agg(*metric_exprs), file_keys, "left")
        .join(_format_last_line(levels, file_keys), file_keys, "left")
        .fillna(0, ["n_lines", "n_null_levels"])
    )


def build_chart_series(lines: DataFrame) -> DataFrame:
    """Return each non-null level with its growth from the previous line and the report's peak."""
    levels = materialize(read_latest_levels(lines))
    stacked_levels = stack(
        {
            "series": f"'{level}'",
            "index_level": level,
            "yoy": f"try_divide({level}, previous_{level}) - 1",
        }
        for level in LEVEL_COLUMNS
    )
    levels_with_peak = salted_join(levels, peak_level(levels, REPORT_KEYS), REPORT_KEYS)
    return (
        with_previous(
            levels_with_peak, REPORT_KEYS, ["line_no"], LEVEL_COLUMNS, sized_by=levels
        )
        .select(*REPORT_KEYS, "line_no", "year", "peak_level", stacked_levels)
        .filter("index_level IS NOT NULL")
        .select(
            *REPORT_KEYS,
            "line_no",
            "series",
            "year",
            "index_level",
            "yoy",
            "peak_level",
        )
    )


def _with_adjacent_editions(headers: DataFrame) -> DataFrame:
    """Add the report's previous (``lower``) and next (``higher``) edition to each file header."""
    # The bitwise complement reverses the order of all 64-bit integers without overflowing.
    editions = headers.withColumn("descending", bitwise_not("edition"))
    for name, order in {"lower": "edition", "higher": "descending"}.items():
        editions = with_previous(
            editions, REPORT_KEYS, [order], ["edition"], sized_by=headers
        )
        editions = editions.withColumnRenamed("previous_edition", name)
    return editions.drop("descending")


def diff_editions(lines: DataFrame) -> DataFrame:
    """Return the levels added, removed or changed between consecutive editions.

    Each line is used in two comparisons: as the new side for its own edition and the old side for
    the next. A single aggregation then selects each year's last line and pairs the two sides.
    """
    headers = _with_adjacent_editions(materialize(read_headers(lines)))
    comparison_sides = stack(
        [
            {"newer": "edition", "older": "lower", "side": "'new'"},
            {"newer": "higher", "older": "edition", "side": "'old'"},
        ]
    )
    last_level_exprs = {
        f"{side}_{level}": f"max_by({level}, line_no) FILTER (WHERE side = '{side}')"
        for side in ("old", "new")
        for level in LEVEL_COLUMNS
    }
    stacked_levels = stack(
        {
            "series": f"'{level}'",
            "old_level": f"old_{level}",
            "new_level": f"new_{level}",
        }
        for level in LEVEL_COLUMNS
    )
    change_kind = f"""CASE
        WHEN old_level IS NULL AND new_level IS NOT NULL THEN 'added'
        WHEN new_level IS NULL AND old_level IS NOT NULL THEN 'removed'
        WHEN abs(new_level - old_level) > {TOLERANCE} THEN 'changed' END"""
    return (
        read_levels(lines, headers)
        .select(*REPORT_KEYS, "year", "line_no", *LEVEL_COLUMNS, comparison_sides)
        .dropna(subset=["year", "newer", "older"])
        .groupBy(*REPORT_KEYS, "newer", "older", "year")
        .agg(*alias_exprs(**last_level_exprs))
        .select(*REPORT_KEYS, "newer", "older", "year", stacked_levels)
        .selectExpr(
            *REPORT_KEYS,
            "newer AS edition",
            "year",
            "series",
            "older AS previous_edition",
            "old_level",
            "new_level",
            f"{change_kind} AS change_kind",
        )
        .filter("change_kind IS NOT NULL")
    )
