"""Read published report files, matching columns by header name.

Files are represented as lines (the ``file_keys`` columns, ``line_no, line_text``). Column order
varies by file, so each header is parsed into column indexes that are joined to the file's lines.
Parsing is permissive: no file is rejected, and unparseable values become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, split

from basketry.defaults import LEVEL_COLUMNS
from basketry.functions.numbers import parse_decimal, parse_integer
from basketry.functions.years import alias_exprs
from basketry.scale.ordered import get_top_n_per_group
from basketry.scale.skew import salted_join

REPORT_KEYS = ("report_id",)
REPORT_FILE_KEYS = ("report_id", "edition")
REPORT_COLUMNS = ("year", *LEVEL_COLUMNS)

_PADDING = r"' \t\r'"
_NOT_BLANK = f"btrim(line_text, {_PADDING}) <> ''"


def _last_header_index(name: str) -> Column:
    return expr(
        f"int(array_size(names) - nullif(array_position(reverse(names), '{name}'), 0))"
    )


def read_headers(
    lines: DataFrame, file_keys: Sequence[str] = REPORT_FILE_KEYS
) -> DataFrame:
    """Return one row per file with ``header_no`` and each known column's index in ``COLUMN_at``.

    The header is the first non-blank line. Duplicate column names resolve to the last occurrence.
    Files without a header still produce a row.
    """
    headers_df = lines.groupBy(*file_keys).agg(
        *alias_exprs(
            header_no=f"min(line_no) FILTER (WHERE {_NOT_BLANK})",
            header=f"min_by(line_text, line_no) FILTER (WHERE {_NOT_BLANK})",
        )
    )
    header_names = expr(
        f"transform(split(header, ','), name -> btrim(name, {_PADDING}))"
    )
    return headers_df.withColumn("names", header_names).select(
        *file_keys,
        "header_no",
        *(
            _last_header_index(column).alias(f"{column}_at")
            for column in REPORT_COLUMNS
        ),
    )


def get_latest_editions(headers_df: DataFrame) -> DataFrame:
    """Return the header row for the latest edition of each report."""
    return get_top_n_per_group(headers_df, REPORT_KEYS, [desc("edition")], 1).drop(
        "place"
    )


def read_cells(
    lines: DataFrame, headers_df: DataFrame, file_keys: Sequence[str] = REPORT_FILE_KEYS
) -> DataFrame:
    """Extract the known columns as trimmed strings from data lines of the files in ``headers_df``.

    Any extra columns in ``headers_df`` are passed through to the corresponding file's rows.
    """
    cell_exprs = {
        column: expr(f"btrim(get(cells, {column}_at), {_PADDING})")
        for column in REPORT_COLUMNS
    }
    return (
        salted_join(lines.filter(_NOT_BLANK), headers_df, file_keys)
        .filter("line_no > header_no")
        .withColumn("cells", split("line_text", ","))
        .withColumns(cell_exprs)
        .drop(
            "line_text",
            "cells",
            "header_no",
            *(f"{column}_at" for column in REPORT_COLUMNS),
        )
    )


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles. Empty, invalid and non-finite values are null, not zero."""
    return df.withColumns({column: parse_decimal(col(column)) for column in columns})


def read_levels(
    lines: DataFrame, headers_df: DataFrame, file_keys: Sequence[str] = REPORT_FILE_KEYS
) -> DataFrame:
    """Read rows with :func:`read_cells` and parse the year and index levels as numbers."""
    cells_df = read_cells(lines, headers_df, file_keys)
    return coerce_numeric(cells_df, LEVEL_COLUMNS).withColumn(
        "year", parse_integer(col("year"))
    )
