"""Validate delivered CSV files and load them into typed columns.

A delivery consists of one basket file and one official file. Files are represented as *lines*
(``delivery_id, file_kind, line_no, line_text``), so a large file is validated in parallel and
millions of small files in a single scan. Cells map to columns by position, and one invalid line
causes the whole file to be rejected.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    assert_true,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from basketry import files
from basketry.defaults import DELIVERY_KEYS, YEARS
from basketry.functions.csv_cells import (
    CELL_PATTERN,
    split_cells,
    strip_carriage_return,
)
from basketry.functions.numbers import parse_decimal, parse_integer
from basketry.functions.years import measure_columns, alias_exprs, stack
from basketry.scale.skew import salted_join
from basketry.sources.csv_files import read_lines
from basketry.sources.tables import SCHEMAS

_PARSERS = {"double": parse_decimal, "bigint": parse_integer}
# Fast path for cells that are valid without parsing: unformatted numbers too short to overflow.
_SIMPLE_CELL_PATTERNS = {
    "string": CELL_PATTERN,
    "double": r"(?:-?[0-9]{1,99}+(?:\.[0-9]*+)?+)?+",
    "bigint": r"[0-9]{0,18}+",
}


@dataclass(frozen=True)
class Layout:
    """The schema for one kind of file, as ordered (column name, data type) pairs."""

    kind: str
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        """The column names, in order."""
        return [name for name, _ in self.columns]

    def as_text(self) -> "Layout":
        """Return a copy of this layout with every column typed as string."""
        return Layout(self.kind, tuple((name, "string") for name, _ in self.columns))

    def is_data_line(self) -> Column:
        """Return a predicate for non-empty lines of this file kind after the header (line 1)."""
        has_data = r"line_no <> 1 AND line_text NOT IN ('', '\r')"
        return expr(f"file_kind = '{self.kind}' AND {has_data}")

    def plain_line_pattern(self) -> str:
        """Build a regex matching most valid lines and no invalid ones, far cheaper than parsing."""
        row_pattern = ",".join(
            _SIMPLE_CELL_PATTERNS[data_type] for _, data_type in self.columns
        )
        return rf"\A{row_pattern}\r?\z"

    def first_unreadable(self, cells: Column) -> Column:
        """Return the 1-based position of the first non-empty cell that fails to parse as its type.

        The result is 0 if all cells are valid, and null if their count does not match the layout.
        """

        def is_unparseable(cell: Column, index: Column) -> Column:
            is_invalid = when(cell == "", False)
            for data_type, parse in _PARSERS.items():
                positions = [
                    i for i, column in enumerate(self.columns) if column[1] == data_type
                ]
                if positions:
                    is_invalid = is_invalid.when(
                        index.isin(positions), parse(cell).isNull()
                    )
            return is_invalid

        has_expected_size = array_size(cells) == len(self.columns)
        return when(
            has_expected_size, array_position(transform(cells, is_unparseable), True)
        )


def basket_layout(years: Sequence[int] = YEARS) -> Layout:
    """Build the basket layout: item, category, one price per year, then one weight per year."""
    numeric_cols = ((column, "double") for column in measure_columns(years))
    return Layout("basket", (("item", "string"), ("category", "string"), *numeric_cols))


OFFICIAL_LAYOUT = Layout(
    "official", (("year", "bigint"), ("official_index", "double"), ("yoy", "double"))
)
FILE_KINDS = ("basket", "official")


def read_deliveries(
    spark: SparkSession, location: str, input_format: str = "lines"
) -> DataFrame:
    """Read the lines of all deliveries at ``location``.

    The ``lines`` format is a Parquet table of lines. The ``files`` format is a directory with
    ``ID/basket.csv`` and ``ID/official.csv`` for each numeric delivery ID. Top-level files belong
    to delivery 0. Matching files anywhere else raise an error, as they would otherwise be mixed
    into another delivery.
    """
    if not files.exists(spark, location):
        raise FileNotFoundError(f"input location {location} does not exist")
    if input_format == "lines":
        return spark.read.schema(SCHEMAS["delivery_lines"]).parquet(location)
    if input_format != "files":
        raise ValueError(f"unknown input format {input_format!r}")
    root_depth = len(re.split("/+", files.qualify_path(spark, location)))
    depth = size(split("file_path", "/+")) - root_depth
    directory_id = regexp_extract("file_path", r"/([0-9]+)/[^/]+$", 1).try_cast(
        "bigint"
    )
    delivery_id = coalesce(
        when(depth == 1, 0).when(depth == 2, directory_id),
        raise_error(concat("file_path", lit(" is not in a numbered delivery folder"))),
    )
    return read_lines(spark, location, "{basket,official}.csv").select(
        delivery_id.alias("delivery_id"),
        regexp_extract("file_path", r"([^/]+)\.csv$", 1).alias("file_kind"),
        "line_no",
        "line_text",
    )


def _split_line_text() -> Column:
    return split_cells(strip_carriage_return(col("line_text")))


def validate_lines(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Validate lines against ``layouts``, adding ``reason`` and ``cell_no`` (null unless invalid).

    ``reason`` is ``bad_shape`` for malformed quoting or the wrong number of cells, and
    ``not_a_number`` if the cell at ``cell_no`` cannot be parsed.
    """
    error_pos = lit(0)
    for layout in layouts:
        needs_parsing = layout.is_data_line() & ~col("line_text").rlike(
            layout.plain_line_pattern()
        )
        error_pos = when(
            needs_parsing, layout.first_unreadable(_split_line_text())
        ).otherwise(error_pos)
    # Wrap the expression in a generator so Spark evaluates it once per line. As a plain column it
    # would be inlined into every filter and expression that references it.
    return lines.select("*", explode(array(error_pos)).alias("at")).selectExpr(
        *lines.columns,
        "CASE WHEN at IS NULL THEN 'bad_shape' WHEN at > 0 THEN 'not_a_number' END AS reason",
        "nullif(at, 0) AS cell_no",
    )


def summarise_files(validated_df: DataFrame) -> DataFrame:
    """Return one row per delivery with ``n_lines`` and each file's load error in ``KIND_fault``."""
    error_exprs = {
        f"{kind}_fault": f"""CASE
            WHEN NOT bool_or(file_kind = '{kind}') THEN 'missing_{kind}_file'
            WHEN bool_or(file_kind = '{kind}' AND reason IS NOT NULL) THEN 'bad_{kind}_line' END"""
        for kind in FILE_KINDS
    }
    return validated_df.groupBy(*DELIVERY_KEYS).agg(
        *alias_exprs(n_lines="count(*)", **error_exprs)
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return each rejected file's invalid line count and the line and reason of its first error."""
    return (
        validated_df.filter("reason IS NOT NULL")
        .groupBy(*DELIVERY_KEYS, "file_kind")
        .agg(
            *alias_exprs(
                n_bad_lines="count(*)",
                first_bad_line="min(line_no)",
                reason="min_by(reason, line_no)",
            )
        )
    )


def data_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Filter to the layout's file kind, excluding headers and empty lines."""
    return lines.filter(layout.is_data_line())


def typed_rows(lines: DataFrame, layout: Layout, keep: Sequence[str] = ()) -> DataFrame:
    """Parse data lines into the layout's columns. Empty cells and all other lines yield nulls.

    Cells are cast without validation, so rows from files with invalid lines must not be used.
    """

    def cast_cell(index: int, data_type: str) -> str:
        cell = f"get(cells, {index})"
        return f"if({cell} = '', NULL, try_cast({cell} AS {data_type}))"

    cast_exprs = (
        f"{cast_cell(i, data_type)} AS {name}"
        for i, (name, data_type) in enumerate(layout.columns)
    )
    cells = when(layout.is_data_line(), _split_line_text())
    return lines.withColumn("cells", cells).selectExpr(*keep, *cast_exprs)


def parse_lines(lines: DataFrame, *layouts: Layout) -> DataFrame:
    """Validate and parse all lines in one pass, then drop the raw text.

    Adds ``reason``, the columns of every layout, and ``data_of``, which holds the file kind for
    data lines and is null otherwise.
    """
    data_kind = coalesce(
        *(when(layout.is_data_line(), layout.kind) for layout in layouts)
    )
    parsed_df = validate_lines(lines, *layouts).withColumn("data_of", data_kind)
    for layout in layouts:
        parsed_df = typed_rows(parsed_df, layout, keep=parsed_df.columns)
    return parsed_df.drop("line_text", "cell_no")


def select_parsed_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Select a layout's rows from :func:`parse_lines` output, with delivery ID and line number."""
    return parsed_df.filter(col("data_of") == layout.kind).select(
        *DELIVERY_KEYS, "line_no", *layout.names
    )


def load_accepted(
    lines: DataFrame, layout: Layout, rejected_df: DataFrame
) -> DataFrame:
    """Load typed rows with ``delivery_id`` and ``line_no``, excluding rejected deliveries."""
    accepted_df = salted_join(
        data_lines(lines, layout),
        rejected_df.select(*DELIVERY_KEYS),
        DELIVERY_KEYS,
        "anti",
    )
    return typed_rows(accepted_df, layout, keep=[*DELIVERY_KEYS, "line_no"])


def find_load_errors(lines: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return one row for each line that fails validation and for each missing file."""
    invalid_df = (
        validate_lines(lines, basket_layout(years), OFFICIAL_LAYOUT)
        .filter("reason IS NOT NULL")
        .select(
            *DELIVERY_KEYS, "file_kind", "line_no", "reason", "cell_no", "line_text"
        )
    )
    missing_files_df = (
        lines.groupBy(*DELIVERY_KEYS)
        .agg(
            *alias_exprs(
                **{kind: f"bool_or(file_kind = '{kind}')" for kind in FILE_KINDS}
            )
        )
        .select(
            *DELIVERY_KEYS,
            stack({"file_kind": f"'{k}'", "present": k} for k in FILE_KINDS),
        )
        .filter("NOT present")
        .selectExpr(
            *DELIVERY_KEYS, "file_kind", "0L AS line_no", "'missing_file' AS reason"
        )
    )
    return invalid_df.unionByName(missing_files_df, allowMissingColumns=True)


def _read_csv_strict(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    lines = read_lines(spark, location).withColumn("file_kind", lit(layout.kind))
    validated_df = validate_lines(lines, layout)
    error_message = format_string("%s, line %d: %s", "file_path", "line_no", "reason")
    # Assert inside a filter so the check runs on every line regardless of column pruning.
    valid_df = validated_df.filter(
        assert_true(col("reason").isNull(), error_message).isNull()
    )
    return typed_rows(data_lines(valid_df, layout), layout)


def read_basket_csv(
    spark: SparkSession, location: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Read one wide basket from a CSV file or directory. An invalid line fails the query."""
    return _read_csv_strict(spark, location, basket_layout(years))


def read_official_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read one official series from a CSV file or directory. An invalid line fails the query."""
    return _read_csv_strict(spark, location, OFFICIAL_LAYOUT)
