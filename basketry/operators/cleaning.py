"""Normalise human-formatted prices in delivered files so that they can be parsed as numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    struct,
    transform,
    when,
)

from basketry.defaults import YEARS
from basketry.functions.csv_cells import split_cells, unquote, strip_carriage_return
from basketry.functions.numbers import parse_decimal, strip_price_formatting
from basketry.sources.deliveries import basket_layout, data_lines, typed_rows

_N_TEXT_CELLS = 2


def _normalise_price(cell: Column) -> Column:
    stripped = strip_price_formatting(cell)
    return when(parse_decimal(stripped).isNotNull(), stripped)


def _add_cleaned_text(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Add ``cleaned_text`` and ``n_unreadable``, both null except on well-formed basket lines."""
    layout, n_years = basket_layout(years), len(years)
    text = strip_carriage_return(col("line_text"))
    is_plain = when(
        layout.is_data_line(), col("line_text").rlike(layout.plain_line_pattern())
    )
    is_well_formed = f"array_size(written) = {len(layout.columns)}"
    rewritten = f"""array_join(concat(slice(written, 1, {_N_TEXT_CELLS}), plain,
                               slice(written, {_N_TEXT_CELLS + n_years + 1}, {n_years})), ',', '')"""
    n_unparseable = (
        "array_size(array_remove(prices, '')) - array_size(array_compact(plain))"
    )
    result = struct(
        when(col("is_plain"), text)
        .when(expr(is_well_formed), expr(rewritten))
        .alias("cleaned_text"),
        expr(
            f"CASE WHEN is_plain THEN 0L WHEN {is_well_formed} THEN {n_unparseable} END AS n_unreadable"
        ),
    )
    # A generator stops predicate pushdown from copying these expressions into downstream filters.
    return (
        lines.withColumn("is_plain", is_plain)
        .withColumn(
            "written", when(~col("is_plain"), split_cells(text, keep_quotes=True))
        )
        .withColumn(
            "prices", transform(F.slice("written", _N_TEXT_CELLS + 1, n_years), unquote)
        )
        .withColumn("plain", transform("prices", _normalise_price))
        .select(*lines.columns, inline(array(result)))
    )


def clean_price_lines(lines: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return the data lines of basket files, with their price cells rewritten as plain numbers.

    In ``line_text``, unparseable prices are blanked and non-price cells are unchanged. The output
    also includes ``item``, the typed prices and ``n_unreadable``. That count is null on lines
    with malformed quoting or the wrong number of cells, which are left unchanged.
    """
    layout = basket_layout(years)
    cleaned = _add_cleaned_text(data_lines(lines, layout), years).withColumn(
        "line_text", coalesce("cleaned_text", "line_text")
    )
    typed = typed_rows(cleaned, layout, keep=[*lines.columns, "n_unreadable"])
    price_cols = (f"price_{year}" for year in years)
    return typed.select(*lines.columns, "item", *price_cols, "n_unreadable")


def apply_lossless_price_cleaning(
    lines: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return all delivered lines in a single scan, cleaning only those where no price is lost.

    A line with an unparseable price is left unchanged so that the load rejects its file.
    Blanking the price would understate the published index.
    """
    text = when(col("n_unreadable") == 0, col("cleaned_text")).otherwise(
        col("line_text")
    )
    return (
        _add_cleaned_text(lines, years)
        .withColumn("line_text", text)
        .select(*lines.columns)
    )
