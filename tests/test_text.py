"""Tests for parsing and formatting cells. All malformed input is synthetic."""

import csv
import itertools

import pytest
from pyspark.sql import functions as F

from basketry.functions.csv_cells import split_cells
from basketry.functions.formatting import format_level, format_rate
from basketry.functions.numbers import (
    parse_decimal,
    parse_integer,
    strip_price_formatting,
)
from basketry.operators.cleaning import clean_price_lines
from basketry.sources.deliveries import OFFICIAL_LAYOUT, basket_layout, validate_lines
from tests.support import assert_rows, make_df


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_parse_decimal(spark):
    expected = {" 1.5 ": 1.5, "+2.": 2, "-.5e1": -5, "0.0E0": 0, "1e-999": 0}
    expected |= dict.fromkeys(
        ["", " ", ".", "NaN", "Infinity", "1e999", "1d", "0x10", "1\n", "١"]
    )
    assert evaluate_column_function(spark, parse_decimal, expected) == expected


def test_parse_integer(spark):
    expected = {" +2020 ": 2020, "-0": 0, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(["", "2020.0", "2e3", str(2**63), "20 20"])
    assert evaluate_column_function(spark, parse_integer, expected) == expected


def test_parse_formatted_prices(spark):
    expected = {
        "$1,200.50": 1200.5,
        " 15 ": 15,
        "€9.99": 9.99,
        "-$3.00": -3,
        "₹ 1,00,000": 100000,
    }
    expected |= dict.fromkeys(["n/a", "", "12%", "USD 5", "1\N{NO-BREAK SPACE}000"])
    assert (
        evaluate_column_function(
            spark, lambda col: parse_decimal(strip_price_formatting(col)), expected
        )
        == expected
    )


def test_format_level_and_rate(spark):
    levels = {1234.5: "1234.500", 1.0005: "1.001", -0.0625: "-0.063", -0.0001: "-0.000"}
    levels |= {-0.0: "0.000", None: "—"}
    rates = {0.07383: "7.4%", -0.0625: "-6.3%", None: "—"}
    assert evaluate_column_function(spark, format_level, levels, "double") == levels
    assert evaluate_column_function(spark, format_rate, rates, "double") == rates


def generate_all_lines(alphabet, max_length):
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for n in lengths
        for chars in itertools.product(alphabet, repeat=n)
    ]


def test_split_cells_matches_stdlib_csv_on_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    lines = generate_all_lines('a", ', 7)
    assert evaluate_column_function(spark, split_cells, lines) == {
        line: parse_strict_csv(line) for line in lines
    }


def test_fast_path_regex_never_matches_invalid_lines(spark):
    lines_df = make_df(
        spark, "line string", [(line,) for line in generate_all_lines('1.-,"e', 6)]
    )
    matched_df = lines_df.filter(
        F.col("line").rlike(OFFICIAL_LAYOUT.plain_line_pattern())
    )
    error_positions_df = matched_df.select(
        OFFICIAL_LAYOUT.first_unreadable(split_cells(F.col("line")))
    )
    assert_rows(error_positions_df.distinct(), [(0,)])


@pytest.mark.parametrize(
    "line, reason, cell_no",
    [
        ('"a,""b""",c,1,\r', None, None),
        ("a,c," + "9" * 400 + ",1", "not_a_number", 3),
        ("a,c,1,n/a", "not_a_number", 4),
        ('"a,c,1,1', "bad_shape", None),
        ("a,c,x", "bad_shape", None),
    ],
    ids=["sound", "overflow", "text", "open quote", "too short"],
)
def test_validate_lines_reports_reason_and_cell_number(spark, line, reason, cell_no):
    lines_df = make_df(spark, "delivery_lines", [(1, "basket", 2, line)])
    validated_df = validate_lines(lines_df, basket_layout([2020]))
    assert_rows(validated_df.select("reason", "cell_no"), [(reason, cell_no)])


def test_cleaning_rewrites_only_prices_and_output_passes_validation(spark):
    years = [2020, 2021]
    texts = [
        "header",
        '"a, ""b""", c ,"$1,200.50",n/a,"1", 2\r',
        "a;b;1;2;3;4",
        "",
        "a,,1,,3,4",
    ]
    lines_df = make_df(
        spark,
        "delivery_lines",
        [(1, "basket", line_no, text) for line_no, text in enumerate(texts, 1)],
    )
    result_df = clean_price_lines(lines_df, years)
    cleaned_df = result_df.filter("n_unreadable IS NOT NULL")
    quarantined_df = result_df.filter("n_unreadable IS NULL").select(*lines_df.columns)
    assert_rows(
        cleaned_df.drop("delivery_id", "file_kind"),
        [
            (2, '"a, ""b""", c ,1200.50,,"1", 2', 'a, "b"', 1200.5, None, 1),
            (5, "a,,1,,3,4", "a", 1, None, 0),
        ],
    )
    assert_rows(quarantined_df, [(1, "basket", 3, texts[2])])
    assert (
        validate_lines(cleaned_df, basket_layout(years))
        .filter("reason IS NOT NULL")
        .isEmpty()
    )
