"""Tests for series and comparison operators, using index levels with known gaps and growth."""

import pytest

from basketry.operators import comparison, series
from basketry.operators.report_views import format_report
from tests.support import assert_rows, make_df

ALIGNED_SCHEMA = (
    "year bigint, index_fixed double, index_chain double, official_index double"
)
# Published fixed, chained and official levels for 2020 to 2025.
PUBLISHED_LEVELS = [
    (2020, 1.0, 1.0, 1.0),
    (2021, 1.0463291521132476, 1.0463291521132476, 1.052575243),
    (2022, 1.124828419202439, 1.1220378543185914, 1.141670102),
    (2023, 1.1621891375736235, 1.16676061414069, 1.185301767),
    (2024, 1.2040002713954596, 1.212307894962524, 1.219244553),
    (2025, 1.29289599792317, 1.291037512047275, 1.26950065),
]


@pytest.fixture(scope="module")
def published(spark):
    return make_df(spark, ALIGNED_SCHEMA, PUBLISHED_LEVELS)


def make_series(spark, column, levels):
    return make_df(spark, f"year bigint, {column} double", levels.items())


def test_level_gaps(published):
    assert_rows(
        comparison.level_gaps(published).select("year", "diff_fixed", "diff_chain"),
        [
            (2020, 0, 0),
            (2021, -0.006246, -0.006246),
            (2022, -0.016842, -0.019632),
            (2023, -0.023113, -0.018541),
            (2024, -0.015244, -0.006937),
            (2025, 0.023395, 0.021537),
        ],
    )


def test_formatted_summary(published):
    summary = comparison.latest_summary(published, by=())
    formatted = format_report(summary, summary.columns[1:3], summary.columns[3:])
    assert_rows(formatted, [(2025, "0.023", "0.022", "7.4%", "6.5%", "4.1%")])


def test_growth_directions(published):
    rows = comparison.growth_gaps(published, by=()).orderBy("year").collect()
    fixed, chained = (
        [row.direction for row in rows if row.series == name]
        for name in ("index_fixed", "index_chain")
    )
    assert fixed == [None, "cooler", "cooler", "cooler", "hotter", "hotter"]
    assert chained == [None, "cooler", "cooler", "hotter", "hotter", "hotter"]


def test_tracking_stats(published):
    assert_rows(
        comparison.tracking_stats(published, by=()),
        [
            ("index_fixed", 6, 0.987959, 0.014140, 0.023395),
            ("index_chain", 6, 0.990809, 0.012149, 0.021537),
        ],
    )


def test_correlation_is_null_for_constant_series(spark):
    aligned = make_df(spark, ALIGNED_SCHEMA, [(2020, 1, None, 1), (2021, 1.5, None, 1)])
    assert_rows(
        comparison.tracking_stats(aligned, by=()),
        [("index_fixed", 2, None, 0.25, 0.5), ("index_chain", 0, None, None, None)],
    )


def test_stack_series_peak_level_and_base_level_check(published):
    assert series.stack_series(published, ["year"]).count() == 18
    assert series.peak_level(published, by=()).first()[0] == 1.29289599792317
    assert [
        row.ok for row in comparison.check_base_level(published, by=()).collect()
    ] == [True] * 3
    without_base = comparison.check_base_level(published, base=2019, by=())
    assert [row.ok for row in without_base.collect()] == [False] * 3


def test_compares_partially_overlapping_series(spark):
    compared = comparison.compare(
        make_series(spark, "index_fixed", {2020: 1, 2021: 1.1}),
        make_series(spark, "index_chain", {2021: 1.2, 2022: 1.3}),
        make_series(spark, "official_index", {2022: 1.25, 2023: 1.4}),
        by=(),
    )
    assert_rows(
        compared,
        [
            (2020, 1, None, None, None, None),
            (2021, 1.1, 1.2, None, None, None),
            (2022, None, 1.3, 1.25, None, 0.05),
            (2023, None, None, 1.4, None, None),
        ],
    )
    assert_rows(
        comparison.latest_summary(compared, by=()),
        [(2023, None, None, None, None, 0.12)],
    )


def test_growth_uses_previous_row_and_is_null_after_zero(spark):
    levels = make_series(spark, "level", {2020: 1, 2023: 1.5, 2024: 0, 2025: 2})
    growth = series.with_growth(levels, {"level": "yoy"}, by=()).drop("level")
    assert_rows(growth, [(2020, None), (2023, 0.5), (2024, -1), (2025, None)])


@pytest.mark.parametrize("base, expected", [(2020, [1, 1.1, 1.2]), (2019, [None] * 3)])
def test_rebasing(spark, base, expected):
    levels = make_series(spark, "level", {2020: 250, 2021: 275, 2022: 300})
    rebased = series.rebase(levels, "level", base, by=()).select(
        "year", "rebased_index"
    )
    assert_rows(rebased, zip([2020, 2021, 2022], expected))
