"""Test fixed-base and chained indices against hand-calculated levels for a three-item basket."""

import pytest

from basketry.functions.years import measure_columns
from basketry.operators import panel_index, quality
from basketry.operators.reshape import to_long
from basketry.operators.screening import accepted
from basketry.operators.wide_index import (
    build_chained_series,
    build_fixed_series,
    summarise_baskets,
)
from tests.support import assert_rows, make_df

YEARS = (2020, 2021, 2022)
COLUMNS = ["item", "category", *measure_columns(YEARS)]
SCHEMA = "basket_id string, item string, category string, " + ", ".join(
    f"{column} double" for column in measure_columns(YEARS)
)
ROWS = [
    ("rent", "housing", 100, 110, 121, 5, 4, 3),
    ("lunch", "food", 10, 12, 15, 3, 4, 4),
    ("phone", "tech", 50, 45, 45, 2, 2, 3),
]


def changed(target_item=None, **overrides):
    """Return the basket rows with overrides applied to `target_item`, or to all items if None."""
    return [
        dict(zip(COLUMNS, row)) | (overrides if target_item in (None, row[0]) else {})
        for row in ROWS
    ]


# Each scenario holds input rows, then the expected fixed-base and chained levels or rejection reason.
BASKET_SCENARIOS = {
    "complete": (changed(), [1, 1.09, 1.235], [1, 1.09, 1.2426]),
    "a later price missing": (
        changed("lunch", price_2021=None),
        [1, 0.73, 1.235],
        [1, 0.73, 0.4672],
    ),
    "a base price missing": (
        changed("lunch", price_2020=None),
        [0.7, 0.73, 0.785],
        [1, 0.73, 0.8322],
    ),
    "a weight missing": (
        changed("lunch", weight_2020=None),
        [1, 1.042857, 1.121429],
        [1, 1.042857, 1.188857],
    ),
    "a negative weight": (
        changed("phone", weight_2020=-2),
        [1, 1.216667, 1.458333],
        [1, 1.216667, 1.387],
    ),
    "base weights all zero": (changed(weight_2020=0), [None, None, None], [1, 1, 1.14]),
    "a year without prices": (changed(price_2021=None), [1, None, 1.235], [1, 1, 1]),
    "last price zero": (
        changed("lunch", price_2022=0),
        [1, 1.09, 0.785],
        [1, 1.09, 0.6976],
    ),
    "middle price zero": (
        changed("lunch", price_2021=0),
        [1, 0.73, 1.235],
        "zero_prior_price",
    ),
    "base price zero": (
        changed("lunch", price_2020=0),
        "zero_base_price",
        "zero_prior_price",
    ),
    "last prices all zero": (changed(price_2022=0), [1, 1.09, 0], "nonpositive_link"),
    "an item repeated": (changed() + changed()[1:2], "repeated_item", "repeated_item"),
    "an item unnamed": (
        changed("lunch", item=None),
        [0.7, 0.73, 0.785],
        [1, 0.73, 0.4672],
    ),
}


@pytest.fixture(scope="module")
def wide(spark):
    rows = [
        {"basket_id": name, **row}
        for name, scenario in BASKET_SCENARIOS.items()
        for row in scenario[0]
    ]
    return make_df(spark, SCHEMA, rows)


@pytest.fixture(scope="module")
def complete(wide):
    return wide.filter("basket_id = 'complete'").drop("basket_id")


@pytest.fixture(scope="module", params=["wide", "long"])
def outcomes(request, wide):
    """Compute fixed-base and chained rows for all scenarios at once, as independent baskets."""
    if request.param == "wide":
        summary_df = summarise_baskets(wide, YEARS)
        result_dfs = build_fixed_series(summary_df, YEARS), build_chained_series(
            summary_df, YEARS
        )
    else:
        panel_df = to_long(wide, YEARS)
        result_dfs = panel_index.fixed_index(panel_df), panel_index.chained_index(
            panel_df
        )
    return [df.orderBy("year").collect() for df in result_dfs]


@pytest.mark.parametrize("variant", BASKET_SCENARIOS)
def test_index_levels_and_rejection_reasons(outcomes, variant):
    _, *expectations = BASKET_SCENARIOS[variant]
    for rows, level_col, expected in zip(
        outcomes, ["index_fixed", "index_chain"], expectations
    ):
        scenario_rows = [row for row in rows if row.basket_id == variant]
        if isinstance(expected, str):
            assert {row.refusal for row in scenario_rows} == {expected}
        else:
            assert {row.refusal for row in scenario_rows} == {None}
            assert [row[level_col] for row in scenario_rows] == pytest.approx(
                expected, abs=1e-6
            )


def test_single_basket_needs_no_grouping_key(complete):
    summary_df = summarise_baskets(complete, YEARS, by=())
    assert_rows(
        accepted(build_fixed_series(summary_df, YEARS, by=())),
        [(2020, 1, None), (2021, 1.09, 0.09), (2022, 1.235, 0.133028)],
    )
    assert_rows(
        accepted(build_chained_series(summary_df, YEARS, by=())),
        [(2020, 1, 1, None), (2021, 1.09, 1.09, 0.09), (2022, 1.14, 1.2426, 0.14)],
    )


def test_empty_basket_returns_only_chained_base_row(complete):
    summary_df = summarise_baskets(complete.limit(0), YEARS, by=())
    assert_rows(build_fixed_series(summary_df, YEARS, by=()), [])
    assert_rows(
        accepted(build_chained_series(summary_df, YEARS, by=())), [(2020, 1, 1, None)]
    )


def test_years_before_base_appear_only_in_fixed_series(complete):
    summary_df = summarise_baskets(complete, YEARS, base=2021, by=())
    fixed_df = build_fixed_series(summary_df, YEARS, by=()).select(
        "year", "index_fixed"
    )
    chained_df = build_chained_series(summary_df, YEARS, base=2021, by=()).select(
        "year", "index_chain"
    )
    assert_rows(
        fixed_df, [(2020, 0.4 / 1.1 + 0.4 / 1.2 + 0.2 / 0.9), (2021, 1), (2022, 1.14)]
    )
    assert_rows(chained_df, [(2021, 1), (2022, 1.14)])


def test_chained_index_does_not_forward_fill_missing_year(complete):
    panel_df = to_long(complete, YEARS, keep=["item"]).filter(
        "item <> 'lunch' OR year <> 2021"
    )
    chained_df = panel_index.chained_index(panel_df, by=()).select(
        "year", "index_chain"
    )
    assert_rows(chained_df, [(2020, 1), (2021, 0.73), (2022, 0.778667)])


def test_quality_metrics_report_missing_prices_and_duplicates(wide):
    metrics_df = quality.compute_quality_metrics(wide, YEARS).filter("year = 2021")
    by_scenario = {row.basket_id: row for row in metrics_df.collect()}
    metrics = by_scenario["a later price missing"]
    assert (
        metrics.n_missing_price,
        metrics.share_sum,
        metrics.priced_share,
    ) == pytest.approx((1, 1, 0.6))
    assert by_scenario["an item repeated"].n_duplicate_rows == 1


@pytest.mark.parametrize(
    "years, base", [((2020, 2022), 2020), (YEARS, 2019), ((), 2020)]
)
def test_invalid_years_are_rejected(wide, years, base):
    with pytest.raises(ValueError):
        summarise_baskets(wide, years, base)
