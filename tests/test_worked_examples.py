"""Test jobs against hand-calculated results on small input tables."""

from datetime import date, datetime
from math import log, sqrt

from basketry.plans import (
    breakdowns,
    estimates,
    indices,
    official,
    quality,
    quotes,
    reports,
    steps,
    updates,
    validation,
)
from tests.support import assert_rows, write_tables


def make_sales_quotes(*rows):
    """Build quotes for basket 1, outlet 1 from ``item, (year, month[, day]), price, quantity``."""
    return [
        (quote_id, 1, item, 1, *[datetime(*(*date_parts, 1)[:3])] * 2, price, quantity)
        for quote_id, (item, date_parts, price, quantity) in enumerate(rows)
    ]


def make_wide_rows(columns, *rows):
    return [dict(zip(["basket_id", *columns.split()], row)) for row in rows]


def test_seasonal_adjustment_removes_pure_seasonality(spark, tmp_path):
    factors = {1: 1.2, 7: 0.8}
    levels = [
        (1, y, m, 50 * factors.get(m, 1.0)) for y in (2020, 2021) for m in range(1, 13)
    ]
    result = official.seasonal_adjustment(
        spark, write_tables(tmp_path, official_monthly=levels)
    )
    expected = [
        (
            1,
            year,
            month,
            50 if (2020, 7) <= (year, month) <= (2021, 6) else None,
            level / 50,
            50,
        )
        for _, year, month, level in levels
    ]
    assert_rows(result, expected)


def test_tornqvist_links_use_mean_shares_of_matched_items(spark, tmp_path):
    # Item a doubles in price, and its share among the matched items goes from 1/2 to 1/4.
    quote_rows = make_sales_quotes(
        ("a", (2020, 1), 1.0, 2.0),
        ("b", (2020, 1), 2.0, 1.0),
        ("a", (2020, 3), 2.0, 1.0),
        ("b", (2020, 3), 2.0, 3.0),
        ("new", (2020, 3), 9.0, 9.0),
        ("other", (2020, 4), 5.0, 1.0),
    )
    result = quotes.monthly_tornqvist(
        spark, write_tables(tmp_path, price_quotes=quote_rows + quote_rows[:1])
    )
    link = 2 ** (3 / 8)
    expected = [(1, 0, None, 1), (3, 2, link, link), (4, 0, None, link)]
    assert_rows(result, [(1, date(2020, month, 1), *rest) for month, *rest in expected])


def test_geks_drifts_less_than_chained_index_after_promotion(spark, tmp_path):
    # Item a's price halves and recovers with shares 1/2, 3/4, 1/4: links are 2^(-5/8) and 2^(1/2).
    quote_rows = make_sales_quotes(
        *(
            ("a", (2020, m), p, q)
            for m, p, q in [(1, 2.0, 1.5), (2, 1.0, 9.0), (3, 2.0, 0.5)]
        ),
        *(("b", (2020, month), 1.0, 3.0) for month in (1, 2, 3)),
    )
    result = estimates.chain_drift_geks(
        spark, write_tables(tmp_path, price_quotes=quote_rows)
    )
    exponents = {1: (0, 0), 2: (-7 / 12, -5 / 8), 3: (-1 / 24, -1 / 8)}
    expected = [
        (1, date(2020, month, 1), 2**geks, 2**chain, 2 ** (chain - geks) - 1)
        for month, (geks, chain) in exponents.items()
    ]
    assert_rows(result, expected)


def test_validation_windows_span_twelve_calendar_months(spark, tmp_path):
    levels = {
        (2020, 1): (1.0, 100.0),
        (2020, 2): (1.0, 100.0),
        (2021, 1): (1.1, 104.0),
        (2021, 2): (1.0, 110.0),
        (2022, 1): (1.21, None),
    }
    data_dir = write_tables(
        tmp_path,
        price_quotes=make_sales_quotes(
            *(("a", month, price, 1.0) for month, (price, _) in levels.items())
        ),
        official_monthly=[(5, *month, level) for month, (_, level) in levels.items()],
        baskets=[{"basket_id": 1, "series_id": 5}],
    )
    expected = [
        (None, None, None, 0, None, None),
        (None, None, None, 0, None, None),
        (0.1, 0.04, 0.06, 1, 0.06, 0.06),
        (0, 0.1, -0.1, 2, -0.02, 0.1),
        (0.1, None, None, 1, -0.1, 0.1),
    ]
    result = quotes.monthly_validation_windows(spark, data_dir)
    assert_rows(
        result, [(1, date(*month, 1), *row) for month, row in zip(levels, expected)]
    )


def test_price_spell_requires_two_changes_and_consecutive_months(spark, tmp_path):
    prices = {1: 1.0, 2: 2.0, 3: 2.0, 4: 2.0, 5: 1.0, 7: 1.0, 8: 4.0}
    quote_rows = make_sales_quotes(
        *(("a", (2020, month, 20), price, None) for month, price in prices.items()),
        ("a", (2020, 3, 5), 99.0, None),
    )
    result = quotes.price_stickiness(
        spark, write_tables(tmp_path, price_quotes=quote_rows, item_catalog=[])
    )
    assert_rows(result, [(None, 2020, 5, 3, 2, 1, 0.6, 4 * log(2) / 3, 3, 3)])


def test_trimmed_mean_gives_boundary_rows_partial_weight(spark, tmp_path):
    # Trimming to cumulative weights 0.08-0.92 retains 0.02 for a, 0.4 for b, 0.42 for c, 0 for d.
    rows = make_wide_rows(
        "item weight_2020 price_2020 price_2021",
        (1, "a", 10.0, 2.0, 1.0),
        (1, "b", 40.0, 1.0, 1.1),
        (1, "c", 45.0, 1.0, 1.2),
        (1, "d", 5.0, 1.0, 9.0),
    )
    result = indices.trimmed_mean_inflation(
        spark, write_tables(tmp_path, basket_wide=rows)
    )
    assert_rows(result, [(1, 2021, 4, 0.1, (-0.01 + 0.04 + 0.084) / 0.84)])


def test_turnover_compares_only_adjacent_years(spark, tmp_path):
    weights = [
        ("a", 2020, 1),
        ("b", 2020, 1),
        ("b", 2021, 1),
        ("c", 2021, 2),
        ("d", 2021, 1),
    ]
    panel = [
        (1, item, None, year, None, weight)
        for item, year, weight in [*weights, ("b", 2023, 1)]
    ]
    result = quality.basket_turnover(spark, write_tables(tmp_path, basket_panel=panel))
    assert_rows(result, [(1, 2021, 2, 1, 1, (0.5 + 0.25 + 0.5 + 0.25) / 2)])


def test_cohort_tilt_weights_baskets_equally(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        basket_wide=make_wide_rows(
            "item category weight_2020 price_2020 price_2025",
            (1, "flat", "rent", 1.0, 1.0, 2.0),
            (1, "loaf", "food", 1.0, 1.0, 1.2),
            (2, "flat", "rent", 700.0, 2.0, 2.5),
        ),
        baskets=[(1, "students"), (2, "students")],
        category_tree=[("rent", None, 1.0), ("food", None, 3.0), ("unused", None, 6.0)],
    )
    expected = [("rent", 0.75, 0.25, 1.5, 0.25), ("food", 0.25, 0.75, 1.2, -0.1)]
    assert_rows(breakdowns.cohort_weight_tilt(spark, data_dir).drop("cohort"), expected)


def test_drivers_rank_by_absolute_contribution_and_then_by_name(spark, tmp_path):
    weights_and_prices = {
        "a": (1, 1.5),
        "B": (1, 0.5),
        "c": (2, 2.0),
        "d": (1, 1.1),
        "e": (1, 1.0),
        "f": (1, 1.2),
    }
    rows = make_wide_rows(
        "item price_2020 weight_2020 price_2021",
        *(
            (1, item, 1.0, *values)
            for item, values in {**weights_and_prices, None: (3, 9.0)}.items()
        ),
    )
    result = breakdowns.top_item_drivers(
        spark, write_tables(tmp_path, basket_wide=rows)
    )
    expected = [
        (1, "c", 0.2),
        (2, "B", -0.05),
        (3, "a", 0.05),
        (4, "f", 0.02),
        (5, "d", 0.01),
    ]
    assert_rows(result.select("place", "item", "contribution"), expected)


def test_excluding_dominant_category_preserves_precision(any_spark, tmp_path):
    rows = make_wide_rows(
        "item category weight_2020 price_2020 price_2021",
        (1, "flat", "rent", 1e18, 1.0, 2.0),
        (1, "loaf", "food", 1.0, 1.0, 1.2),
    )
    result = breakdowns.index_without_category(
        any_spark, write_tables(tmp_path, basket_wide=rows)
    )
    assert_rows(result, [(1, "rent", 2021, 2, 1.2, 0.8), (1, "food", 2021, 2, 2, 0)])


def test_raking_matches_target_margins_and_preserves_odds_ratio(spark, tmp_path):
    # Equal margins and an odds ratio of 3 require a share x such that (x / (1 - x))^2 = 3.
    data_dir = write_tables(
        tmp_path,
        basket_wide=make_wide_rows(
            "category weight_2025",
            (1, "rent", 3.0),
            (1, "food", 1.0),
            (2, "rent", 5.0),
            (2, "food", 5.0),
        ),
        baskets=[{"basket_id": basket_id, "households": 10} for basket_id in (1, 2)],
        category_tree=[("rent", None, 2.0), ("food", None, 2.0)],
    )
    x = sqrt(3) / (1 + sqrt(3))
    expected = [(1, "rent", 0.75, x), (1, "food", 0.25, 1 - x), (2, "rent", 0.5, 1 - x)]
    assert_rows(
        estimates.rake_weights(spark, data_dir), [*expected, (2, "food", 0.5, x)]
    )


def test_vintage_uses_only_revisions_received_by_its_date(spark, tmp_path):
    def make_revision(revision_id, price, revised_month, received_month):
        timestamps = (
            datetime(2026, month, 1) for month in (revised_month, received_month)
        )
        return (revision_id, 1, "a", 2021, price is None, None, price, 1.0, *timestamps)

    data_dir = write_tables(
        tmp_path,
        basket_panel=[(1, "a", None, 2020, 1.0, 1.0), (1, "a", None, 2021, 1.1, 1.0)],
        panel_revisions=[
            make_revision(1, 1.3, 3, 4),
            make_revision(2, 1.9, 2, 8),
            make_revision(3, None, 11, 11),
        ],
    )
    result = updates.index_vintages(spark, data_dir).filter("year = 2021")
    expected = [(1, 1.1, None), (4, 1.1, 0), (7, 1.3, 0.2), (10, 1.3, 0)]
    assert_rows(
        result, [(date(2026, month, 1), 1, 2021, *rest) for month, *rest in expected]
    )


def test_edition_diff_compares_values_and_ignores_formatting(spark, tmp_path):
    editions = {
        1: ["year,index_fixed,index_chain", "2020,1,1", "2021,9,9", "2021,1.1,1.2"],
        4: [
            "index_chain, year ,index_fixed\r",
            "1.0,2020,1e0\r",
            "n/a,2021,1.15",
            "1.3,2022",
        ],
    }
    lines = [
        (7, n, *line)
        for n, texts in editions.items()
        for line in enumerate(texts, start=1)
    ]
    result = reports.report_edition_changes(
        spark, write_tables(tmp_path, report_lines=lines)
    )
    expected = [
        (7, 4, 2021, "index_fixed", 1, 1.1, 1.15, "changed"),
        (7, 4, 2021, "index_chain", 1, 1.2, None, "removed"),
        (7, 4, 2022, "index_chain", 1, None, 1.3, "added"),
    ]
    assert_rows(result, expected)


def test_rebased_gaps_are_independent_of_official_series_base(spark, tmp_path):
    # Half the weight has no price, so the fixed index starts at 0.5 before it is rebased.
    items = [("a", 1.0, 10.0, 12.0), ("b", 1.0, None, None)]
    data_dir = write_tables(
        tmp_path,
        basket_wide=make_wide_rows(
            "item weight_2020 price_2020 price_2021",
            *((n, *item) for n in (1, 100) for item in items),
        ),
        baskets=[{"basket_id": n, "series_id": n} for n in (1, 100)],
        official_yearly=[
            (n, y, n * level) for n in (1, 100) for y, level in [(2020, 1), (2021, 1.1)]
        ],
    )
    result = validation.rebased_comparison(spark, data_dir).filter("year = 2021")
    assert_rows(result, [(n, 2021, 1.2, 0.6, 1.1, 0.1, -0.5, 0.5, n) for n in (1, 100)])


def test_baskets_get_base_year_row_regardless_of_year_coverage(spark, tmp_path):
    prices = [
        (1, "a", 2020, 1.0),
        (2, "a", 2018, 1.0),
        (3, "a", 2020, 1.0),
        (3, "a", 2021, 1.5),
    ]
    prices += [(3, None, 2022, 1.0), (4, "a", 2020, 0.0), (4, "a", 2021, 1.0)]
    panel = [
        (basket_id, item, None, year, price, 1.0)
        for basket_id, item, year, price in prices
    ]
    data_dir = write_tables(tmp_path, basket_panel=panel)
    base_year_rows = [(basket_id, 2020, 1, 1) for basket_id in (1, 2, 3)]
    expected_chained = [*base_year_rows, (3, 2021, 1.5, 1.5), (3, 2022, None, 1.5)]
    assert_rows(steps.chain_product(spark, data_dir), expected_chained)
    expected_fixed = [
        (1, 2020, 1),
        (2, 2018, None),
        (3, 2020, 1),
        (3, 2021, 1.5),
        (3, 2022, None),
    ]
    assert_rows(steps.weighted_level(spark, data_dir), expected_fixed)
