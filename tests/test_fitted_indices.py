"""Test regression and multilateral indices against brute-force NumPy fits."""

import datetime

import numpy as np
import pandas as pd
import pytest

from basketry.models import matrix_fit, moments
from basketry.models.quality_adjustment import quality_adjusted_index
from basketry.models.raking import rake
from basketry.plans import estimates
from tests.support import assert_rows, make_df, load, to_pandas, write_tables


def assert_estimates_match(result_df, expected):
    """Assert that rows match within tolerance, using the first two columns as the sort key."""
    actual = to_pandas(result_df)
    pdfs = (actual, pd.DataFrame(expected, columns=actual.columns))
    sorted_pdfs = (
        pdf.sort_values(list(actual.columns[:2]), ignore_index=True) for pdf in pdfs
    )
    pd.testing.assert_frame_equal(*sorted_pdfs, rtol=1e-9, atol=1e-10)


def one_hot_encode(values):
    return pd.get_dummies(values, dtype=float)


def test_time_product_index(any_spark, awkward_dir):
    valid_pdf = load(awkward_dir, "basket_panel").query(
        "item.notna() and price > 0 and weight > 0"
    )
    expected = []
    for basket_id, pdf in valid_pdf.groupby("basket_id"):
        connected_years = {2020}
        for _ in pdf.year.unique():
            connected_years = set(
                pdf.year[pdf.item.isin(pdf.item[pdf.year.isin(connected_years)])]
            )
        sqrt_share = np.sqrt(pdf.weight / pdf.groupby("year").weight.transform("sum"))
        year_dummies = one_hot_encode(pdf.year).drop(columns=2020, errors="ignore")
        design = year_dummies.join(one_hot_encode(pdf.item)).mul(sqrt_share, axis=0)
        coefs = np.linalg.lstsq(design, np.log(pdf.price) * sqrt_share)[0]
        effects = {2020: 0, **dict(zip(year_dummies.columns, coefs))}
        expected += [
            (
                basket_id,
                year,
                n,
                np.exp(effects[year]) if year in connected_years else np.nan,
            )
            for year, n in pdf.year.value_counts().items()
        ]
    assert_estimates_match(
        estimates.time_product_index(any_spark, awkward_dir), expected
    )


def test_transitively_connected_years_have_index_levels(spark, tmp_path):
    prices = [("a", 2020, 1), ("a", 2021, 2), ("b", 2021, 5), ("b", 2023, 15)]
    prices += [("c", 2018, 1), ("c", 2019, 2)]
    panel = [(1, item, None, year, price, 1.0) for item, year, price in prices]
    levels_df = estimates.time_product_index(
        spark, write_tables(tmp_path, basket_panel=panel)
    )
    expected = [(2018, None), (2019, None), (2020, 1), (2021, 2), (2023, 6)]
    assert_rows(levels_df.select("year", "index_level"), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_hedonic_index(any_spark, request, data):
    data_dir = request.getfixturevalue(data)
    catalog = load(data_dir, "item_catalog").query("grade.notna() and pack_size > 0")
    wide_pdf = load(data_dir, "basket_wide")
    prices = wide_pdf.filter(regex="item|price").melt("item").query("value > 0")
    observations = prices.assign(year=prices.variable.str[-4:].astype(int)).merge(
        catalog
    )
    expected = []
    for category, pdf in observations.groupby("category"):
        year_dummies = one_hot_encode(pdf.year)
        design = np.column_stack(
            [
                year_dummies,
                np.log(pdf.pack_size),
                pdf.grade,
                one_hot_encode(pdf.brand.map(repr)),
            ]
        )
        penalties = np.eye(design.shape[1])[year_dummies.shape[1] :]
        target = np.concatenate([np.log(pdf.value), np.zeros(len(penalties))])
        coefs = np.linalg.lstsq(np.vstack([design, penalties]), target)[0]
        effects, slopes = (
            dict(zip(year_dummies.columns, coefs)),
            coefs[year_dummies.shape[1] :][:2],
        )
        expected += [
            (
                category,
                year,
                n,
                np.exp(effects[year] - effects.get(2020, np.nan)),
                *slopes,
            )
            for year, n in pdf.year.value_counts().items()
        ]
    assert_estimates_match(estimates.hedonic_index(any_spark, data_dir), expected)


def assert_geary_khamis(parities, data_dir):
    """Assert that parities solve both Geary-Khamis equations, scaled per connected component."""
    quotes = load(data_dir, "price_quotes").drop_duplicates("quote_id")
    valid_pdf = quotes.merge(load(data_dir, "baskets")).query(
        "item.notna() and area.notna() and price > 0 and quantity > 0"
    )
    valid_pdf = valid_pdf.assign(
        year=valid_pdf.observed_at.dt.year,
        spending=valid_pdf.price * valid_pdf.quantity,
    )
    assert len(parities) == len(valid_pdf[["year", "area"]].drop_duplicates())
    for _, pdf in valid_pdf.merge(parities).groupby("year"):
        pdf = pdf.assign(real=pdf.spending / pdf.parity)
        by_item = pdf.groupby("item")
        reference_price = by_item.real.transform("sum") / by_item.quantity.transform(
            "sum"
        )
        by_area = pdf.assign(cost=pdf.quantity * reference_price).groupby("area")
        implied_parities = by_area.spending.sum() / by_area.cost.sum()
        np.testing.assert_allclose(by_area.parity.first(), implied_parities, rtol=1e-9)
        assert (by_area.n_items.first() == by_area.item.nunique()).all()
        for area in pdf.area.unique():
            in_component = pdf.area == area
            for _ in pdf.area.unique():
                in_component = pdf.area.isin(
                    pdf.area[pdf.item.isin(pdf.item[in_component])]
                )
            assert pdf.real[in_component].sum() == pytest.approx(
                pdf.spending[in_component].sum(), rel=1e-9
            )


def test_area_parities(any_spark, awkward_dir):
    parities = to_pandas(estimates.area_price_parities(any_spark, awkward_dir))
    assert_geary_khamis(parities, awkward_dir)
    assert set(parities.parity[parities.area == "island"]) == {1.0}


def test_area_parities_on_sample_data_with_split_baskets(splitting_spark, sample_dir):
    parities = to_pandas(estimates.area_price_parities(splitting_spark, sample_dir))
    assert_geary_khamis(parities, sample_dir)


@pytest.mark.parametrize("n_areas", [200, 5001])
def test_parities_for_long_chain_of_areas(spark, tmp_path, n_areas):
    # Adjacent areas share one item, and each area's prices are 1% higher than the previous area's.
    timestamp = datetime.datetime(2024, 1, 1)
    areas = range(n_areas)
    observations = [(area, item) for area in areas for item in (area, area + 1)]
    data_dir = write_tables(
        tmp_path,
        baskets=[{"basket_id": area, "area": f"{area:04}"} for area in areas],
        price_quotes=[
            (
                i,
                area,
                str(item),
                1,
                timestamp,
                timestamp,
                (1 + item % 7) * 1.01**area,
                1.0 + i % 5,
            )
            for i, (area, item) in enumerate(observations)
        ],
    )
    parities = to_pandas(estimates.area_price_parities(spark, data_dir)).sort_values(
        "area"
    )
    np.testing.assert_allclose(
        parities.parity / parities.parity.iloc[0], 1.01 ** np.array(areas)
    )


def test_parities_for_thousands_of_areas_with_common_item(spark, tmp_path):
    timestamp = datetime.datetime(2024, 1, 1)
    rng = np.random.default_rng(0)
    observations = [
        (area, item) for area in range(6000) for item in [-1, *rng.integers(0, 3000, 3)]
    ]
    data_dir = write_tables(
        tmp_path,
        baskets=[{"basket_id": area, "area": str(area)} for area in range(6000)],
        price_quotes=[
            (i, area, str(item), 1, timestamp, timestamp, *rng.lognormal(size=2))
            for i, (area, item) in enumerate(observations)
        ],
    )
    pdf = load(data_dir, "price_quotes").merge(load(data_dir, "baskets"))
    pdf = pdf.merge(to_pandas(estimates.area_price_parities(spark, data_dir)))
    by_item = pdf.assign(real=pdf.eval("price * quantity / parity")).groupby("item")
    reference_price = by_item.real.transform("sum") / by_item.quantity.transform("sum")
    residuals = (
        (pdf.quantity * (pdf.price / pdf.parity - reference_price))
        .groupby(pdf.area)
        .sum()
    )
    assert len(residuals) == 6000 and residuals.abs().max() < 1e-9


def test_large_year_is_not_fitted_in_single_task(spark, tmp_path, monkeypatch):
    # In 2024, odd and even areas share no items. 2025 is small enough for a single task.
    rng = np.random.default_rng(0)
    observations = [
        (2024, area, area % 2 + item) for area in range(300) for item in (0, 2)
    ]
    observations += [(2025, area, 0) for area in range(5)]
    timestamps = {year: datetime.datetime(year, 1, 1) for year in (2024, 2025)}
    data_dir = write_tables(
        tmp_path,
        baskets=[{"basket_id": area, "area": str(area)} for area in range(300)],
        price_quotes=[
            (
                i,
                area,
                str(item),
                1,
                timestamps[year],
                timestamps[year],
                *rng.lognormal(size=2),
            )
            for i, (year, area, item) in enumerate(observations)
        ],
    )
    original_map_groups = matrix_fit.map_groups
    single_task_years = set()

    def spy_map_groups(df, *args):
        single_task_years.update(row.year for row in df.select("year").collect())
        return original_map_groups(df, *args)

    monkeypatch.setattr(matrix_fit, "map_groups", spy_map_groups)
    monkeypatch.setattr(matrix_fit, "_TASK_CELLS", 100)
    assert_geary_khamis(
        to_pandas(estimates.area_price_parities(spark, data_dir)), data_dir
    )
    assert single_task_years == {2025}


def test_indices_for_basket_exceeding_single_task_limit(
    splitting_spark, tmp_path, monkeypatch
):
    levels = 1 + np.arange(300) % 7 / 10
    observations = [
        (item, n, base_price * levels[n])
        for n in range(300)
        for item, base_price in [("a", 1), ("b", 3)]
    ]
    timestamps = [datetime.datetime(2020 + n // 12, 1 + n % 12, 1) for n in range(300)]
    data_dir = write_tables(
        tmp_path,
        basket_panel=[
            (1, item, None, 2020 + n, price, 1.0) for item, n, price in observations
        ],
        price_quotes=[
            (i, 1, item, 1, timestamps[n], timestamps[n], price, 1.0)
            for i, (item, n, price) in enumerate(observations)
        ],
    )
    monkeypatch.setattr(matrix_fit, "_TASK_CELLS", 100)
    by_year = to_pandas(
        estimates.time_product_index(splitting_spark, data_dir)
    ).sort_values("year")
    by_month = to_pandas(estimates.chain_drift_geks(splitting_spark, data_dir))
    for actual in (by_year.index_level, by_month.sort_values("month_start").index_geks):
        np.testing.assert_allclose(actual, levels, rtol=1e-9)


def test_indices_for_basket_with_thousands_of_periods(any_spark, tmp_path):
    periods = np.arange(5001)
    levels = 1 + periods % 7 / 10
    observations = [
        (item, n, base_price * levels[n])
        for n in periods.tolist()
        for item, base_price in [("a", 1), ("b", 3)]
    ]
    timestamps = [datetime.datetime(2020 + n // 12, 1 + n % 12, 1) for n in periods]
    data_dir = write_tables(
        tmp_path,
        basket_panel=[
            (1, item, None, 2020 + n, price, 1.0) for item, n, price in observations
        ],
        price_quotes=[
            (i, 1, item, 1, timestamps[n], timestamps[n], price, 1.0)
            for i, (item, n, price) in enumerate(observations)
        ],
    )
    by_year = to_pandas(estimates.time_product_index(any_spark, data_dir)).sort_values(
        "year"
    )
    by_month = to_pandas(estimates.chain_drift_geks(any_spark, data_dir)).sort_values(
        "month_start"
    )
    for actual in (by_year.index_level, by_month.index_geks, by_month.index_chain):
        np.testing.assert_allclose(actual, levels, rtol=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        estimates.time_product_index,
        estimates.hedonic_index,
        estimates.area_price_parities,
        estimates.chain_drift_geks,
    ],
)
def test_sparse_fit_matches_dense_fit(
    spark, splitting_spark, sample_dir, monkeypatch, job
):
    dense_estimates = to_pandas(job(spark, sample_dir))
    monkeypatch.setattr(moments, "FEW_LABELS", 0)
    assert_estimates_match(job(splitting_spark, sample_dir), dense_estimates)


def test_raking_with_high_cardinality_categories(spark):
    categories = [f"category {i}" for i in range(20_001)]
    wide_rows = [
        {"basket_id": 1, "category": name, "weight_2025": 1.0} for name in categories
    ]
    tree = [(name, None, 1.0 + i % 3) for i, name in enumerate(categories)]
    raked_df = rake(
        make_df(spark, "basket_wide", wide_rows),
        make_df(spark, "baskets", [{"basket_id": 1, "households": 10**18}]),
        make_df(spark, "category_tree", tree),
    )
    shares = to_pandas(raked_df).set_index("category").raked_share[categories]
    np.testing.assert_allclose(shares, [weight / 40_002 for _, _, weight in tree])


def test_item_is_replaced_only_from_its_successor_chain(any_spark):
    successors = {"A": "M", "M": "Z", "C": "Z", "Z": None}
    catalog = [
        (item, None, "North", 1.0, 1, datetime.date(2020, 1, 1), successor, "dairy")
        for item, successor in successors.items()
    ]
    prices = [
        (1, "A", 2020, 1.0),
        (1, "M", 2021, 1.1),
        (1, "C", 2021, 9.0),
        (1, "Z", 2021, 5.0),
    ]
    prices += [
        (2, "A", 2020, 1.0),
        (2, "C", 2021, 9.0),
        (3, "A", 2020, 1.0),
        (3, "Z", 2021, 1.2),
    ]
    panel = [
        (basket_id, item, None, year, price, 1.0)
        for basket_id, item, year, price in prices
    ]
    levels_df = quality_adjusted_index(
        make_df(any_spark, "basket_panel", panel),
        make_df(any_spark, "item_catalog", catalog),
    )
    actual_df = levels_df.where("year = 2021").select(
        "basket_id", "n_hedonic", "index_adjusted"
    )
    assert_rows(actual_df, [(1, 1, 1.1), (2, 0, 1), (3, 1, 1.2)])


def test_quality_adjustment_reduces_link_variance_with_replacements(spark, sample_dir):
    levels = to_pandas(estimates.replacement_index(spark, sample_dir)).sort_values(
        "year"
    )
    log_links = (
        np.log(levels[["index_adjusted", "index_unadjusted"]])
        .groupby(levels.basket_id)
        .diff()
    )
    assert min(levels.n_overlap.sum(), levels.n_hedonic.sum()) > 0
    assert log_links.index_adjusted.std() < log_links.index_unadjusted.std()


def test_quality_adjustment_separates_pack_size_change_from_inflation(spark):
    def make_catalog_row(item, pack_size, successor=None, category="dairy"):
        return (
            item,
            None,
            "North",
            pack_size,
            1,
            datetime.date(2020, 1, 1),
            successor,
            category,
        )

    def make_panel_rows(basket_id, *prices):
        return [
            (basket_id, item, None, year, price, 1.0) for item, year, price in prices
        ]

    catalog = [
        make_catalog_row("single", 1, "interim"),
        make_catalog_row("interim", 1, "double"),
        make_catalog_row("double", 2),
    ]
    catalog += [
        make_catalog_row("old", 1, "other"),
        make_catalog_row("other", None),
        make_catalog_row("circle", 1, "circle"),
    ]
    # Prices rise by 10%, and a double pack costs twice as much as a single pack.
    panel = make_panel_rows(
        1, ("single", 2020, 1.0), ("double", 2020, 2.0), ("double", 2021, 2.2)
    )
    panel += make_panel_rows(2, ("single", 2020, 1.0), ("double", 2021, 2.2))
    panel += make_panel_rows(
        3, ("old", 2020, 1.0), ("circle", 2020, 1.0), ("other", 2021, 9.0)
    )
    for basket_id in range(10, 400):
        panel += make_panel_rows(
            basket_id, ("single", 2020, 1.0), ("double", 2020, 2.0)
        )
        panel += make_panel_rows(
            basket_id, ("single", 2021, 1.1), ("double", 2021, 2.2)
        )
    levels_df = quality_adjusted_index(
        make_df(spark, "basket_panel", panel), make_df(spark, "item_catalog", catalog)
    )
    actual = {(row.basket_id, row.year): row[2:] for row in levels_df.collect()}

    assert actual[1, 2020] == (0, 0, 0, 1, 1, 0)
    assert actual[1, 2021] == pytest.approx((1, 1, 0, 1.65, 1.1, 0.5))
    assert actual[2, 2021] == pytest.approx((0, 0, 1, 2.2, 1.1, 1), rel=0.02)
    assert actual[3, 2021] == (0, 0, 0, 1, 1, 0)
    assert actual[10, 2021] == pytest.approx((2, 0, 0, 1.1, 1.1, 0))


def test_quality_adjustment_is_unchanged_by_group_splitting(
    spark, splitting_spark, awkward_dir
):
    unsplit_pdf = to_pandas(estimates.quality_adjusted_index(spark, awkward_dir))
    assert (unsplit_pdf.index_adjusted > 0).all() and unsplit_pdf.n_overlap.sum() > 0
    assert_estimates_match(
        estimates.quality_adjusted_index(splitting_spark, awkward_dir), unsplit_pdf
    )
