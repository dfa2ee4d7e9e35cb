"""Tests for sketches, weighted sampling and bootstrap estimates against exact values."""

import numpy as np
import pandas as pd
import pytest

from basketry.models.bootstrap import (
    bootstrap_level,
    poisson_quantiles,
    compute_resampled_levels,
)
from basketry.operators import sampling
from basketry.plans import estimates, quality, quotes
from basketry.plans.quality_sql import YEARLY_RELATIVES
from basketry.sources.tables import read_table
from tests.support import assert_same_table, make_df, load, run_sql, to_pandas


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    relatives_sql = f"SELECT category, year, list(relative ORDER BY relative) FROM {YEARLY_RELATIVES}"
    exact = (
        run_sql(data_dir, f"{relatives_sql} GROUP BY ALL")
        .to_pandas()
        .itertuples(index=False)
    )
    values_by_group = {(category, year): values for category, year, values in exact}
    estimated = quality.approx_relative_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(values_by_group)
    for category, year, n, *quantiles in estimated:
        values = values_by_group[category, year]
        assert n == len(values)
        for q, quantile in zip([0.05, 0.5, 0.95], quantiles):
            ranks = np.clip([np.floor((q - 0.01) * n), np.ceil((q + 0.01) * n)], 1, n)
            low, high = values[ranks.astype(int) - 1]
            assert low <= quantile <= high


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT ['cohort_year', 'cohort', 'year', 'all'][1 + grouping(cohort, year)] AS grain,
            cohort, year, count(DISTINCT item) AS items, count(DISTINCT outlet_id) AS outlets
        FROM (SELECT *, year(observed_at) AS year FROM price_quotes)
        LEFT JOIN baskets USING (basket_id)
        WHERE item IS NOT NULL AND price > 0 GROUP BY CUBE (cohort, year)""",
    )
    exact_counts = {
        tuple(row.values())[:3]: tuple(row.values())[3:] for row in exact.to_pylist()
    }
    coverage = quotes.approx_quote_coverage(spark, data_dir).collect()
    estimated = {row[:3]: row[3:] for row in coverage}
    assert estimated == {
        group: pytest.approx(counts, rel=0.05) for group, counts in exact_counts.items()
    }


def test_draws_are_proportional_to_weights_and_sum_to_sample_size(any_spark, data_dir):
    valid_df = load(data_dir, "basket_wide").query("item.notna() and weight_2025 > 0")
    weights = valid_df.groupby(["basket_id", "item"]).weight_2025.sum()
    shares = weights / weights.groupby("basket_id").transform("sum")
    sample_df = to_pandas(estimates.sample_items_by_weight(any_spark, data_dir))
    sample_df = sample_df.set_index(["basket_id", "item"])
    draws = sample_df.draws.reindex(shares.index, fill_value=0)
    np.testing.assert_allclose(sample_df.share, shares[sample_df.index])
    assert (sample_df.draws > 0).all() and (
        draws.groupby("basket_id").sum() == 25
    ).all()
    assert ((draws - 25 * shares).abs() < 1 - 1e-9).all()


def test_weighted_sampling_is_unbiased(spark):
    weights = {"a": 1.0, "b": 1.0, "c": 2.0, "d": 2.0, "e": 94.0}
    rows = [
        {"basket_id": basket_id, "item": item, "weight_2025": weight}
        for basket_id in range(4000)
        for item, weight in weights.items()
    ]
    sample_df = sampling.draw_by_weight(make_df(spark, "basket_wide", rows))
    totals = dict(sample_df.groupBy("item").sum("draws").collect())
    assert totals == {
        item: pytest.approx(1000 * w, abs=120) for item, w in weights.items()
    }


def test_bootstrap_standard_error_is_close_to_linearised_estimate(spark, data_dir):
    valid_df = load(data_dir, "basket_wide").query(
        "item.notna() and weight_2020 > 0 and price_2020 > 0 and price_2025 > 0"
    )
    relative = valid_df.price_2025 / valid_df.price_2020
    basket = valid_df.basket_id
    share = valid_df.weight_2020 / valid_df.weight_2020.groupby(basket).transform("sum")
    level = (share * relative).groupby(basket).sum()
    linearised_error = np.sqrt(
        ((share * (relative - basket.map(level))) ** 2).groupby(basket).sum()
    )

    result = to_pandas(estimates.bootstrap_index_error(spark, data_dir))
    result = result.set_index("basket_id").sort_index()
    pd.testing.assert_series_equal(
        result.n_items, basket.groupby(basket).size(), check_names=False
    )
    np.testing.assert_allclose(result.index_level, level, rtol=1e-12)
    assert (relative.groupby(basket).min() - 1e-9 <= result.low).all()
    assert (result.low <= result.high).all()
    assert (result.high <= relative.groupby(basket).max() + 1e-9).all()
    is_close = (
        result.std_error - linearised_error
    ).abs() <= 0.25 * linearised_error + 1e-9
    assert is_close[result.n_items >= 30].mean() >= 0.9


@pytest.mark.parametrize("copies", [20, 5000])
def test_duplicate_rows_are_resampled_independently(spark, copies):
    rows = [
        {
            "basket_id": 1,
            "item": "same",
            "weight_2020": 1.0,
            "price_2020": 1.0,
            "price_2025": price,
        }
        for price in [1.0, 2.0] * copies
    ]
    result = bootstrap_level(make_df(spark, "basket_wide", rows)).first()
    assert result.n_items == 2 * copies
    assert result.std_error == pytest.approx(0.5 / np.sqrt(2 * copies), rel=0.2)


@pytest.mark.parametrize("copies", [1, 65, 10**9])
def test_resample_counts_match_poisson_moments(copies):
    z_scores = (poisson_quantiles(copies) - copies) / np.sqrt(copies)
    moments = [np.mean(z_scores**power) for power in (1, 2, 3)]
    assert moments == pytest.approx([0, 1, 1 / np.sqrt(copies)], abs=0.005)


def test_extra_resamples_replace_empty_ones():
    weights = np.array([1.0, 0, 2, 0, 1, 1])
    assert compute_resampled_levels(weights * np.arange(6), weights, 3).tolist() == [
        0,
        2,
        4,
    ]


@pytest.mark.parametrize("draw", [sampling.draw_by_weight, bootstrap_level])
def test_random_results_do_not_depend_on_row_order(
    spark, splitting_spark, awkward_dir, draw
):
    original_df = read_table(spark, awkward_dir, "basket_wide")
    reordered_df = read_table(splitting_spark, awkward_dir, "basket_wide").repartition(
        5, "price_2021"
    )
    assert_same_table(draw(reordered_df).toArrow(), draw(original_df).toArrow())
