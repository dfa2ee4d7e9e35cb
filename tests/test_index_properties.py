"""Property tests for the fixed-base and chained indices on random complete baskets."""

import numpy as np
import pytest

from basketry.defaults import YEARS
from basketry.operators import formulas, relatives
from basketry.operators.breakdowns import category_contributions
from basketry.operators.imputation import impute_prices
from basketry.operators.reshape import to_long, to_wide
from basketry.operators.wide_index import build_combined_series, summarise_baskets
from tests.support import assert_same_table, make_df, to_pandas

N_BASKETS, N_ITEMS = 20, 7
SHAPE = (N_BASKETS, N_ITEMS, len(YEARS))
PRICES = np.random.default_rng(1).uniform(1, 50, SHAPE)
WEIGHTS = np.random.default_rng(2).uniform(1, 9, SHAPE)


def baskets(spark, prices=PRICES, weights=WEIGHTS):
    rows = [
        (basket_id, f"item {item}", f"category {item % 3}")
        + tuple(None if np.isnan(price) else price for price in prices[basket_id, item])
        + tuple(weights[basket_id, item])
        for basket_id, item in np.ndindex(N_BASKETS, N_ITEMS)
    ]
    return make_df(spark, "basket_wide", rows)


def collect_arrays(df, *columns):
    """Collect the given columns as stacked basket-by-year arrays."""
    sorted_pdf = to_pandas(df).sort_values(["basket_id", "year"])
    return np.stack(
        [sorted_pdf[column].to_numpy().reshape(N_BASKETS, -1) for column in columns]
    )


def compute_levels(wide_df):
    return collect_arrays(
        build_combined_series(summarise_baskets(wide_df)), "index_fixed", "index_chain"
    )


@pytest.fixture(scope="module")
def original(spark):
    return compute_levels(baskets(spark))


def test_indices_start_at_one_and_match_in_second_year(original):
    np.testing.assert_allclose(original[:, :, 0], 1)
    np.testing.assert_allclose(original[0, :, 1], original[1, :, 1])


def test_indices_are_invariant_to_price_and_weight_units(spark, original):
    item_scale = PRICES[:, :, :1] * 100
    year_scale = WEIGHTS[:, :1, :] * 1e-12
    rescaled_df = baskets(spark, PRICES * item_scale, WEIGHTS * year_scale)
    np.testing.assert_allclose(compute_levels(rescaled_df), original)


def test_final_year_weights_do_not_affect_levels(spark, original):
    weights = WEIGHTS.copy()
    weights[:, :, -1] = -PRICES[:, :, 0]
    np.testing.assert_allclose(
        compute_levels(baskets(spark, weights=weights)), original
    )


def test_uniform_inflation_is_measured_exactly(spark):
    expected_levels = 1.03 ** np.arange(len(YEARS))
    actual = compute_levels(baskets(spark, PRICES[:, :, :1] * expected_levels))
    np.testing.assert_allclose(actual, np.broadcast_to(expected_levels, actual.shape))


def test_chained_index_equals_fixed_index_at_constant_quantities(spark):
    fixed, chained = compute_levels(baskets(spark, weights=PRICES * WEIGHTS[:, :, :1]))
    np.testing.assert_allclose(chained, fixed)


def test_alternative_implementations_produce_same_levels(spark, original):
    wide_df = baskets(spark)
    panel_df = to_long(wide_df)
    terms_df = relatives.compute_fixed_terms(
        panel_df, relatives.find_base_rejections(panel_df)
    )
    contributions_df = (
        category_contributions(wide_df).groupBy("basket_id", "year").sum("level_part")
    )
    matched_df = formulas.compute_matched_indices(wide_df)
    np.testing.assert_allclose(
        collect_arrays(matched_df, "index_fixed", "index_chain"), original
    )
    np.testing.assert_allclose(
        collect_arrays(relatives.weighted_level(terms_df), "index_fixed"), original[:1]
    )
    np.testing.assert_allclose(
        collect_arrays(contributions_df, "sum(level_part)"), original[:1]
    )
    np.testing.assert_allclose(
        collect_arrays(formulas.compute_superlative_indices(wide_df), "laspeyres"),
        original[1:],
    )


def test_wide_to_long_round_trip_is_lossless(spark):
    wide_df = baskets(spark)
    assert_same_table(
        to_wide(to_long(wide_df)).drop("refusal").toArrow(), wide_df.toArrow()
    )


def test_imputation_corrects_downward_bias_from_missing_prices(spark):
    expected_levels = 1.05 ** np.arange(len(YEARS))
    prices = PRICES[:, :, :1] * expected_levels
    prices[:, 0, 2:4] = np.nan
    incomplete_df = baskets(spark, prices)
    assert (compute_levels(incomplete_df)[:, :, 2] < expected_levels[2]).all()
    imputed_levels = compute_levels(impute_prices(incomplete_df))
    np.testing.assert_allclose(
        imputed_levels, np.broadcast_to(expected_levels, imputed_levels.shape)
    )
