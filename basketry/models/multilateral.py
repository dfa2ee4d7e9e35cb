"""Multilateral price indices: GEKS across months and Geary-Khamis across areas."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketry.defaults import BASKET_KEYS
from basketry.models.matrix_fit import fit_groups
from basketry.models.moments import (
    FEW_LABELS,
    Design,
    Moments,
    fit_label_effects,
    solve_linear_system,
)
from basketry.operators.quotes import observed_month, observed_year, aggregate_sales
from basketry.scale.skew import salted_join


def _tornqvist_terms(unit_total, spending: np.ndarray, log_price: np.ndarray) -> dict:
    sold = (spending > 0).astype(float)
    return {
        "spending": spending,
        "sold": sold,
        "log": log_price,
        "weighted": spending * log_price,
    }


_TORNQVIST_DESIGN = Design(
    _tornqvist_terms, [("spending", "sold"), ("spending", "log"), ("weighted", "sold")]
)


def _log_tornqvist(moments: Moments, months: np.ndarray) -> np.ndarray:
    """Compute log Tornqvist indices from every month (rows) to each of ``months`` (columns).

    Pairs of months with no item in common are NaN.
    """
    one_hot = np.equal.outer(np.arange(len(moments.labels)), months).astype(float)

    def cross_product(base_term: str, current_term: str) -> np.ndarray:
        return moments.between(base_term, current_term, one_hot)

    base_weighted = cross_product("spending", "log") - cross_product("weighted", "sold")
    current_weighted = cross_product("sold", "weighted") - cross_product(
        "log", "spending"
    )
    with np.errstate(invalid="ignore"):
        base_weighted /= cross_product("spending", "sold")
        current_weighted /= cross_product("sold", "spending")
    return np.where(one_hot, 0, (base_weighted + current_weighted) / 2)


def _solve_geks(moments: Moments) -> list[np.ndarray]:
    """Compute GEKS and chained index levels, processing the months in batches."""
    all_months = np.arange(len(moments.labels))
    log_from_first = -_log_tornqvist(moments, all_months[:1])
    log_geks, log_links = [], []
    for months in np.split(all_months, all_months[FEW_LABELS::FEW_LABELS]):
        log_bilateral = _log_tornqvist(moments, months)
        log_indirect = np.ma.masked_invalid(log_from_first + log_bilateral)
        log_geks.append(log_indirect.mean(axis=0).filled(np.nan))
        log_links.append(log_bilateral[np.maximum(months - 1, 0), months - months[0]])
    return [
        np.exp(np.concatenate(log_geks)),
        np.exp(np.nancumsum(np.concatenate(log_links))),
    ]


def compute_geks_drift(quotes: DataFrame) -> DataFrame:
    """Compute monthly chain drift against GEKS as ``month, index_geks, index_chain, drift``.

    The GEKS level is the geometric mean of the Tornqvist comparisons from the first month via
    every other month. It is transitive, so promotions cannot make it drift.
    """
    levels = fit_groups(
        aggregate_sales(quotes, observed_month()),
        BASKET_KEYS,
        unit="item",
        label="month",
        sums={"spending": "spending", "log_price": "ln(unit_price)"},
        design=_TORNQVIST_DESIGN,
        solve=_solve_geks,
        results=["index_geks", "index_chain"],
        sized_by=quotes,
    )
    return levels.withColumn("drift", expr("index_chain / index_geks - 1"))


def _geary_khamis_terms(unit_total, spending: np.ndarray, quantity: np.ndarray) -> dict:
    share = quantity / unit_total(quantity)
    weighted_logs = share * np.log(spending / quantity)
    ones = np.ones(len(share))
    return {
        "n": ones,
        "spending": spending,
        "share": share,
        "within": share,
        "logs": weighted_logs,
    }


_GEARY_KHAMIS_DESIGN = Design(
    _geary_khamis_terms,
    [("share", "within"), ("logs", "within"), ("share", "spending")],
)


def _solve_geary_khamis(moments: Moments) -> list[np.ndarray]:
    """Solve for the parities as a correction to a regression estimate.

    Starting from the estimate keeps the system well scaled at any price level.
    """
    components = moments.linked_sets()
    free = components != np.arange(len(components))
    estimate = np.exp(-fit_label_effects(moments, free))
    diagonal = moments.between("spending", "share")
    off_diagonal_product = moments.between("share", "spending", estimate[:, None])[:, 0]
    residual = off_diagonal_product - diagonal * estimate
    inverse = estimate + solve_linear_system(
        moments, ("share", "spending"), diagonal, residual, free, scale=estimate
    )
    spending = moments.total("spending")
    real, nominal = (
        np.bincount(components, sums)[components]
        for sums in (spending * inverse, spending)
    )
    return [moments.total("n"), real / nominal / inverse]


def compute_area_parities(quotes: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute Geary-Khamis purchasing power parities as ``year, area, n_items, parity``.

    Common prices are substituted out, which leaves one linear equation per area in the inverse
    parities. The solution is scaled so that real spending equals nominal spending within each set
    of areas connected by shared items. Any number of areas is supported.
    """
    areas = baskets.filter("area IS NOT NULL").select(*BASKET_KEYS, "area")
    parities = fit_groups(
        salted_join(
            aggregate_sales(quotes, observed_year()),
            areas,
            BASKET_KEYS,
            sized_by=quotes,
        ),
        ["year"],
        unit="item",
        label="area",
        sums={"spending": "spending", "quantity": "quantity"},
        design=_GEARY_KHAMIS_DESIGN,
        solve=_solve_geary_khamis,
        results=["n_items", "parity"],
        all_hot=True,
    )
    return parities.withColumn("n_items", col("n_items").cast("bigint"))
