"""Price indices derived from the year effects of a regression on log prices.

There can be far too many item and brand effects for a design matrix. Each affects only its own
rows, so it is eliminated locally in closed form, leaving a linear system in the year effects.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.defaults import BASE_YEAR, BASKET_KEYS, YEARS
from basketry.functions.years import build_year_columns, stack_years
from basketry.models.matrix_fit import fit_groups
from basketry.models.moments import (
    Design,
    Moments,
    fit_label_effects,
    solve_linear_system,
)
from basketry.operators.weights import with_shares

# L2 penalty on the slopes and brand effects in the hedonic loss.
RIDGE = 1.0


def _time_product_terms(unit_total, **sums: np.ndarray) -> dict:
    return {**sums, "within": sums["share"] / unit_total(sums["share"])}


_TIME_PRODUCT_DESIGN = Design(
    _time_product_terms, [("share", "within"), ("logs", "within")]
)


def _solve_time_product(base: int, moments: Moments) -> list[np.ndarray]:
    components = moments.linked_sets()
    is_base = moments.labels == base
    has_level = np.isin(components, components[is_base])
    effects = fit_label_effects(moments, free=has_level & ~is_base)
    return [moments.total("n"), np.where(has_level, np.exp(effects), np.nan)]


def time_product_index(
    panel: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return ``year, n_prices, index_level`` from a share-weighted fit of item and year effects.

    Years not connected to the base year through shared items have no index level.
    """
    valid_rows = panel.filter("item IS NOT NULL AND price > 0 AND weight > 0").select(
        *by, "item", "year", "price", "weight"
    )
    levels = fit_groups(
        with_shares(valid_rows, by=by),
        by,
        unit="item",
        label="year",
        sums={"n": "1", "share": "share", "logs": "share * ln(price)"},
        design=_TIME_PRODUCT_DESIGN,
        solve=partial(_solve_time_product, base),
        results=["n_prices", "index_level"],
        sized_by=valid_rows,
    )
    return levels.withColumn("n_prices", col("n_prices").cast("bigint"))


# Variables of the hedonic regression, each aggregated separately per year.
_HEDONIC_VARIABLES = ("one", "size", "grade", "logs")
_HEDONIC_SUMS = {
    "one_one": "n",
    "one_size": "n * size",
    "one_grade": "n * grade",
    "one_logs": "logs",
    "size_size": "n * size * size",
    "size_grade": "n * size * grade",
    "size_logs": "size * logs",
    "grade_grade": "n * grade * grade",
    "grade_logs": "grade * logs",
}


def _hedonic_terms(unit_total, **sums: np.ndarray) -> dict:
    """Return the cross products, plus terms whose products give the part brand effects absorb."""
    sqrt_weight = np.sqrt(unit_total(sums["one_one"]) + RIDGE)
    return {
        **sums,
        **{term: sums[f"one_{term}"] / sqrt_weight for term in _HEDONIC_VARIABLES},
    }


_HEDONIC_DESIGN = Design(
    _hedonic_terms, [tuple(name.split("_")) for name in _HEDONIC_SUMS]
)


def _solve_hedonic(base: int, moments: Moments) -> list[np.ndarray]:
    """Eliminate the year effects, solve for the two slopes, and back-substitute."""
    years = moments.labels
    variables = _HEDONIC_VARIABLES[1:]

    def get_diagonal(left: str, right: str) -> np.ndarray:
        name = "_".join(sorted([left, right], key=_HEDONIC_VARIABLES.index))
        return moments.total(name) - moments.total(left, times=right)

    def get_row_sums(left: str, right: str) -> np.ndarray:
        return get_diagonal(left, right) - moments.between(left, right)

    year_products = np.array([get_row_sums("one", term) for term in variables])
    diagonal = get_diagonal("one", "one")
    free = np.ones(len(years), bool)
    year_coefs = np.array(
        [
            solve_linear_system(moments, ("one", "one"), diagonal, rhs, free)
            for rhs in year_products
        ]
    )
    cross_products = np.array(
        [
            [get_row_sums(left, right).sum() for right in variables]
            for left in variables[:-1]
        ]
    )
    normal_equations = cross_products - year_products[:-1] @ year_coefs.T
    slopes = np.linalg.solve(
        normal_equations[:, :-1] + RIDGE * np.eye(2), normal_equations[:, -1]
    )
    effects = year_coefs[-1] - slopes @ year_coefs[:-1]
    levels = np.exp(effects - (effects[years == base][0] if base in years else np.nan))
    return [
        moments.total("one_one"),
        levels,
        *(np.full(len(years), slope) for slope in slopes),
    ]


def extract_item_features(catalog: DataFrame) -> DataFrame:
    """Return ``category, brand, size, grade`` for valid items; ``size`` is the log pack size."""
    valid_items = catalog.filter(
        "category IS NOT NULL AND grade IS NOT NULL AND pack_size > 0"
    )
    return valid_items.selectExpr(
        "item", "category", "brand", "ln(pack_size) AS size", "double(grade) AS grade"
    )


def fit_hedonic(
    observations: DataFrame, features: DataFrame, base: int = BASE_YEAR
) -> DataFrame:
    """Fit each category and return ``year, n_prices, index_level, size_slope, grade_slope``.

    ``observations`` holds each item's ``features`` and, per ``year``, the count ``n`` and the sum
    ``logs`` of its log prices. Slopes and brand effects are ridge-penalised; year effects are not.
    """
    levels = fit_groups(
        observations,
        ["category"],
        unit="brand",
        label="year",
        sums=_HEDONIC_SUMS,
        design=_HEDONIC_DESIGN,
        solve=partial(_solve_hedonic, base),
        results=["n_prices", "index_level", "size_slope", "grade_slope"],
        sized_by=features,
    )
    return levels.withColumn("n_prices", col("n_prices").cast("bigint"))


def hedonic_index(
    wide: DataFrame,
    catalog: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
) -> DataFrame:
    """Compute an index per catalog category, holding pack size, grade and brand constant.

    Prices are aggregated per item before the catalog join, so common items cause no skew.
    """

    def build_log_sums(year: int) -> dict[str, str]:
        price = f"price_{year}"
        return {
            f"n_{year}": f"count_if({price} > 0)",
            f"logs_{year}": f"sum(ln({price}))",
        }

    features = extract_item_features(catalog)
    by_year = stack_years(
        years, lambda year: {"n": f"n_{year}", "logs": f"logs_{year}"}
    )
    observations = (
        wide.groupBy("item")
        .agg(*build_year_columns(years, build_log_sums))
        .join(features, "item")
        .select(*features.columns, by_year)
        .filter("n > 0")
    )
    return fit_hedonic(observations, features, base)
