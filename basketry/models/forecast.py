"""Predicting uncollected prices and nowcasting official inflation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, try_divide

from basketry.defaults import BASKET_KEYS, SERIES, YEARS
from basketry.functions.years import (
    all_positive,
    alias_exprs,
    build_year_columns,
    stack_years,
)
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

# Yearly log changes are clipped to this magnitude to limit the influence of mistyped prices.
MAX_LOG_CHANGE = 0.3
# Row count at which a category, basket or item mean is weighted equally with its prior.
SHRINKAGE = {"category": 3.0, "basket_id": 10.0, "item": 1.0}
# Changes are summed as integer millionths, so a row's own contribution can be subtracted exactly.
_FIXED_POINT_SCALE = 10**6


def _clipped_change(year: int, measure: str = "price") -> str:
    curr = f"{measure}_{year}"
    prev = f"{measure}_{year - 1}"
    clipped = f"greatest(-{MAX_LOG_CHANGE}D, least({MAX_LOG_CHANGE}D, ln({curr}) - ln({prev})))"
    return f"if({all_positive(curr, prev)}, {clipped}, NULL)"


def predict_prices(wide: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return the final year's ``last_price, observed_price, predicted_price`` per basket and item.

    The expected log change is the global mean, refined by the row's category and then by the same
    item in other baskets, plus a basket effect. All means are leave-one-out, so the error on
    observed prices is out-of-sample. A price that has never changed is carried forward. Items
    duplicated within a basket are excluded.
    """
    *earlier_years, prev_year, year = years
    is_constant = (
        " AND ".join(f"price_{y} = price_{prev_year}" for y in earlier_years) or "false"
    )
    items = materialize(
        wide.filter("item IS NOT NULL")
        .groupBy(*BASKET_KEYS, "item")
        .agg(
            *alias_exprs(
                n_rows="count(*)",
                # Hash the category to get a null-safe join key.
                category="max(xxhash64(category))",
                last_price=f"max(price_{prev_year})",
                observed_price=f"max(if(price_{year} > 0, price_{year}, NULL))",
                change=f"max(bigint({_clipped_change(year)} * {_FIXED_POINT_SCALE}))",
                never_moved=f"bool_or({is_constant})",
            )
        )
        .filter("n_rows = 1 AND last_price > 0")
    )
    overall = items.agg(
        *alias_exprs(total="coalesce(sum(change), 0)", n="count(change)")
    ).first()
    features = items.selectExpr(
        "*", f"{overall.total}L AS all_total", f"{overall.n}L AS all_n"
    )
    for key in SHRINKAGE:
        agg_exprs = {
            f"{key}_total": "coalesce(sum(change), 0)",
            f"{key}_n": "count(change)",
        }
        group_sums = items.groupBy(key).agg(*alias_exprs(**agg_exprs))
        features = salted_join(features, group_sums, [key], sized_by=items)

    def leave_one_out_mean(group: str, prior: str, prior_weight: float) -> str:
        total = f"{group}_total - coalesce(change, 0) + {prior_weight}D * {prior}"
        return f"(({total}) / ({group}_n - if(change IS NULL, 0, 1) + {prior_weight}D))"

    global_mean = leave_one_out_mean("all", "0", 1.0)
    category_mean = leave_one_out_mean("category", global_mean, SHRINKAGE["category"])
    item_mean = leave_one_out_mean("item", category_mean, SHRINKAGE["item"])
    basket_mean = leave_one_out_mean("basket_id", global_mean, SHRINKAGE["basket_id"])
    expected = f"if(never_moved, 0, ({item_mean} + {basket_mean} - {global_mean}) / {_FIXED_POINT_SCALE})"
    return features.selectExpr(
        *BASKET_KEYS,
        "item",
        "last_price",
        "observed_price",
        f"last_price * exp({expected}) AS predicted_price",
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the model and of carry-forward."""

    def median_error(estimate_col: str) -> str:
        return f"percentile_approx(abs(ln({estimate_col} / observed_price)), 0.5)"

    metrics = alias_exprs(
        n_observed="count(observed_price)",
        model_error=median_error("predicted_price"),
        carry_forward_error=median_error("last_price"),
    )
    return predictions.agg(*metrics).withColumn(
        "error_ratio", try_divide("model_error", "carry_forward_error")
    )


def _build_series_history(
    wide: DataFrame, baskets: DataFrame, official: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Return the positive ``level_YYYY`` and mean ``change_YYYY`` of each series with baskets."""

    def change_aggs(year: int) -> dict[str, str]:
        change = _clipped_change(year)
        return {f"sum_{year}": f"sum({change})", f"n_{year}": f"count({change})"}

    def level_agg(year: int) -> dict[str, str]:
        return {f"level_{year}": f"max(if(year = {year}, official_index, NULL))"}

    changes = (
        wide.groupBy(*BASKET_KEYS)
        .agg(*build_year_columns(years[1:], change_aggs))
        .join(baskets.select(*BASKET_KEYS, *SERIES), list(BASKET_KEYS))
        .groupBy(*SERIES)
        .agg(
            *build_year_columns(
                years[1:], lambda y: {f"change_{y}": f"sum(sum_{y}) / sum(n_{y})"}
            )
        )
    )
    levels = (
        official.filter("official_index > 0")
        .groupBy(*SERIES)
        .agg(*build_year_columns(years, level_agg))
    )
    return changes.join(levels, list(SERIES), "left")


def nowcast_growth(
    wide: DataFrame,
    baskets: DataFrame,
    official: DataFrame,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return the final year's ``last_yoy, actual_yoy, predicted_yoy`` per series with baskets.

    Official log growth is modelled as the overall basket price change, plus an intercept, plus a
    slope times the deviation of the series' own baskets from that change. Intercept and slope are
    fitted on earlier years only, and default to 0 and 1 when there is no training data.
    """
    *train_years, year = years[1:]
    history = materialize(_build_series_history(wide, baskets, official, years))
    pairs = stack_years(
        train_years, lambda y: {"x": f"change_{y}", "y": _clipped_change(y, "level")}
    )
    yearly_stats = (
        history.select(pairs)
        .groupBy("year")
        .agg(*alias_exprs(sxy="regr_sxy(y, x)", sxx="regr_sxx(y, x)", gap="avg(y - x)"))
    )
    # Regularise the slope towards 1, with the weight of about five series, to stabilise small fits.
    penalty = 5 * 0.01**2
    fit = yearly_stats.agg(
        *alias_exprs(
            constant="coalesce(avg(gap), 0D)",
            slope=f"coalesce((sum(sxy) + {penalty}D) / (sum(sxx) + {penalty}D), 1D)",
        )
    ).first()
    global_mean = history.agg(avg(f"change_{year}")).first()[0] or 0.0
    deviation = f"coalesce(change_{year} - {global_mean!r}D, 0)"
    expected = f"{global_mean + fit.constant!r}D + {fit.slope!r}D * {deviation}"
    return history.selectExpr(
        *SERIES,
        f"level_{year - 1} / level_{year - 2} - 1 AS last_yoy",
        f"level_{year} / level_{year - 1} - 1 AS actual_yoy",
        f"expm1({expected}) AS predicted_yoy",
    ).filter("last_yoy IS NOT NULL")
