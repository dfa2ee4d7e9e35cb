"""Score price quotes for recording errors.

A quote's features are its deviation from the item's reference price and whether it was on
promotion. The model is the error rate among labelled quotes for each combination of features.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from basketry.functions.years import alias_exprs
from basketry.operators.quotes import BASKET_ITEM_KEYS, observed_year
from basketry.scale.skew import repartition_by_group, with_group_aggregates

# Band boundaries for the absolute log deviation from the reference price.
DEVIATION_BANDS = (0.03, 0.06, 0.1, 0.15, 0.2, 0.35, 0.6, 1.2)
# Deviation at which the prior error probability is 0.5.
EVEN_ODDS_DEVIATION = 0.4
# Weight of the prior, as an equivalent number of labelled quotes.
PRIOR_PSEUDOCOUNT = 3
# Log prices are summed as fixed-point integers so that reruns give identical results.
_FIXED_POINT_SCALE = 10**6


def _add_reference_price(
    quotes: DataFrame, keys: list[str], output_col: str, sized_by: DataFrame
) -> DataFrame:
    """Add the group's mean non-promotional log price, excluding the highest and lowest values."""
    regular_log_price = expr("if(on_promo, NULL, log_price)")
    agg_funcs = {"n": count, "total": F.sum, "lowest": F.min, "highest": F.max}
    aggregates = {
        name: agg_func(regular_log_price) for name, agg_func in agg_funcs.items()
    }
    return (
        with_group_aggregates(quotes, keys, aggregates, sized_by=sized_by)
        .withColumn(
            output_col, expr("if(n > 2, (total - lowest - highest) / (n - 2), NULL)")
        )
        .drop(*agg_funcs)
    )


def build_quote_features(quotes: DataFrame) -> DataFrame:
    """Deduplicate priced quotes and compute each one's ``deviation`` and deviation ``band``.

    The reference price is per item, outlet and year, falling back to all of the item's outlets.
    """
    valid_quotes = quotes.filter("item IS NOT NULL AND price > 0").select(
        *BASKET_ITEM_KEYS,
        "outlet_id",
        observed_year(),
        "quote_id",
        "on_promo",
        "is_error",
        *alias_exprs(log_price=f"bigint(ln(price) * {_FIXED_POINT_SCALE})"),
    )
    features = repartition_by_group(valid_quotes, BASKET_ITEM_KEYS).distinct()
    for name, keys in {
        "at_outlet": ["year", "outlet_id"],
        "anywhere": ["year"],
    }.items():
        features = _add_reference_price(
            features, [*BASKET_ITEM_KEYS, *keys], name, valid_quotes
        )
    abs_band = " + ".join(f"int(abs(deviation) > {edge})" for edge in DEVIATION_BANDS)
    return features.withColumn(
        "deviation",
        expr(
            f"(log_price - coalesce(at_outlet, anywhere, log_price)) / {_FIXED_POINT_SCALE}"
        ),
    ).selectExpr(
        "quote_id",
        "year",
        "is_error",
        "deviation",
        f"int(sign(deviation)) * ({abs_band}) AS band",
        "coalesce(int(on_promo), -1) AS promo",
    )


def fit_error_rates(labelled: DataFrame) -> DataFrame:
    """Count ``n_checked`` and ``n_errors`` per band and promotion state (at most 51 rows)."""
    counts = alias_exprs(n_checked="count(is_error)", n_errors="count_if(is_error)")
    return labelled.filter("is_error IS NOT NULL").groupBy("band", "promo").agg(*counts)


def score_quotes(features: DataFrame, rates: DataFrame) -> DataFrame:
    """Return ``quote_id, is_error, error_score``. The prior dominates with few or no labels."""
    prior = (
        f"deviation * deviation / (deviation * deviation + {EVEN_ODDS_DEVIATION**2}D)"
    )
    smoothed_errors = f"coalesce(n_errors, 0) + {PRIOR_PSEUDOCOUNT} * {prior}"
    return features.join(broadcast(rates), ["band", "promo"], "left").selectExpr(
        "quote_id",
        "is_error",
        f"({smoothed_errors}) / (coalesce(n_checked, 0) + {PRIOR_PSEUDOCOUNT}) AS error_score",
    )
