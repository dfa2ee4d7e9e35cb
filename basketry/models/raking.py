"""Calibrate basket weights to official category weights by iterative proportional fitting.

Each pass scales every category to its official share of all households, and then every basket back
to its own household count. The second step cancels any factor common to all categories, so the
official weights can be used as targets without normalisation.

A (basket, category) cell is always its initial share times a category factor, normalised within
the basket. The cells are therefore materialized once, and each pass writes only one factor per
category.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.years import alias_exprs
from basketry.models.profiles import compute_category_shares
from basketry.scale.scratch import cached, materialize
from basketry.scale.skew import repartition_by_group, salted_join, with_group_aggregates

N_PASSES = 20


def rake(
    wide: DataFrame,
    baskets: DataFrame,
    tree: DataFrame,
    year: int = YEARS[-1],
    n_passes: int = N_PASSES,
) -> DataFrame:
    """Return ``category, start_share, raked_share`` for every basket with households.

    Each basket's shares still sum to 1, and no basket gains a category.
    """
    targets = tree.filter("official_weight > 0").select("category", "official_weight")
    households = baskets.filter("households > 0").select(*BASKET_KEYS, "households")
    shares = compute_category_shares(wide, targets, year)
    cells = materialize(salted_join(shares, households, BASKET_KEYS, sized_by=wide))

    def add_factors_and_totals(factors: DataFrame, df: DataFrame) -> DataFrame:
        with_factors = salted_join(df, factors, ["category"], sized_by=cells)
        aggregates = {"basket_sum": F.sum(col("share") * col("factor"))}
        return with_group_aggregates(
            with_factors, BASKET_KEYS, aggregates, sized_by=cells
        )

    category_totals = cells.groupBy("category").agg(
        *alias_exprs(target="max(official_weight)", start="sum(households * share)")
    )
    # Scale the targets to the household total so that the factors do not underflow or overflow.
    target_scale = (
        category_totals.agg(F.sum("start") / F.sum("target")).first()[0] or 1.0
    )
    next_factor = target_scale * expr(
        "max(official_weight) / sum(households * share / basket_sum)"
    )
    factors = targets.selectExpr("category", "1D AS factor")
    with cached(repartition_by_group(cells, BASKET_KEYS)) as by_basket:
        for _ in range(n_passes):
            by_category = add_factors_and_totals(factors, by_basket).groupBy("category")
            factors = materialize(by_category.agg(next_factor.alias("factor")))
    return add_factors_and_totals(factors, cells).selectExpr(
        *BASKET_KEYS,
        "category",
        "share AS start_share",
        "share * factor / basket_sum AS raked_share"
    )
