"""A quality-adjusted chained index that tracks items across replacements.

When an item is discontinued and a successor is on sale, the gap between their prices is partly
inflation and partly a change in quality. The quality component, the *quality ratio*, is

1. the ratio of the two prices in the year both were sold (``overlap``), otherwise
2. estimated from the change in pack size and grade with the category's slopes (``hedonic``),
   otherwise
3. unknown, and the pair is excluded like an item without a successor.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, expr, lead

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.functions.years import alias_exprs
from basketry.models.regression import fit_hedonic, extract_item_features
from basketry.operators.hierarchy import find_transitive_successors
from basketry.operators.relatives import with_prior_values
from basketry.operators.series import chain_product
from basketry.scale.ordered import get_top_n_per_group
from basketry.scale.scratch import materialize
from basketry.scale.skew import repartition_by_group, salted_join
from basketry.sources.store import run_concurrently


def _build_price_histories(panel: DataFrame, base: int) -> DataFrame:
    """Return one row per basket, item and priced year, merging duplicates into their unit value."""
    valid_rows = panel.filter(
        f"item IS NOT NULL AND price > 0 AND weight > 0 AND year >= {base}"
    )
    unit_values = (
        repartition_by_group(valid_rows, [*BASKET_KEYS, "item"])
        .groupBy(*BASKET_KEYS, "item", "year")
        .agg(
            *alias_exprs(
                price="sum(weight) / sum(weight / price)", weight="sum(weight)"
            )
        )
    )
    next_year = lead("year").over(
        Window.partitionBy(*BASKET_KEYS, "item").orderBy("year")
    )
    return with_prior_values(unit_values, ["price", "weight"]).withColumn(
        "leaves", ~next_year.eqNullSafe(col("year") + 1)
    )


def _estimate_hedonic_quality(
    histories: DataFrame, catalog: DataFrame, base: int
) -> DataFrame:
    """Estimate the log price explained by size and grade, as ``item, category, log_quality``."""
    features = extract_item_features(catalog)
    log_sums = histories.groupBy("item", "year").agg(
        *alias_exprs(n="count(*)", logs="sum(ln(price))")
    )
    slopes = (
        fit_hedonic(log_sums.join(features, "item"), features, base)
        .select("category", "size_slope", "grade_slope")
        .distinct()
    )
    return salted_join(features, materialize(slopes), ["category"]).selectExpr(
        "item", "category", "size_slope * size + grade_slope * grade AS log_quality"
    )


def _match_replacements(
    histories: DataFrame, successors: DataFrame, quality: DataFrame
) -> DataFrame:
    """Match each outgoing item to its nearest successor priced in the same basket a year later.

    Successor chains can merge, but items that only share a successor do not replace each other.
    """
    with_quality = materialize(salted_join(histories, quality, ["item"], "left"))
    outgoing = with_quality.filter("leaves").withColumn("year", col("year") + 1)
    successor_prices = with_quality.selectExpr(
        *BASKET_KEYS,
        "item AS successor",
        "year",
        "struct(price, prev_price, category, log_quality) AS new",
    )
    candidates = salted_join(
        salted_join(outgoing, successors, ["item"]),
        successor_prices,
        [*BASKET_KEYS, "successor", "year"],
    )
    hedonic_ratio = (
        "if(new.category = category, exp(new.log_quality - log_quality), NULL)"
    )
    return (
        get_top_n_per_group(
            candidates, [*BASKET_KEYS, "item", "year"], [asc("n_steps")], 1
        )
        .selectExpr(
            *BASKET_KEYS,
            "year",
            "weight",
            "new.price / price AS relative",
            f"coalesce(new.prev_price / price, {hedonic_ratio}) AS quality_ratio",
            "if(new.prev_price IS NULL, 'hedonic', 'overlap') AS basis",
        )
        .filter("quality_ratio IS NOT NULL")
    )


def quality_adjusted_index(
    panel: DataFrame, catalog: DataFrame, base: int = BASE_YEAR
) -> DataFrame:
    """Compute index levels per basket and priced year from the base year on, starting at 1.

    A chain link is the mean price relative of the ``n_matched`` continuing items and the
    ``n_overlap`` and ``n_hedonic`` replaced ones, weighted by the previous year's weights.
    ``index_unadjusted`` compares replacement prices directly and ``index_adjusted`` at constant
    quality. ``quality_effect`` is the fraction by which the first exceeds the second.
    """
    histories = materialize(_build_price_histories(panel, base))
    successors, quality = run_concurrently(
        panel.sparkSession,
        lambda: find_transitive_successors(catalog),
        lambda: _estimate_hedonic_quality(histories, catalog, base),
    )
    continuing = histories.selectExpr(
        *BASKET_KEYS,
        "year",
        "prev_weight AS weight",
        "price / prev_price AS relative",
        "1D AS quality_ratio",
        "if(prev_price IS NULL, 'entered', 'matched') AS basis",
    )
    counts = {
        f"n_{b}": f"count_if(basis = '{b}')" for b in ("matched", "overlap", "hedonic")
    }
    links = {
        "index_unadjusted": "sum(weight * relative) / sum(weight)",
        "index_adjusted": "sum(weight * relative / quality_ratio) / sum(weight)",
    }
    levels = (
        continuing.unionByName(_match_replacements(histories, successors, quality))
        .groupBy(*BASKET_KEYS, "year")
        .agg(*alias_exprs(**counts, **links))
    )
    for name in links:
        levels = chain_product(levels.withColumn("link", col(name)), name=name).drop(
            "link"
        )
    return levels.withColumn(
        "quality_effect", expr("index_unadjusted / index_adjusted - 1")
    )
