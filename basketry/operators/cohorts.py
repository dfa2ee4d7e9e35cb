"""Aggregate basket metrics by household cohort and area."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.defaults import BASE_YEAR, BASKET_KEYS, INDEX_COLUMNS, YEARS
from basketry.functions.years import alias_exprs
from basketry.operators.formulas import matched_sums
from basketry.scale.skew import salted_join

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def _aggregate_cube(
    cells: DataFrame, first: str, second: str, *common_keys: str, **measures: str
):
    """Aggregate over a two-column cube; ``grain`` distinguishes null keys from subtotals."""
    grains = {
        f"{first}_{second}": [first, second],
        first: [first],
        second: [second],
        "all": [],
    }
    grain_index = f"1 + 2 * grouping({first}) + grouping({second})"
    grain = f"elt({grain_index}, {', '.join(map(repr, grains))})"
    grouping_sets = [[*dimensions, *common_keys] for dimensions in grains.values()]
    return (
        cells.groupingSets(grouping_sets, first, second, *common_keys)
        .agg(*alias_exprs(grain=grain, **measures))
        .select("grain", first, second, *common_keys, *measures)
    )


def roll_up_household_levels(levels: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute household-weighted mean index levels by cohort, by area, by both and overall."""
    weighted_sums = {level: f"sum(households * {level})" for level in INDEX_COLUMNS}
    cohort_area_sums = (
        levels.dropna(subset=list(INDEX_COLUMNS))
        .join(baskets.filter("households > 0"), list(BASKET_KEYS))
        .groupBy("cohort", "area", "year")
        .agg(
            *alias_exprs(
                n_baskets="count(*)", households="sum(households)", **weighted_sums
            )
        )
    )
    means = {level: f"sum({level}) / sum(households)" for level in INDEX_COLUMNS}
    totals = {column: f"sum({column})" for column in ("n_baskets", "households")}
    return _aggregate_cube(
        cohort_area_sums, "cohort", "area", "year", **totals, **means
    )


def compute_weight_effect(
    wide_df: DataFrame,
    baskets: DataFrame,
    category_tree: DataFrame,
    base: int = BASE_YEAR,
    year: int = YEARS[-1],
) -> DataFrame:
    """Compute the inflation due to deviations from official weights, per cohort and category.

    Baskets are weighted equally within each cohort.
    """
    category_sums = (
        wide_df.groupBy(*BASKET_KEYS, "category")
        .agg(*alias_exprs(**matched_sums(year, base)))
        .filter(f"n_{year} > 0")
    )
    official_weights = category_tree.filter("official_weight > 0").select(
        "category", "official_weight"
    )
    basket_weight = F.sum(f"weight_sum_{year}").over(Window.partitionBy(*BASKET_KEYS))
    cohort_sums = (
        salted_join(category_sums, official_weights, ["category"], sized_by=wide_df)
        .withColumn("basket_weight", basket_weight)
        .join(baskets.filter("cohort IS NOT NULL"), list(BASKET_KEYS))
        .groupBy("cohort", "category", "official_weight")
        .agg(
            *alias_exprs(
                share=f"sum(weight_sum_{year} / basket_weight)",
                value=f"sum(value_{year} / basket_weight)",
            )
        )
    )
    return cohort_sums.selectExpr(
        "cohort",
        "category",
        "share / sum(share) OVER (PARTITION BY cohort) AS cohort_share",
        "official_weight / sum(official_weight) OVER (PARTITION BY cohort) AS official_share",
        "value / share AS category_level",
    ).withColumn(
        "tilt_effect", expr("(cohort_share - official_share) * (category_level - 1)")
    )


def estimate_quote_coverage(quotes: DataFrame, baskets: DataFrame) -> DataFrame:
    """Estimate distinct item and outlet counts by cohort, by year, by both and overall.

    Quotes are pre-aggregated map-side into HyperLogLog sketches per basket and year. The join and
    rollups then operate only on sketches, and quotes do not need to be deduplicated.
    """
    sketch_unions = {c: f"hll_union_agg({c}, true)" for c in ("items", "outlets")}
    cohort_sketches = (
        quotes.filter("item IS NOT NULL AND price > 0")
        .groupBy(*BASKET_KEYS, *alias_exprs(year="bigint(year(observed_at))"))
        .agg(
            *alias_exprs(
                # Hash first, because the sketch ignores empty strings.
                items=f"hll_sketch_agg(xxhash64(item), {SKETCH_BITS})",
                outlets=f"hll_sketch_agg(outlet_id, {SKETCH_BITS})",
            )
        )
        .join(baskets.select(*BASKET_KEYS, "cohort"), list(BASKET_KEYS), "left")
        .groupBy("cohort", "year")
        .agg(*alias_exprs(**sketch_unions))
    )
    estimates = {
        f"n_{name}": f"hll_sketch_estimate({sketch})"
        for name, sketch in sketch_unions.items()
    }
    return _aggregate_cube(cohort_sketches, "cohort", "year", **estimates)
