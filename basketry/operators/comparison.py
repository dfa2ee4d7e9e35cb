"""Compare a basket's indices with its official series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from basketry.defaults import (
    BASE_YEAR,
    BASKET_KEYS,
    GROWTH_COLUMN_BY_LEVEL,
    INDEX_COLUMNS,
    LEVEL_COLUMNS,
    TOLERANCE,
)
from basketry.functions.years import alias_exprs, stack
from basketry.operators.series import (
    align_series,
    latest_period,
    rebase,
    union_series,
    with_growth,
)

GAP_COLUMN_BY_INDEX = {"index_fixed": "diff_fixed", "index_chain": "diff_chain"}


def level_gaps(aligned: DataFrame) -> DataFrame:
    """Add the difference between each index and the official level, null if either is null."""
    return aligned.withColumns(
        {
            gap: expr(f"{level} - official_index")
            for level, gap in GAP_COLUMN_BY_INDEX.items()
        }
    )


def compare(*series: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Align the index and official series and add the level gaps, without rebasing.

    Every accepted basket has a chained level in its base year, so groups without one, such as
    the official series of a rejected basket, are filtered out. The result is partitioned by basket,
    so downstream summaries need no further shuffle.
    """
    combined = union_series(*series)
    aligned = align_series(combined.repartition(*by) if by else combined, by=by)
    has_index = count("index_chain").over(Window.partitionBy(*by)) > 0
    return level_gaps(aligned.withColumn("kept", has_index).filter("kept").drop("kept"))


def rebase_series(
    aligned: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Rebase the fixed-base and official series to 1 in the base year, matching the chained index.

    ``fixed_base`` and ``official_base`` hold the divisors. A series whose base level is missing or
    zero is null in every year.
    """
    base_columns = {"index_fixed": "fixed_base", "official_index": "official_base"}
    for level, base_column in base_columns.items():
        rebased = rebase(aligned, level, base, by).drop(level)
        aligned = rebased.withColumnsRenamed(
            {"rebased_index": level, "base_level": base_column}
        )
    return level_gaps(aligned).select(
        *by,
        "year",
        *LEVEL_COLUMNS,
        *GAP_COLUMN_BY_INDEX.values(),
        *base_columns.values(),
    )


def latest_summary(
    aligned: DataFrame, by: Sequence[str] = BASKET_KEYS, order: str = "year"
) -> DataFrame:
    """Return the year, both level gaps and all three growth rates for each group's latest row."""
    last_two_periods = with_growth(
        latest_period(aligned, by, order, n=2), GROWTH_COLUMN_BY_LEVEL, by, order
    )
    return level_gaps(latest_period(last_two_periods, by, order)).select(
        *by, "year", *GAP_COLUMN_BY_INDEX.values(), *GROWTH_COLUMN_BY_LEVEL.values()
    )


def check_base_level(
    aligned: DataFrame, base: int = BASE_YEAR, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Check that each series equals 1 in the base year. A missing level fails the check.

    Returns ``series, base_level, ok`` per group and series.
    """
    base_level_exprs = alias_exprs(
        **{level: f"max(if(year = {base}, {level}, NULL))" for level in LEVEL_COLUMNS}
    )
    return (
        aligned.groupBy(*by)
        .agg(*base_level_exprs)
        .unpivot(list(by), list(LEVEL_COLUMNS), "series", "base_level")
        .withColumn("ok", expr(f"(abs(base_level - 1) <= {TOLERANCE}) IS TRUE"))
    )


def tracking_stats(aligned: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Compute each index's correlation with, and absolute gaps from, the official series.

    Only years present in both series are used. The correlation is null if either is constant.
    """
    paired_levels = stack(
        {
            "series": f"'{level}'",
            "own": f"if(official_index IS NULL, NULL, {level})",
            "official": f"if({level} IS NULL, NULL, official_index)",
        }
        for level in INDEX_COLUMNS
    )
    both_nonconstant = (
        f"least(max(own) - min(own), max(official) - min(official)) >= {TOLERANCE}"
    )
    pearson = (
        "try_divide(covar_pop(own, official), stddev_pop(own) * stddev_pop(official))"
    )
    statistics = alias_exprs(
        n_years="count(own)",
        correlation=f"if({both_nonconstant}, greatest(-1D, least(1D, {pearson})), NULL)",
        mean_abs_gap="avg(abs(own - official))",
        max_abs_gap="max(abs(own - official))",
    )
    return aligned.select(*by, paired_levels).groupBy(*by, "series").agg(*statistics)


def growth_gaps(aligned: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Compute index growth minus official growth, labelled ``hotter``, ``cooler`` or ``equal``."""
    growth_rates = stack(
        {"series": f"'{level}'", "yoy": GROWTH_COLUMN_BY_LEVEL[level]}
        for level in INDEX_COLUMNS
    )
    direction = expr(f"""CASE WHEN yoy_gap > {TOLERANCE} THEN 'hotter'
                 WHEN yoy_gap < -{TOLERANCE} THEN 'cooler'
                 WHEN yoy_gap IS NOT NULL THEN 'equal' END""")
    return (
        with_growth(aligned, GROWTH_COLUMN_BY_LEVEL, by)
        .select(*by, "year", growth_rates, "yoy_official")
        .withColumn("yoy_gap", expr("yoy - yoy_official"))
        .withColumn("direction", direction)
    )


def build_series_facts(
    aligned: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Unpivot to one row per non-null level, with its growth and gaps from the official series."""

    def build_fact_exprs(level: str) -> dict[str, str]:
        is_index = level in INDEX_COLUMNS
        return {
            "series": f"'{level}'",
            "index_level": level,
            "yoy": GROWTH_COLUMN_BY_LEVEL[level],
            "level_gap": f"{level} - official_index" if is_index else "double(NULL)",
            "yoy_gap": (
                f"{GROWTH_COLUMN_BY_LEVEL[level]} - yoy_official"
                if is_index
                else "double(NULL)"
            ),
        }

    facts = with_growth(aligned, GROWTH_COLUMN_BY_LEVEL, by).select(
        *by, "year", stack(map(build_fact_exprs, LEVEL_COLUMNS))
    )
    return facts.filter("index_level IS NOT NULL")
