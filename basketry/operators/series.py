"""Operators on index series: one row per group and year.

Group size is bounded by the number of periods, so windows over a whole group are safe here.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    greatest,
    lag,
    lit,
    product,
    try_divide,
)

from basketry.defaults import BASE_YEAR, BASKET_KEYS, LEVEL_COLUMNS
from basketry.functions.numbers import growth_rate
from basketry.scale.ordered import get_top_n_per_group


def with_growth(
    series: DataFrame,
    growth_columns: Mapping[str, str],
    by: Sequence[str] = BASKET_KEYS,
    order: str = "year",
) -> DataFrame:
    """Add growth rates relative to the previous row, even if the years are not consecutive.

    ``growth_columns`` maps each level column to the name of its growth column.
    """
    window = Window.partitionBy(*by).orderBy(order)
    return series.withColumns(
        {
            name: growth_rate(level, lag(level).over(window))
            for level, name in growth_columns.items()
        }
    )


def rebase(
    series: DataFrame,
    level_column: str,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Add ``base_level`` and ``rebased_index`` (null if the base level is missing or zero)."""
    base_level = expr(f"max(if(year = {base}, {level_column}, NULL))").over(
        Window.partitionBy(*by)
    )
    return series.withColumn("base_level", base_level).withColumn(
        "rebased_index", try_divide(level_column, "base_level")
    )


def seed_base_link(
    links: DataFrame,
    groups: DataFrame,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Add a base-year link of 1 to start the chain for every group in ``groups``."""
    base_links = groups.selectExpr(*by, f"{base}L AS year", "1D AS link").distinct()
    return base_links.unionByName(links, allowMissingColumns=True)


def chain_product(
    links: DataFrame,
    by: Sequence[str] = BASKET_KEYS,
    order: str = "year",
    name: str = "index_chain",
) -> DataFrame:
    """Add the cumulative product of ``link``, starting at 1. Null links carry the level forward.

    Non-positive links are invalid in a chained index; callers reject such groups.
    """
    cumulative_window = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return links.withColumn(
        name, coalesce(product("link").over(cumulative_window), lit(1.0))
    )


def union_series(*series: DataFrame) -> DataFrame:
    """Union all inputs by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), series)


def align_series(*series: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Combine level columns into one row per group and year present in any input.

    This is equivalent to a full outer join of all inputs, but takes a single shuffle.
    """
    combined = union_series(*series)
    level_exprs = (
        F.max(level).alias(level)
        for level in LEVEL_COLUMNS
        if level in combined.columns
    )
    return combined.groupBy(*by, "year").agg(*level_exprs)


def stack_series(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null level, with ``keys``, ``series`` and ``index_level``."""
    stacked = aligned.unpivot(list(keys), list(LEVEL_COLUMNS), "series", "index_level")
    return stacked.filter("index_level IS NOT NULL")


def peak_level(aligned: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Return each group's maximum level across all series and years."""
    return aligned.groupBy(*by).agg(F.max(greatest(*LEVEL_COLUMNS)).alias("peak_level"))


def latest_period(
    series: DataFrame, by: Sequence[str] = BASKET_KEYS, order: str = "year", n: int = 1
) -> DataFrame:
    """Return each group's latest ``n`` rows, even if their values are null."""
    return get_top_n_per_group(series, by, [desc(order)], n).drop("place")
