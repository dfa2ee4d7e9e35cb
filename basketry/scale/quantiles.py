"""Exact quantiles of groups that are far too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from basketry.functions.years import alias_exprs
from basketry.scale.ordered import compute_running_totals
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

# Bins are about 0.1% wide, so the full range of doubles needs only 1.5 million of them.
_BINS_PER_LOG_UNIT = 1024


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value_col``, interpolated linearly.

    Values must be positive. Spark's ``percentile`` buffers an entire group, so this uses two
    passes instead. The first builds a log-scale histogram to find the bins containing the target
    ranks. The second sorts only the distinct values in those bins. Null keys form their own group.
    """
    binned_df = df.selectExpr(
        *keys, value_col, f"floor(ln({value_col}) * {_BINS_PER_LOG_UNIT}) AS bin"
    )
    positions = {
        name: f"({quantile}D * (n_values - 1))" for name, quantile in quantiles.items()
    }

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    contains_target_rank = " OR ".join(
        f"(floor({position}) < below + count AND ceil({position}) >= below)"
        for position in positions.values()
    )
    target_bins = materialize(
        binned_df.groupBy(*keys, "bin")
        .count()
        .withColumn("below", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .withColumn("n_values", F.sum("count").over(group_window))
        .filter(contains_target_rank)
        .drop("count")
    )

    candidates = salted_join(binned_df, target_bins, [*keys, "bin"], null_safe=True)
    ranked_df = compute_running_totals(
        candidates,
        [*keys, "bin"],
        [value_col, "below", "n_values"],
        {"copies": lit(1)},
        sized_by=binned_df,
    )

    def value_at_rank_sql(rank: str) -> str:
        covers_rank = f"{rank} - below - before BETWEEN 0 AND copies - 1"
        return f"max(if({covers_rank}, {value_col}, NULL))"

    def interpolate_sql(position: str) -> str:
        low = value_at_rank_sql(f"floor({position})")
        high = value_at_rank_sql(f"ceil({position})")
        return f"{low} + max({position} - floor({position})) * ({high} - {low})"

    return ranked_df.groupBy(*keys).agg(
        *alias_exprs(
            **{name: interpolate_sql(position) for name, position in positions.items()}
        )
    )
