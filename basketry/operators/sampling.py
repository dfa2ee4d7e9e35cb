"""Weighted sampling of items.

Random values come from hashing the data with a seed, so reruns and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.functions.numbers import uniform_hash
from basketry.scale.ordered import compute_running_totals


def draw_by_weight(
    wide: DataFrame,
    n_draws: int = 25,
    year: int = YEARS[-1],
    seed: int = 0,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Draw a systematic sample of each basket's items, with probability proportional to weight.

    Items are randomly ordered, and their cumulative weight is sampled at ``n_draws`` equally
    spaced points from a random offset. Each item's draw count is therefore its expected value
    rounded up or down, and the counts sum to exactly ``n_draws``.
    """
    items = wide.filter(f"item IS NOT NULL AND weight_{year} > 0").select(
        *by, "item", xxhash64(lit(seed), *by, "item").alias("place"), f"weight_{year}"
    )
    running_totals = compute_running_totals(
        items, by, ["place", "item"], {"weight": col(f"weight_{year}")}
    )

    def build_cumulative_draws_expr(cumulative_weight: str) -> str:
        return f"floor({n_draws} * least(1D, ({cumulative_weight}) / total) + start)"

    return (
        running_totals.withColumn("start", uniform_hash(lit(seed), *by))
        .selectExpr(
            *by,
            "item",
            "weight / total AS share",
            f"{build_cumulative_draws_expr('before + weight')} - {build_cumulative_draws_expr('before')} AS draws",
        )
        .filter("draws > 0")
    )
