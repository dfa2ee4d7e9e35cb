"""Estimating the uncertainty of an index level by resampling a basket's items.

Uses the Poisson bootstrap: each row is independently drawn Poisson(1) times, so n identical rows
are drawn Poisson(n) times in total. Each resample reduces to two sums that are additive across
partitions, so no task needs to hold a whole basket. Extra resamples replace any that are empty.
Draws are seeded by a hash of the row, so they are deterministic across reruns and task retries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from basketry.defaults import BASE_YEAR, BASKET_KEYS, YEARS
from basketry.functions.years import all_positive
from basketry.models.grouped import map_groups
from basketry.scale.skew import SLICE, find_hot_keys, with_salt

INTERVAL_PERCENTILES = (2.5, 97.5)
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _generate_random_uint16(seeds: np.ndarray, n: int) -> np.ndarray:
    """Generate ``n`` independent 16-bit random integers for each 64-bit seed."""
    step, multiplier_1, multiplier_2 = map(np.uint64, _SPLITMIX)
    bits = seeds.view(np.uint64)[:, None] + step * np.arange(
        math.ceil(n / 4), dtype=np.uint64
    )
    bits = (bits ^ (bits >> 30)) * multiplier_1
    bits = (bits ^ (bits >> 27)) * multiplier_2
    return (bits ^ (bits >> 31)).view(np.uint16)[:, :n]


def poisson_quantiles(mean: int) -> np.ndarray:
    """Build an inverse-CDF lookup table from 16-bit random integers to Poisson counts."""
    half_width = 10 + 8 * math.isqrt(mean)
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    log_weights = np.concatenate([[0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    thresholds = np.rint(cumulative / cumulative[-1] * 2**16).astype(int)
    return counts.repeat(np.diff(thresholds, prepend=0))


def _resample(
    n_draws: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of each basket's consecutive rows: the original, then each resample."""
    for batch in batches:
        basket, weight, relative, copies, seed = map(np.asarray, batch.columns)
        uniforms = _generate_random_uint16(seed, n_draws)
        counts = np.empty((len(batch), 1 + n_draws))
        counts[:, 0] = copies
        for mean in np.unique(copies).tolist():
            counts[copies == mean, 1:] = poisson_quantiles(mean)[
                uniforms[copies == mean]
            ]
        weighted = counts * weight[:, None]
        starts = np.flatnonzero(np.r_[True, basket[1:] != basket[:-1]])
        sums = [
            np.add.reduceat(term, starts)
            for term in (weighted * relative[:, None], weighted)
        ]
        columns = [
            basket[starts],
            np.add.reduceat(copies, starts),
            list(np.hstack(sums)),
        ]
        yield pa.record_batch(columns, names=["basket_id", "n_rows", "sums"])


def compute_resampled_levels(
    value: np.ndarray, weight: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Return the index levels of the first ``n_resamples`` non-empty resamples.

    Only a single-row basket can run out of extra resamples, and all its levels are identical.
    """
    return np.resize(value[weight > 0] / weight[weight > 0], n_resamples)


def _summarise_resamples(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    n_rows, sums = 0, 0.0
    for batch in batches:
        n_rows += np.asarray(batch["n_rows"]).sum()
        sums = sums + np.asarray(batch["sums"].flatten()).reshape(
            len(batch), 2, -1
        ).sum(axis=0)
    level = sums[0, 0] / sums[1, 0]
    resampled = compute_resampled_levels(*sums[:, 1:], n_resamples)
    yield n_rows, level, resampled.std(ddof=1), *np.percentile(
        resampled, INTERVAL_PERCENTILES
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows with a ``copies`` count and repartition by basket, salting hot keys."""
    hot_keys = find_hot_keys(df, BASKET_KEYS)
    copies = count("*").alias("copies")
    if hot_keys is None:
        return df.repartition(*BASKET_KEYS).groupBy(*df.columns).agg(copies)
    deduplicated_df = df.groupBy(*df.columns).agg(copies)
    return with_salt(deduplicated_df, hot_keys, BASKET_KEYS).repartition(
        *BASKET_KEYS, SLICE
    )


def bootstrap_level(
    wide: DataFrame,
    n_resamples: int = 200,
    year: int = YEARS[-1],
    base: int = BASE_YEAR,
    seed: int = 0,
) -> DataFrame:
    """Estimate each basket's matched fixed level for ``year``, with standard error and 95% CI."""
    weight = f"weight_{base}"
    price = f"price_{year}"
    base_price = f"price_{base}"
    df = wide.filter(
        f"item IS NOT NULL AND {all_positive(weight, price, base_price)}"
    ).selectExpr(
        *BASKET_KEYS,
        "item",
        f"{weight} AS weight",
        f"{price} / {base_price} AS relative",
    )
    seeded_df = _deduplicate_with_counts(df).selectExpr(
        *BASKET_KEYS,
        "weight",
        "relative",
        "copies",
        f"xxhash64({seed}, basket_id, item, weight, relative) AS seed",
    )
    n_draws = n_resamples * 3 // 2 + 20
    partial_sums = seeded_df.sortWithinPartitions(*BASKET_KEYS).mapInArrow(
        partial(_resample, n_draws),
        "basket_id bigint, n_rows bigint, sums array<double>",
    )
    schema = (
        "n_items bigint, index_level double, std_error double, low double, high double"
    )
    return map_groups(
        partial_sums, BASKET_KEYS, partial(_summarise_resamples, n_resamples), schema
    )
