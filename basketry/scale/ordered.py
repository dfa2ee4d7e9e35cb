"""Skew-tolerant ordered window calculations.

A window processes each group in a single task, which is fine for regular groups. Hot groups are
range-partitioned instead: the window runs within each partition, and one summary row per
partition carries its result forward to later partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from basketry.scale.scratch import materialize
from basketry.scale.skew import find_hot_keys, null_safe_join, split_by_hot_keys

_RANGE_PARTITION_COL = "_piece"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Range bounds are nondeterministic, so materialize the partitions before they are read twice.
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned_df.withColumn(_RANGE_PARTITION_COL, spark_partition_id())
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_COLUMN`` from the preceding row in each group. ``order`` must have no ties."""
    values = struct(*columns)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    # Lagging the whole ``values`` struct would shuffle a second copy of the columns.
    lagged = struct(
        *(lag(column).over(group_window).alias(column) for column in columns)
    )
    hot_keys = find_hot_keys(df if sized_by is None else sized_by, keys)
    if hot_keys is None:
        result_df = df.withColumn("_previous", lagged)
    else:
        regular_df, hot_df = split_by_hot_keys(df, hot_keys, keys)
        partitioned_df = _range_partition(hot_df, keys, order)
        partition_window = Window.partitionBy(*keys, _RANGE_PARTITION_COL).orderBy(
            *order
        )
        boundary_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COL)
        boundary_values = (
            partitioned_df.groupBy(*keys, _RANGE_PARTITION_COL)
            .agg(max_by(values, struct(*order)).alias("_last"))
            .select(
                *keys,
                _RANGE_PARTITION_COL,
                lag("_last").over(boundary_window).alias("_previous"),
            )
        )
        result_df = (
            null_safe_join(
                partitioned_df, boundary_values, [*keys, _RANGE_PARTITION_COL]
            )
            .withColumn(
                "_previous", coalesce(lag(values).over(partition_window), "_previous")
            )
            .drop(_RANGE_PARTITION_COL)
            .unionByName(regular_df.withColumn("_previous", lagged))
        )
    previous_exprs = (f"_previous.{column} AS previous_{column}" for column in columns)
    return result_df.selectExpr(*df.columns, *previous_exprs)


def _with_cumulative_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], measure: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": coalesce(F.sum(measure).over(preceding_window), lit(0)),
            "total": F.sum(measure).over(full_window),
        }
    )


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Aggregate rows that tie on ``order``, then compute a running total of the first of ``sums``.

    The result has one row per group and ``order`` value with the named ``sums``. ``before`` is
    the first sum accumulated over the group's preceding rows, and ``total`` over all its rows.
    """
    measure = next(iter(sums))

    def aggregate_ties(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys, *order).agg(
            *(F.sum(value).alias(name) for name, value in sums.items())
        )

    def compute_with_window(subset_df: DataFrame) -> DataFrame:
        return _with_cumulative_sum(
            aggregate_ties(subset_df.repartition(*keys)), keys, order, measure
        )

    hot_keys = find_hot_keys(df if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return compute_with_window(df)
    regular_df, hot_df = split_by_hot_keys(df, hot_keys, keys)
    partitioned_df = _range_partition(aggregate_ties(hot_df), keys, order)
    partition_sums = partitioned_df.groupBy(*keys, _RANGE_PARTITION_COL).agg(
        F.sum(measure).alias(measure)
    )
    offsets = _with_cumulative_sum(
        partition_sums, keys, [_RANGE_PARTITION_COL], measure
    ).selectExpr(*keys, _RANGE_PARTITION_COL, "before AS _carried", "total")
    local_totals = _with_cumulative_sum(
        partitioned_df, [*keys, _RANGE_PARTITION_COL], order, measure
    ).drop("total")
    return compute_with_window(regular_df).unionByName(
        null_safe_join(local_totals, offsets, [*keys, _RANGE_PARTITION_COL])
        .withColumn("before", expr("_carried + before"))
        .drop(_RANGE_PARTITION_COL, "_carried")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark pushes the row number limit down to the map side, so a hot group shuffles only ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = df.withColumn("place", row_number).filter(col("place") <= n)
    return ranked_df.withColumn("place", col("place").cast("bigint"))
