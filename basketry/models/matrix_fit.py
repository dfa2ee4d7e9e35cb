"""Fitting one linear system per group, from any number of rows.

Rows are aggregated into cells, and cells into their group's :mod:`basketry.models.moments`, which
avoids a self-join. Hot groups are salted into slices, whose partial moments are then merged. With
many labels, partial aggregation does not reduce the data, so large groups of that kind stay
distributed.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from basketry.functions.years import alias_exprs
from basketry.models.grouped import map_groups
from basketry.models.moments import FEW_LABELS, Design, Moments, label_components
from basketry.scale.scratch import materialize
from basketry.scale.skew import (
    SLICE,
    find_hot_keys,
    get_shuffle_partitions,
    split_by_hot_keys,
    with_salt,
)

# Up to this many cells, solving a group in one task is much faster than one Spark job per step.
_TASK_CELLS = 1 << 20


def _accumulate_moments(design: Design, batches: Iterator[pa.RecordBatch]) -> Moments:
    """Accumulate moments from rows holding a unit's ``cells`` or a slice's partial moments."""
    moments = Moments(design)
    for batch in batches:
        units = batch["cells"]
        if units.null_count:
            partials = batch.filter(units.is_null())
            for labels, totals, matrices in zip(
                *partials.select(["labels", "totals", "matrices"])
            ):
                moments.add_folded(
                    np.asarray(labels.values),
                    dict(totals.as_py()),
                    np.asarray(matrices.values),
                )
            units = units.drop_null()
        if len(units):
            moments.add_units(units)
    return moments


class _DistributedMoments:
    """The :class:`Moments` query interface for ``units`` distributed across executors.

    Each query runs as a Spark aggregation of per-batch results, so only per-label values are
    collected to the driver.
    """

    def __init__(self, design: Design, units: DataFrame, labels: np.ndarray):
        self._design = design
        self._units = units
        self.labels = labels

    def _combined(
        self,
        query: Callable[[Moments, np.ndarray], np.ndarray],
        width: int = 1,
        how: str = "sum",
    ) -> np.ndarray:
        """Evaluate ``query`` on each batch and aggregate the results with ``how``.

        ``query`` takes a batch's moments and label indices, and returns ``width`` values per label.
        """
        design, labels = self._design, self.labels

        def evaluate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moments = _accumulate_moments(design, [batch])
                indices = labels.searchsorted(moments.labels)
                entries = np.add.outer(indices * width, np.arange(width))
                values = query(moments, indices).astype(float)
                yield pa.record_batch(
                    {"entry": entries.ravel(), "value": values.ravel()}
                )

        partials = self._units.mapInArrow(
            evaluate_batches, "entry bigint, value double"
        )
        entries, values = (
            partials.groupBy("entry").agg({"value": how}).toArrow().columns
        )
        return values.to_numpy()[entries.to_numpy().argsort()]

    def total(self, term: str, times: str | None = None) -> np.ndarray:
        return self._combined(lambda moments, _: moments.total(term, times))

    def between(
        self, left: str, right: str, columns: np.ndarray | None = None
    ) -> np.ndarray:
        if columns is None:
            return self._combined(lambda moments, _: moments.between(left, right))
        if not columns.any():
            return np.zeros(columns.shape)
        return self._combined(
            lambda moments, indices: moments.between(left, right, columns[indices]),
            columns.shape[1],
        ).reshape(columns.shape)

    def linked_sets(self) -> np.ndarray:
        roots = np.arange(len(self.labels))

        def find_min_roots(moments: Moments, indices: np.ndarray) -> np.ndarray:
            components = moments.linked_sets()
            min_roots = roots[indices]
            np.minimum.at(min_roots, components, roots[indices])
            return min_roots[components]

        while True:
            new_roots = self._combined(find_min_roots, how="min").astype(int)
            if np.array_equal(new_roots, roots):
                return roots
            roots = label_components(len(roots), roots, new_roots)[roots]


def _nan_to_none(vector: np.ndarray) -> list[float | None]:
    return [None if math.isnan(value) else value for value in vector.tolist()]


def fit_groups(
    rows: DataFrame,
    keys: Sequence[str],
    unit: str,
    label: str,
    sums: Mapping[str, str],
    design: Design,
    solve: Callable[[Moments], Sequence[np.ndarray]],
    results: Sequence[str],
    sized_by: DataFrame | None = None,
    all_hot: bool = False,
) -> DataFrame:
    """Fit each group and return one row per group and label, with ``results`` as double columns.

    ``sums`` are SQL expressions summed per group, unit and label to give the values of a cell.
    ``solve`` returns one vector per result over the sorted labels, with NaN for null. Set
    ``all_hot`` when there are few groups, to skip hot key detection and salt them all.
    """

    def aggregate_units(df: DataFrame) -> DataFrame:
        """Aggregate to one row per group and unit, with at most one cell per label."""
        cells = df.groupBy(*keys, unit, label).agg(
            *alias_exprs(**{name: f"double(sum({sql}))" for name, sql in sums.items()})
        )
        cell_list = collect_list(struct(label, *sums)).alias("cells")
        return cells.groupBy(*keys, unit).agg(cell_list)

    def solve_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        moments = _accumulate_moments(design, batches)
        return zip(moments.labels, *map(_nan_to_none, solve(moments)))

    def aggregate_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        moments = _accumulate_moments(design, batches)
        if moments.folded_labels is not None:
            yield None, *moments.folded()
        for raw_units in moments.loose:
            yield from ((cells, None, None, None) for cells in raw_units.to_pylist())

    label_type = rows.schema[label].dataType.simpleString()
    fit_schema = ", ".join(
        [f"{label} {label_type}", *(f"{name} double" for name in results)]
    )
    cell_fields = ", ".join(
        [f"{label}: {label_type}", *(f"{name}: double" for name in sums)]
    )
    partial_schema = (
        f"cells array<struct<{cell_fields}>>, labels array<{label_type}>, "
        "totals map<string, array<double>>, matrices array<double>"
    )

    def fit_salted(salted_df: DataFrame) -> DataFrame:
        partials = map_groups(
            salted_df.drop(unit), [*keys, SLICE], aggregate_slice, partial_schema
        )
        return map_groups(partials, keys, solve_group, fit_schema)

    def fit_hot(
        hot_df: DataFrame, add_salt: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Fit a few materialised hot groups. Those with many cells and labels stay distributed."""
        sizes = hot_df.groupBy(*keys).agg(F.sum(size("cells")).alias("n_cells"))
        fits = []
        for group in sizes.filter(col("n_cells") > _TASK_CELLS).collect():
            key_cols = [
                lit(group[key]).cast(hot_df.schema[key].dataType).alias(key)
                for key in keys
            ]
            in_group = reduce(and_, (col(key).eqNullSafe(group[key]) for key in keys))
            group_df = hot_df.filter(in_group).select("cells")
            labels_df = group_df.select(
                explode(f"cells.{label}").alias(label)
            ).distinct()
            labels = labels_df.toArrow().sort_by(label)[label]
            if len(labels) > FEW_LABELS:
                group_df = materialize(
                    group_df.repartition(spark.sparkContext.defaultParallelism)
                )
                vectors = solve(
                    _DistributedMoments(design, group_df, np.asarray(labels))
                )
                columns = [
                    pa.array(_nan_to_none(vector), pa.float64()) for vector in vectors
                ]
                fit = spark.createDataFrame(
                    pa.table([labels, *columns], [label, *results])
                )
                fits.append(fit.select(*key_cols, "*"))
                hot_df = hot_df.filter(~in_group)
        return reduce(DataFrame.unionByName, fits, fit_salted(add_salt(hot_df)))

    spark = rows.sparkSession
    if all_hot:
        salt = pmod(xxhash64(unit), lit(get_shuffle_partitions(spark)))
        return fit_hot(
            materialize(aggregate_units(rows)), lambda df: df.withColumn(SLICE, salt)
        )
    hot_keys = find_hot_keys(rows if sized_by is None else sized_by, keys)
    if hot_keys is None:
        return map_groups(
            aggregate_units(rows.repartition(*keys)).drop(unit),
            keys,
            solve_group,
            fit_schema,
        )
    cold_df, hot_df = split_by_hot_keys(
        materialize(aggregate_units(rows)), hot_keys, keys
    )
    cold_fits = map_groups(cold_df.drop(unit), keys, solve_group, fit_schema)
    return cold_fits.unionByName(
        fit_hot(hot_df, lambda df: with_salt(df, hot_keys, keys))
    )
