"""K-means on sparse points, with results that are independent of partitioning.

Centroids are initialised from a fit to a bounded sample, then refined by passes over all points.
Coordinates are summed as fixed-point integers, so aggregation order cannot affect the centroids.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

SAMPLE_POINTS = 2_000
SAMPLE_CELLS_PER_POINT = 256
_FIXED_POINT_SCALE = 1 << 24
# Stop when an iteration reduces the cost (total squared distance) by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4
# Sentinel positions for aggregating each cluster's size and cost alongside its coordinates.
_SIZE, _COST = -1, -2


class _SparsePoints:
    """Sparse points in COO format, flattened from lists of ``(share, position)`` cells."""

    def __init__(self, cells: pa.Array):
        self.n = len(cells)
        self.share, self.position = map(np.asarray, cells.flatten().flatten())
        self.owner = np.repeat(np.arange(self.n), np.diff(cells.offsets))


@dataclass(frozen=True)
class Centroids:
    """Centroid matrix with one row per cluster, over the sorted ``positions`` in use."""

    positions: np.ndarray
    coordinates: np.ndarray

    def squared_distances(self, points: _SparsePoints) -> np.ndarray:
        """Return squared Euclidean distances, with one row per cluster and one column per point."""
        indices = self.positions.searchsorted(points.position).clip(
            max=len(self.positions) - 1
        )
        matched = points.share * (self.positions[indices] == points.position)
        products = [
            np.bincount(points.owner, matched * row[indices])
            for row in self.coordinates
        ]
        point_sq = np.bincount(points.owner, points.share**2)
        centroid_sq = (self.coordinates**2).sum(axis=1)
        return (point_sq - 2 * np.array(products) + centroid_sq[:, None]).clip(min=0)


def _fit_sample(
    points: _SparsePoints, n_clusters: int, seed: int
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm with k-means++ initialisation and return the cost and centroids."""
    rng = np.random.default_rng(seed)
    positions, indices = np.unique(points.position, return_inverse=True)

    def compute_centroids(masks: Sequence[np.ndarray]) -> Centroids:
        sums = [
            np.bincount(indices, points.share * mask[points.owner]) for mask in masks
        ]
        return Centroids(
            positions, np.array(sums) / np.sum(masks, axis=1, keepdims=True)
        )

    init_masks, min_dist = [], np.ones(points.n)
    while len(init_masks) < n_clusters and min_dist.sum() > 1e-12:
        init_masks.append(
            np.arange(points.n) == rng.choice(points.n, p=min_dist / min_dist.sum())
        )
        distances = compute_centroids(init_masks).squared_distances(points)
        min_dist = distances.min(axis=0)
    cost = np.inf
    while distances.min(axis=0).sum() < cost:
        cost, nearest = distances.min(axis=0).sum(), distances.argmin(axis=0)
        centroids = compute_centroids(
            [nearest == cluster for cluster in np.unique(nearest)]
        )
        distances = centroids.squared_distances(points)
    return cost, centroids


def _update_centroids(
    points: DataFrame, centroids: Centroids
) -> tuple[float, Centroids]:
    """Run one Lloyd iteration and return the cost of ``centroids`` and the updated centroids."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = _SparsePoints(batch["cells"])
            distances = centroids.squared_distances(chunk)
            nearest = distances.argmin(axis=0)
            values = np.concatenate(
                [chunk.share, np.ones(chunk.n), distances.min(axis=0)]
            )
            entries = {
                "cluster": np.concatenate([nearest[chunk.owner], nearest, nearest]),
                "position": np.concatenate(
                    [chunk.position, np.repeat([_SIZE, _COST], chunk.n)]
                ),
                "units": np.rint(values * _FIXED_POINT_SCALE).astype(np.int64),
            }
            grouped = pa.table(entries).group_by(
                ["cluster", "position"], use_threads=False
            )
            yield from grouped.aggregate([("units", "sum")]).to_batches()

    partial_sums = points.select("cells").mapInArrow(
        compute_partial_sums, "cluster long, position long, units_sum long"
    )
    totals = partial_sums.groupBy("cluster", "position").sum("units_sum").toArrow()
    (clusters, rows), (positions, columns) = (
        np.unique(totals[name], return_inverse=True) for name in ("cluster", "position")
    )
    matrix = np.zeros((len(clusters), len(positions)))
    matrix[rows, columns] = totals[2]
    costs = matrix[:, 0]
    sizes = matrix[:, 1]
    sums = matrix[:, 2:]
    return costs.sum() / _FIXED_POINT_SCALE, Centroids(
        positions[2:], sums / sizes[:, None]
    )


def assign_clusters(
    points: DataFrame, key: str, n_clusters: int, n_init: int = 8, max_iter: int = 50
) -> DataFrame:
    """Cluster points by their ``cells`` and return the ``cluster_no`` of each integer ``key``.

    Each point's ``cells`` must be sorted by descending share.
    """
    top_cells = F.slice("cells", 1, SAMPLE_CELLS_PER_POINT).alias("cells")
    sample = (
        points.select(key, top_cells)
        .orderBy(xxhash64(key))
        .limit(SAMPLE_POINTS)
        .toArrow()
    )
    if not len(sample):
        return points.selectExpr(key, "0L AS cluster_no")
    sample_points = _SparsePoints(sample["cells"].combine_chunks())
    fits = (_fit_sample(sample_points, n_clusters, seed) for seed in range(n_init))
    centroids, prev_cost = min(fits, key=lambda fit: fit[0])[1], np.inf
    for _ in range(max_iter):
        cost, centroids = _update_centroids(points, centroids)
        if cost >= prev_cost * (1 - _CONVERGENCE_TOLERANCE):
            break
        prev_cost = cost

    def assign_nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = centroids.squared_distances(_SparsePoints(batch["cells"])).argmin(
                axis=0
            )
            yield pa.record_batch({key: batch[key], "cluster_no": nearest})

    return points.mapInArrow(assign_nearest, f"{key} bigint, cluster_no bigint")
