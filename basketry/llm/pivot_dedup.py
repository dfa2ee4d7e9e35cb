"""Find near-duplicate embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots, so similar vectors have similar
signatures. Each vector is added to the inverted lists of its first few pivots. Two vectors on the
same list are a candidate pair if their signatures share enough pivots, and candidates are verified
by cosine similarity. Pairs are never emitted: each task returns a link count and one component
representative per vector.

Dense clusters would still need a quadratic number of comparisons. Identical vectors are therefore
indexed once, with their count in ``copies``. Vectors within half the threshold angle of a pivot
form its *core*; they are all linked by the triangle inequality, so they are counted without being
compared. Lists that remain long are split into blocks, and each pair of blocks (a *tile*) is
processed independently.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, xxhash64

from basketry.functions.years import alias_exprs
from basketry.llm.components import find_connected_components
from basketry.llm.frames import deduplicate_by_key
from basketry.llm.texts import expand_ranges
from basketry.models.moments import label_components
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

_MATMUL_BATCH_ROWS = 256
# Prevents rounding error from assigning a vector to a core that it lies just outside.
_CORE_MARGIN = 1e-9
_NO_CORE = -1


@dataclass(frozen=True)
class PivotIndex:
    """Index parameters. Increasing ``posted`` or decreasing ``shared`` improves recall.

    ``n`` vectors get ``posted * sqrt(n)`` pivots, which balances signature and verification costs.
    Pivots are sampled from the vectors, capped at ``max_pivots``, and are the only index data that
    must be sent to tasks.
    """

    described: int = 16
    posted: int = 4
    shared: int = 3
    max_pivots: int = 16_384
    block_size: int = 1024


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares from overflowing.
    eps = np.finfo(float).smallest_subnormal
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=eps)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), eps)


def _to_normalised_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dim`` and return them as a matrix of L2-normalised rows."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(vectors), dim))
    values = vectors.values.to_numpy(zero_copy_only=False)
    matrix[np.arange(dim) < lengths[:, None]] = values[
        expand_ranges(offsets[:-1], lengths)
    ]
    return _l2_normalise(matrix)


def _choose_pivots(
    vectors: DataFrame, index: PivotIndex, threshold: float
) -> np.ndarray:
    """Sample pivots, merging near-duplicates into a centroid whose core covers most of a cluster."""
    n_pivots = min(
        index.max_pivots, math.ceil(index.posted * math.sqrt(vectors.count()))
    )
    sampled_rows = vectors.orderBy(xxhash64("vec_id")).limit(n_pivots).toArrow()
    sample = sampled_rows["embedding"].combine_chunks()
    most_common_dim = np.bincount(
        sample.value_lengths().to_numpy(), minlength=1
    ).argmax()
    pivots = _to_normalised_matrix(sample, most_common_dim)
    representatives = np.arange(len(pivots))
    for start in range(0, len(pivots), _MATMUL_BATCH_ROWS):
        block = slice(start, start + _MATMUL_BATCH_ROWS)
        is_similar = pivots[block] @ pivots[: block.stop].T >= threshold
        representatives[block] = np.where(
            is_similar.any(axis=1), is_similar.argmax(axis=1), representatives[block]
        )
    sums = np.zeros_like(pivots)
    np.add.at(sums, representatives, pivots)
    return _l2_normalise(sums[representatives == np.arange(len(pivots))])


def _assign_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, index: PivotIndex, threshold: float
) -> DataFrame:
    """Add each vector's ``nearest`` pivots, closest first, and its ``core`` pivot, if any."""
    top_k = min(index.described, len(pivots))
    dim = pivots.shape[1]
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                block = batch.slice(start, _MATMUL_BATCH_ROWS)
                cosines = _to_normalised_matrix(block["embedding"], dim) @ pivots.T
                nearest = np.argpartition(-cosines, top_k - 1, axis=1)[:, :top_k]
                order = np.argsort(
                    -np.take_along_axis(cosines, nearest, axis=1), axis=1
                )
                nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                has_same_dim = block["embedding"].value_lengths().to_numpy() == dim
                in_core = has_same_dim & (cosines.max(axis=1) >= half_angle_cosine)
                signatures = pa.FixedSizeListArray.from_arrays(nearest.ravel(), top_k)
                block = block.append_column(
                    "nearest", signatures.cast(pa.list_(pa.int32()))
                )
                cores = np.where(in_core, nearest[:, 0], _NO_CORE)
                yield block.append_column("core", pa.array(cores))

    return vectors.mapInArrow(
        compute_signatures, f"{vectors.schema.toDDL()}, nearest array<int>, core int"
    )


def _build_tiles(indexed_vectors: DataFrame, index: PivotIndex) -> DataFrame:
    """Build the inverted lists and replicate each posting to every tile containing its ``block``.

    If a list's largest core exceeds the block size, it is assigned to the list's last blocks. Its
    members are already known to be linked, so those blocks are only paired with the other blocks.
    """
    postings = indexed_vectors.withColumn(
        "pivot", explode(F.slice("nearest", 1, index.posted))
    )
    large_core_size = (
        f"if(core != {_NO_CORE} AND count > {index.block_size}, count, NULL)"
    )
    pivot_stats = (
        postings.groupBy("pivot", "core")
        .count()
        .groupBy("pivot")
        .agg(
            expr(f"max_by(core, {large_core_size}) AS crowd"),
            expr(f"coalesce(max({large_core_size}), 0) AS n_crowd"),
            F.sum("count").alias("n_all"),
        )
        .selectExpr(
            "pivot",
            "crowd",
            f"ceil((n_all - n_crowd) / {index.block_size}) AS n_open",
            f"ceil(n_crowd / {index.block_size}) AS n_closed",
        )
    )
    hash_expr = "xxhash64(pivot, vec_id)"
    block_expr = f"if(core <=> crowd, n_open + pmod({hash_expr}, n_closed), pmod({hash_expr}, n_open))"
    max_partner_expr = "if(block < n_open, n_open + n_closed, n_open) - 1"
    return (
        postings.join(broadcast(pivot_stats.filter("n_open > 0")), "pivot")
        .withColumn("block", expr(block_expr))
        .withColumn("partner", expr(f"explode(sequence(0, {max_partner_expr}))"))
        .selectExpr(
            *postings.columns,
            "size(embedding) AS width",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
        )
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivot ids shared by each pair of left and right rows, ignoring negative ids."""
    pivots, inverse = np.unique(np.vstack([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[inverse[len(left) :], np.arange(len(right))[:, None]] = right >= 0
    return membership[inverse[: len(left)]].sum(axis=1, dtype=np.uint8)


def _verify_candidates(
    tiles: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Verify the candidate pairs in each tile by cosine similarity.

    Returns one row per tile and linked vector, with its ``n_links`` in that tile and the
    representative of its local connected component as ``leader``.
    """

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        pivot, dim, low, high = (part.as_py() for part in key)
        ids, cores, blocks = (
            tile[name].to_numpy() for name in ("vec_id", "core", "block")
        )
        nearest = (
            tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        rows = np.flatnonzero(blocks == low)
        columns = np.flatnonzero(blocks == high)

        is_candidate = _count_shared_pivots(nearest[rows], nearest[columns]) >= min(
            index.shared, nearest.shape[1]
        )
        # Count a pair that appears on several lists only once, under the lowest pivot id.
        posted_pivots = nearest[:, : index.posted]
        lower_pivots = np.where(posted_pivots < pivot, posted_pivots, -1)
        is_candidate &= (
            _count_shared_pivots(lower_pivots[rows], lower_pivots[columns]) == 0
        )
        is_candidate &= (cores[rows, None] != cores[columns]) | (
            cores[columns] == _NO_CORE
        )
        if low == high:
            is_candidate = np.triu(is_candidate, 1)

        unit_vectors = _to_normalised_matrix(tile["embedding"].combine_chunks(), dim)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        left, right = np.nonzero(
            is_candidate & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
        )
        left, right = rows[left], columns[right]
        link_weights = tile["copies"].to_numpy()[np.concatenate([right, left])]
        n_links = np.bincount(
            np.concatenate([left, right]), link_weights, len(ids)
        ).astype(np.int64)
        representatives = ids[label_components(len(ids), left, right)]
        return pa.table(
            {"vec_id": ids, "n_links": n_links, "leader": representatives}
        ).filter(n_links > 0)

    grouped = tiles.groupBy("pivot", "width", "low", "high")
    return grouped.applyInArrow(
        verify_tile, "vec_id bigint, n_links bigint, leader bigint"
    )


def _link_within_cores(indexed_vectors: DataFrame) -> DataFrame:
    """Return the links within each core, with the same schema as :func:`_verify_candidates`."""
    core_members = indexed_vectors.filter(col("core") != _NO_CORE)
    core_stats = core_members.groupBy("core").agg(
        *alias_exprs(
            n_members="count(*)", all_copies="sum(copies)", leader="min(vec_id)"
        )
    )
    members_with_stats = core_members.join(
        broadcast(core_stats.filter("n_members > 1")), "core"
    )
    return members_with_stats.selectExpr(
        "vec_id", "all_copies - copies AS n_links", "leader"
    )


def _cluster_distinct_vectors(
    distinct_vectors: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Return each distinct vector's ``component_id`` and ``n_links`` to copies of other vectors."""
    pivots = _choose_pivots(distinct_vectors, index, threshold)
    indexed_vectors = materialize(
        _assign_nearest_pivots(distinct_vectors, pivots, index, threshold)
    )
    links = materialize(
        _verify_candidates(
            _build_tiles(indexed_vectors, index), index, threshold
        ).union(_link_within_cores(indexed_vectors))
    )
    components = find_connected_components(
        distinct_vectors.selectExpr("vec_id AS node", "vec_id AS id"),
        links.selectExpr("vec_id AS a", "leader AS b"),
    )
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return components.toDF("vec_id", "component_id").join(link_counts, "vec_id", "left")


def _map_to_canonical_ids(vectors: DataFrame, distinct_vectors: DataFrame) -> DataFrame:
    """Map each ``vec_id`` to its canonical ``first_id``, with ``copies`` set for exact duplicates.

    The join key is two 64-bit hashes of the embedding, to avoid shuffling the embeddings again.
    """
    hash_columns = {f"hash_{seed}": xxhash64(lit(seed), "embedding") for seed in (1, 2)}
    duplicates = distinct_vectors.filter("copies > 1").withColumns(hash_columns)
    lookup = materialize(
        duplicates.selectExpr(*hash_columns, "vec_id AS first_id", "copies")
    )
    vector_hashes = vectors.withColumns(hash_columns).select("vec_id", *hash_columns)
    return salted_join(vector_hashes, lookup, list(hash_columns), "left").selectExpr(
        "vec_id", "coalesce(first_id, vec_id) AS first_id", "copies"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (true for the row with that id). Similarity is computed in double precision. There
    are no false positives, but the index may miss a few links.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never link. Rows are deduplicated by id, keeping the greatest
    embedding. Rows with a null id are kept, with no links or component. Other columns are ignored,
    and empty input returns an empty result.
    """
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), "embedding"
    )
    unique_by_id = materialize(deduplicate_by_key(vectors, "vec_id", "embedding"))
    valid_vectors = unique_by_id.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    distinct_vectors = materialize(
        valid_vectors.groupBy("embedding").agg(
            *alias_exprs(vec_id="min(vec_id)", copies="count(*)")
        )
    )
    clusters = materialize(
        _cluster_distinct_vectors(distinct_vectors, index, threshold).withColumnRenamed(
            "vec_id", "first_id"
        )
    )
    return (
        salted_join(
            _map_to_canonical_ids(unique_by_id, distinct_vectors),
            clusters,
            ["first_id"],
            "left",
        )
        .unionByName(
            vectors.filter("vec_id IS NULL").select("vec_id"), allowMissingColumns=True
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
