"""Tests for the pivot index against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm import jobs
from basketry.llm.pivot_dedup import (
    PivotIndex,
    _choose_pivots,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import collect_sorted_by_id, reference_connected_components
from tests.support import load


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
        "core": pa.array(["clashing name"] * len(vectors), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency_matrix(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = unit(rng.normal(size=(4000, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:800], 0.9501, rng),
            make_vectors_at_cosine(base[-800:], 0.9499, rng),
        ]
    )
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings(spark, vectors)), "vec_id"
    )
    actual = np.array([row["n_links"] for row in rows])
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


@pytest.mark.parametrize("block_size", [1024, 40])
def test_link_counts_are_exact_in_dense_clusters(spark, block_size):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(300, 32)))
    duplicates, tight_cluster, loose_cluster = (centres[[n] * 150] for n in range(3))
    near_duplicates = [
        make_vectors_at_cosine(duplicates[:30], 0.97, rng),
        make_vectors_at_cosine(tight_cluster, 0.998, rng),
    ]
    vectors = np.vstack(
        [
            centres,
            3 * duplicates,
            *near_duplicates,
            make_vectors_at_cosine(loose_cluster, 0.985, rng),
        ]
    )
    adjacency = reference_adjacency_matrix(vectors)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    index = PivotIndex(block_size=block_size)
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings(spark, vectors), index=index), "vec_id"
    )
    expected = [
        (n, count, component_ids[n], component_ids[n] == n)
        for n, count in enumerate(adjacency.sum(axis=1))
    ]
    assert [tuple(row.values()) for row in rows] == expected


def test_each_exact_duplicate_counts_as_a_link(any_spark):
    angles = np.repeat([0.0, 0.3, 0.6, 0.61, 2.0], [40, 1, 7, 3, 2])
    np.random.default_rng(2).shuffle(angles)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    adjacency = reference_adjacency_matrix(vectors)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings(any_spark, vectors)), "vec_id"
    )
    assert [row["n_links"] for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in rows] == list(component_ids.values())


def test_negative_zero_is_treated_as_zero(spark):
    result = find_near_duplicate_vectors(
        embeddings(spark, [[1, -0.0], [1, 0.0], [1, -0.0]])
    )
    assert sorted(row[:3] for row in result.collect()) == [(n, 2, 0) for n in range(3)]


def test_pivot_is_near_cluster_centre(spark):
    rng = np.random.default_rng(3)
    cluster = make_vectors_at_cosine(
        unit(rng.normal(size=(1, 64))).repeat(500, axis=0), 0.99, rng
    )
    [pivot] = _choose_pivots(embeddings(spark, cluster), PivotIndex(), 0.95)
    assert np.arccos(cluster @ pivot).max() < np.arccos(0.95) / 2


def test_transitive_links_form_one_component(spark):
    angles = np.arange(8) * 0.3
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings(spark, vectors)), "vec_id"
    )
    assert [row["n_links"] for row in rows] == [1, 2, 2, 2, 2, 2, 2, 1]
    assert {row["component_id"] for row in rows} == {0}


def test_invalid_vectors_have_no_links(any_spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, 1, 0],
    ]
    vectors = [
        *invalid_vectors,
        [1, 1],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [1, 1],
        [1, 1],
    ]
    result = find_near_duplicate_vectors(
        embeddings(any_spark, vectors, [*range(11), 8, None])
    )
    expected = [(n, 0, n, True) for n in range(8)]
    expected += [
        (8, 2, 8, True),
        (9, 2, 8, False),
        (10, 2, 8, False),
        (None, 0, None, True),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]]])
def test_empty_and_single_row_inputs(spark, vectors):
    result = find_near_duplicate_vectors(embeddings(spark, vectors))
    assert list(map(tuple, result.collect())) == [(0, 0, 0, True)] * len(vectors)


def test_link_counts_match_reference_on_sample_embeddings(spark, sample_dir):
    vectors = np.stack(
        load(sample_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    rows = collect_sorted_by_id(jobs.embedding_duplicates(spark, sample_dir), "vec_id")
    assert [row["n_links"] for row in rows] == reference_adjacency_matrix(vectors).sum(
        axis=1
    ).tolist()
