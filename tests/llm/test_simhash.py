"""Tests for SimHash fingerprints, similar pairs and components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from basketry.llm import jobs
from basketry.llm.components import find_connected_components
from basketry.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    compute_fingerprints,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    reference_connected_components,
    prose,
)
from tests.support import make_df, load


def plain_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_match_reference(any_spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÄB cD\teF  gH",
        "w " * 700,
        *(prose(n, n) for n in (3, 4, 257, 900)),
    ]
    actual = [
        row["fingerprint"] % 2**64
        for row in collect_sorted_by_id(
            compute_fingerprints(documents(any_spark, texts))
        )
    ]
    assert actual == [plain_fingerprint(text) for text in texts]


@pytest.mark.parametrize(
    "max_distance, segment_bits", [(2, 2), (2, 4), (1, 2), (3, 8), (4, 16)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, segment_bits):
    rng = random.Random(0)
    values = {0, 2**64 - 1, 2**63, 0x5555555555555555, 0x123456789ABCDEF}
    while len(values) < 300:
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 60, 61, 62, 63], rng.randint(1, 3)
        )
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in flipped_bits))
    signed = sorted((value + 2**63) % 2**64 - 2**63 for value in values)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in signed]
    )
    actual = set(
        map(
            tuple,
            find_similar_pairs(fingerprints_df, max_distance, segment_bits).collect(),
        )
    )
    assert actual == {
        pair for pair in combinations(signed, 2) if distance(*pair) <= max_distance
    }


def test_connected_components_of_path_and_star_graphs(any_spark):
    edges = [
        *pairwise(range(40)),
        *((100, leaf) for leaf in range(50, 100)),
        (7, 7),
        (1, 0),
    ]
    nodes_df = make_df(
        any_spark, "node bigint, id bigint", [(n, n) for n in range(103)]
    )
    components_df = find_connected_components(
        nodes_df, make_df(any_spark, "a bigint, b bigint", edges)
    )
    assert dict(components_df.collect()) == reference_connected_components(
        range(103), edges
    )


def test_clusters_near_duplicates_in_sample_corpus(spark, sample_dir, tmp_path):
    near_duplicates = [f"{prose(400, 1)} {prose(n % 12, n)}" for n in range(100)]
    texts = [*near_duplicates, *load(sample_dir, "documents").text, None, " "]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs = load(tmp_path, "documents")
    fingerprints = dict(zip(docs.doc_id, map(plain_fingerprint, docs.text)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
    assert (
        sorted(map(tuple, jobs.near_duplicate_texts(spark, str(tmp_path)).collect()))
        == expected
    )


def test_deduplication_keeps_one_document_per_component(spark):
    text = prose(200, 1)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (9, prose(200, 2)),
        (7, ""),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [3, 7, 9]
