"""Tests for substring deduplication against a reference that stores every window in a set."""

import hashlib
import random
import re

import pytest

from basketry.llm import jobs
from basketry.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)
from tests.support import make_df, load


def reference_dedup(texts, window):
    """Yield the removed spans and the retained bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_texts(window):
    rng = random.Random(window)
    passages = [
        prose(200, seed)[: window + extra]
        for seed, extra in enumerate((-1, 0, 1, 40, 300))
    ]
    mixed = [
        "".join(
            rng.choice([*passages, prose(30, rng.random()), "é", "|"]) for _ in range(4)
        )
        for _ in range(60)
    ]
    periodic = [
        prose(9, period)
        + (prose(90, -period)[:period] * 500)[: window + period + extra]
        for period in range(1, window + 20)
        for extra in [rng.choice([-1, 0, 1, 5])]
    ]
    halves = [passages[4][:150], passages[4][150:]]
    low_entropy = ["".join(rng.choices("ab", [20, 1], k=3000))]
    return [
        *EDGE_CASE_TEXTS,
        *halves,
        *mixed,
        *periodic,
        *low_entropy,
        *[mixed[0]] * 30,
    ]


@pytest.mark.parametrize(
    "window, hot_runs", [(100, 2000), (100, 2), (8, 2), (51, 2000)]
)
def test_removes_all_but_first_occurrence(any_spark, window, hot_runs):
    texts = generate_overlapping_texts(window)
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(documents(any_spark, texts), window, hot_runs)
    )
    actual = [
        ([tuple(span.values()) for span in row["removed"]], row["kept"]) for row in rows
    ]
    assert actual == list(reference_dedup(texts, window))


def test_deduplicates_shared_line_in_different_contexts(spark):
    shared_line = prose(40, 0)[:104]
    texts = [f"{prose(8, n % 150)}{shared_line}{prose(8, -n)}" for n in range(300)]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(documents(spark, texts), hot_runs=10)
    )
    assert [row["kept"] for row in rows] == [
        retained for _, retained in reference_dedup(texts, 100)
    ]


def test_duplicate_rows_are_collapsed_and_null_id_rows_are_unchanged(spark):
    text = prose(60, 1)
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, text), (4, text), (4, text), (5, text)]
    )
    rows = sorted(
        remove_duplicate_substrings(docs).select("doc_id", "kept").collect(), key=str
    )
    assert list(map(tuple, rows)) == [
        (4, text.encode()),
        (5, b""),
        (None, text.encode()),
    ]


def test_job_matches_reference_on_sample_corpus_and_shuffles_texts_once(
    spark, sample_dir
):
    docs = load(sample_dir, "documents").sort_values("doc_id")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, (spans, retained) in zip(
            docs.doc_id,
            docs.text.str.encode("utf-8").map(len),
            reference_dedup(docs.text, 100),
        )
    ]
    result = jobs.repeated_passages(spark, sample_dir)
    assert sorted(map(tuple, result.collect())) == expected
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("DataFilters: [isnotnull(doc_id") == 1
