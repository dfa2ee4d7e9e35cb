"""Test the closed-form schedule against a slot-by-slot earliest-deadline-first simulation."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, when

from basketry.llm import mixing
from basketry.llm.mixing import compute_temperature_shares, interleave_sources
from tests.llm.corpus import get_physical_plan
from tests.support import make_df, make_session


def make_corpus(spark, sizes):
    sources = [source for source, n in sizes.items() for _ in range(n)]
    return make_df(spark, "doc_id bigint, source string", list(enumerate(sources)))


def make_share_table(spark, shares):
    return make_df(spark, "source string, share bigint", list(shares.items()))


def reference_schedule(shares, sizes):
    """Return ``(source, block, release, deadline)`` per slot until the chosen source is empty."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts, slots = Counter(), []
    while True:
        windows = {
            source: (
                math.floor(block_counts[source] / weight),
                math.ceil((block_counts[source] + 1) / weight),
            )
            for source, weight in weights.items()
        }
        _, source = min(
            (deadline, name)
            for name, (release, deadline) in windows.items()
            if release <= len(slots)
        )
        if block_counts[source] == sizes[source]:
            return slots
        slots.append((source, block_counts[source], *windows[source]))
        block_counts[source] += 1


def collect_selected_blocks(scheduled):
    selected = sorted(scheduled.where("selected").collect(), key=lambda row: row.slot)
    assert [row.slot for row in selected] == list(range(len(selected)))
    return [(row.source, row.block, row.release, row.deadline) for row in selected]


@pytest.mark.parametrize(
    "shares", [{"a": 7, "b": 1, "c": 1, "d": 1}, {"a": 13, "b": 5, "c": 5, "d": 8}]
)
def test_schedule_matches_earliest_deadline_first(any_spark, shares):
    sizes = {"a": 150, "b": 40, "c": 33, "d": 60}
    rows = interleave_sources(
        make_corpus(any_spark, sizes), make_share_table(any_spark, shares)
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(283))
    assert len({row.slot for row in rows}) == 283
    assert all(row.weight == shares[row.source] / sum(shares.values()) for row in rows)
    selected = sorted((row for row in rows if row.selected), key=lambda row: row.slot)
    assert [row.slot for row in selected] == list(range(len(selected)))
    blocks = [(row.source, row.block, row.release, row.deadline) for row in selected]
    assert blocks == reference_schedule(shares, sizes)

    block_counts = Counter()
    for row in selected:
        block_counts[row.source] += 1
        for source, share in shares.items():
            assert (
                abs(
                    block_counts[source]
                    - Fraction(share, sum(shares.values())) * (row.slot + 1)
                )
                < 1
            )


def test_order_does_not_depend_on_partitioning(spark):
    def collect_schedule(n_partitions):
        session = make_session(spark, {"spark.sql.shuffle.partitions": n_partitions})
        docs = make_corpus(session, {"a": 50, "b": 30})
        return sorted(
            interleave_sources(
                docs, make_share_table(session, {"a": 2, "b": 1})
            ).collect()
        )

    assert collect_schedule("2") == collect_schedule("19")


def test_blocks_support_custom_size_expression(spark):
    docs = make_corpus(spark, {"long": 20, "short": 100})
    size = when(col("source") == "long", 50).otherwise(10)
    scheduled = interleave_sources(
        docs, make_share_table(spark, {"long": 1, "short": 1}), size, 100
    )
    docs_per_slot = Counter(row.slot for row in scheduled.where("selected").collect())
    assert [docs_per_slot[slot] for slot in range(20)] == [2, 10] * 10


def test_unlisted_sources_share_null_source_weight_and_zero_weight_is_excluded(spark):
    docs = make_corpus(spark, {"a": 4, "off": 2, "x": 2, None: 2})
    rows = interleave_sources(
        docs, make_share_table(spark, {"a": 1, "off": 0, None: 1})
    ).collect()
    assert sorted(row.slot for row in rows if row.source in ("x", None)) == [0, 2, 4, 6]
    assert [(row.slot, row.selected) for row in rows if row.source == "off"] == [
        (None, False)
    ] * 2


def test_temperature_shares_downweight_only_large_sources(spark):
    small_sources = {"c": 30, **{f"tiny{n}": 1 for n in range(20)}}
    docs = make_corpus(spark, {"big": 810, "b": 40, **small_sources})
    # The mean size of the 23 sources is 39.1, so 810 is scaled down to 179.
    assert dict(compute_temperature_shares(docs).collect()) == {
        "big": 179,
        "b": 40,
        **small_sources,
    }


def test_long_schedule_matches_reference_and_fully_retains_small_sources(spark):
    sizes = {"big": 7000, "b": 2501, "c": 1999, "rare": 3}
    docs = make_corpus(spark, sizes)
    shares = compute_temperature_shares(docs)
    expected_shares = {**sizes, "big": 4487}
    assert dict(shares.collect()) == expected_shares
    blocks = collect_selected_blocks(interleave_sources(docs, shares))
    assert blocks == reference_schedule(expected_shares, sizes)
    assert Counter(source for source, *_ in blocks) >= Counter(expected_shares)


def test_long_tail_sources_get_individual_weights_and_deadlines(any_spark):
    tail_sources = {None: 1, **{f"tiny{n}": 1 + n % 2 for n in range(5000)}}
    docs = make_corpus(any_spark, {"big": 2000, **tail_sources})
    # The mean size of the 5,002 sources is 1.9, so 2,000 is scaled down to 62.
    expected_shares = {"big": 62, **tail_sources}
    total = sum(expected_shares.values())
    selected = (
        interleave_sources(docs, compute_temperature_shares(docs))
        .where("selected")
        .collect()
    )
    assert sorted(row.slot for row in selected) == list(range(len(selected)))
    assert (
        Counter(row.source for row in selected if row.slot < total) == expected_shares
    )
    for row in selected:
        weight = Fraction(expected_shares[row.source], total)
        assert row.weight == float(weight)
        assert row.release == math.floor(row.block / weight) <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / weight) > row.slot


@pytest.mark.parametrize("scale", [1 << 16, 10**17])
def test_supports_high_precision_weights(spark, scale):
    sizes = {"a": 60, "b": 20, "c": 9}
    shares = {"a": 7 * scale + 1, "b": 2 * scale, "c": scale - 1}
    scheduled = interleave_sources(
        make_corpus(spark, sizes), make_share_table(spark, shares)
    )
    assert collect_selected_blocks(scheduled) == reference_schedule(shares, sizes)


def test_pending_blocks_carry_over_task_boundaries(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_TASK_BITS", 4)
    session = make_session(spark, {"spark.sql.shuffle.partitions": "19"})
    sizes = {"m": 211, "z": 97, **{f"s{n}": 1 + n % 7 for n in range(40)}}
    scheduled = interleave_sources(
        make_corpus(session, sizes), make_share_table(session, sizes)
    )
    assert collect_selected_blocks(scheduled) == reference_schedule(sizes, sizes)


def test_no_python_runs_on_the_executors(spark):
    docs = make_corpus(spark, {"a": 3})
    plan = get_physical_plan(interleave_sources(docs, compute_temperature_shares(docs)))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))
