"""Test tokenization against the reference tokenizer, plus bin-packing invariants and efficiency."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm import jobs
from basketry.llm.packing import (
    assemble_sequences,
    best_two_fit,
    estimate_max_pieces,
    pack_in_order,
    pack_pieces,
)
from basketry.llm.tokens import default_tokenizer_file, tokenize_into_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_physical_plan, prose
from tests.support import make_df, load


def generate_edge_case_texts():
    symbols = [*"ab sTl'é à\n\t.,1😀漢я \u0085 ́ª×÷[`@{", "'re", "  ", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    return ["".join(rng.choice(symbols, 60)) for _ in range(300)]


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_tokenizer_output(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(500, 1),
        *generate_edge_case_texts(),
        *(" a" * n for n in (14, 15, 16, 31)),
    ]
    token_ids = defaultdict(list)
    for piece in sorted(
        tokenize_into_pieces(documents(spark, texts), path, capacity=16).collect()
    ):
        assert piece.start == len(token_ids[piece.doc_id])
        assert piece.length == 16 or (piece.piece == 0 and 0 < piece.length < 16)
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        assert token_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_best_two_fit_replaces_shortest_piece_with_tighter_pair():
    # Greedy packing alone would produce three bins: 4 + 4, 3 + 3 + 3 and 3.
    assert list(best_two_fit(np.array([4, 4, 3, 3, 3, 3]), 10)) == [
        [4, 3, 3],
        [4, 3, 3],
    ]


def test_best_two_fit_keeps_shortest_piece_on_tie():
    assert list(best_two_fit(np.array([5, 4, 2, 2]), 10)) == [[5, 4], [2, 2]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_every_length_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(np.array(lengths, int), 20))
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(sum(contents) <= 20 for contents in bins)


def test_packing_does_not_depend_on_partitioning(any_spark):
    docs = documents(any_spark, [prose(n % 40, n) for n in range(200)])
    pieces = tokenize_into_pieces(
        docs.union(docs.limit(5)), default_tokenizer_file(), capacity=64
    )
    baseline, repartitioned = (
        sorted(
            pack_pieces(
                df, estimate_max_pieces(docs, 64), capacity=64, pool_size=50
            ).collect()
        )
        for df in (pieces, pieces.repartition(3))
    )
    assert baseline == repartitioned
    assert [row[:5] for row in baseline] == sorted(map(tuple, pieces.collect()))
    assert_gapless(baseline, 64)


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_pack_in_order_approximately_preserves_input_order(any_spark, n_partitions):
    texts = [*EDGE_CASE_TEXTS, *(prose(n % 40, n) for n in range(400))]
    docs = documents(any_spark, texts).coalesce(n_partitions)
    packed = pack_in_order(docs, default_tokenizer_file(), capacity=64, pool_size=40)
    assert "Exchange" not in get_physical_plan(packed)
    pieces = sorted(packed.collect())
    unpacked = tokenize_into_pieces(docs, default_tokenizer_file(), capacity=64)
    assert [piece[:5] for piece in pieces] == sorted(map(tuple, unpacked.collect()))
    assert (
        assert_gapless(pieces, 64) <= 1.1 * sum(piece.length for piece in pieces) / 64
    )
    packed_order = np.argsort([piece.sequence_id for piece in pieces], kind="stable")
    assert np.abs(packed_order - np.arange(len(pieces))).max() < 60


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    docs = documents(spark, [" a", " a a a"])
    packed = pack_pieces(
        tokenize_into_pieces(docs, default_tokenizer_file()), estimate_max_pieces(docs)
    )
    [sequence] = assemble_sequences(packed).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [257, 257, 257, 2, 257, 2]
    assert (sequence.doc_ids, sequence.offsets) == ([1, 0], [0, 4])


def test_raises_when_piece_exceeds_capacity(spark):
    pieces = make_df(spark, "doc_id bigint, piece bigint, length bigint", [(1, 0, 11)])
    with pytest.raises(Exception, match="1 to 10 ids"):
        pack_pieces(pieces, (1, 0), capacity=10).collect()


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    pieces = jobs.packed_sequences(spark, sample_dir).collect()
    assert (
        assert_gapless(pieces, 1024)
        <= 1.01 * sum(piece.length for piece in pieces) / 1024
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = load(sample_dir, "documents")
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in zip(docs.doc_id, docs.text)
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
