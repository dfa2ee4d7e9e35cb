"""Tokenising documents and splitting them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from basketry.llm.frames import doc_id, sanitise_text
from basketry.llm.texts import (
    LINE_FEED,
    SPACE,
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffers,
    numbered,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BYTES_PER_ID = 4
_BATCH_BYTES = 1 << 22
_MAX_CACHE_BYTES = 1 << 25
# A word of letters below U+0500, which a byte-level pre-tokenizer passes to the model unsplit.
_PLAIN_WORD_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_standalone_token(added_token: dict) -> bool:
    """Return whether an added token neither consumes whitespace nor looks like a plain word."""
    text = added_token["content"]
    consumes_space = (
        added_token["lstrip"] or added_token["rstrip"] or text.split() != [text]
    )
    return not (consumes_space or added_token["single_word"] or text.isalpha())


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether encoding word by word, with leading spaces, matches whole-text encoding."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_standalone_token, config["added_tokens"]))
    )


def _find_word_boundaries(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Flag each byte after the first that is guaranteed to start a new byte-level token.

    These are a space after a visible character, a letter after a single line feed, and a byte
    flagged in ``is_delimiter`` after a letter. Only Latin-1 characters are considered.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # All characters with this UTF-8 lead byte are letters, except the multiply and divide signs.
    accented = np.flatnonzero(data == 0xC3)
    accented = accented[(data[accented + 1] | 0x20) != 0xB7]
    is_letter[accented] = is_letter[accented + 1] = True
    is_visible = is_letter | ((data > SPACE) & (data < 0x7F))

    is_boundary = is_visible[:-1] & (data[1:] == SPACE)
    is_boundary[1:] |= is_visible[:-2] & (data[1:-1] == LINE_FEED) & is_letter[2:]
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary)
    is_boundary[word_ends] = is_delimiter[data[word_ends + 1]]
    return is_boundary


def _to_byte_level_strings(words: pa.Array) -> list[str]:
    """Convert words to their byte-level vocabulary representation."""
    code_points = np.arange(256, dtype="<u2")
    code_points[list(_NON_PRINTABLE_BYTES)] = 0x100 + np.arange(
        len(_NON_PRINTABLE_BYTES)
    )
    data, offsets = to_byte_buffers(words)
    return (
        np.insert(code_points[data], offsets[1:], SPACE)
        .tobytes()
        .decode("utf-16-le")
        .split()
    )


class _CachingEncoder:
    """Encoder that tokenises each distinct word once and assembles texts from the cached ids.

    Falls back to encoding whole texts if the tokenizer's tokens can span words.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = "".join(map(str, self._tokenizer.get_added_tokens_decoder().values()))
        self._ends_word = np.array(
            [byte < 0x80 and chr(byte) not in added for byte in range(256)]
        )
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenise and cache new words, and return their cache indices."""
        texts = words.cast(pa.large_string())
        tokenize = self._tokenizer.model.tokenize
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self._by_word
        )
        token_ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.filter(~is_plain).to_pylist()
        ]
        byte_level_words = _to_byte_level_strings(words.filter(is_plain))
        token_ids += [
            [token.id for token in tokenize(word)] for word in byte_level_words
        ]
        order = np.argsort(is_plain, kind="stable")
        n_cached = len(self._words)
        self._words = pa.concat_arrays([self._words, words.take(order)])
        self._ids = pa.concat_arrays([self._ids, pa.array(token_ids, self._ids.type)])
        return n_cached + np.argsort(order)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        indices[indices < 0] = self._learn(words.filter(indices < 0))
        return self._ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = to_byte_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_split[1:-1] = _find_word_boundaries(data, self._ends_word)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        word_indices, words = numbered(to_binary_array(data, splits))
        ids = self._ids_of(words).take(word_indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[splits.searchsorted(text_offsets)],
        )


def make_tokenize_kernel(
    tokenizer_file: str, capacity: int = 1024, eos_id: int = 2
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the :func:`tokenize_into_pieces` kernel, which maps ``(doc_id, text)`` to pieces."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = _supports_per_word_encoding(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(tokenizer_json, by_word)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_index = offsets_to_segment_ids(piece_offsets)
            piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
            end = (doc_lengths[doc_index] - 1) % capacity + 1 + piece_index * capacity
            start = np.maximum(end - capacity, 0)
            payload = to_binary_array(
                ids.astype("<u4"), _BYTES_PER_ID * lengths_to_offsets(end - start)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": payload.cast(pa.binary()),
                }
            )

    return tokenize_batches


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split into pieces of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are split, and every piece but the first is full. Each
    output row has ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in tokens, and the
    ``ids`` as little-endian 32-bit integers. The tokenizer file is read on the driver and shipped
    with the tasks.

    A null or empty text yields only ``eos_id``. Every input row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    kernel = make_tokenize_kernel(tokenizer_file, capacity, eos_id)
    return docs.select(doc_id(), sanitise_text()).mapInArrow(kernel, PIECE_SCHEMA)
