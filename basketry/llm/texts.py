"""Represent text batches as flat NumPy arrays, so kernels can avoid Python loops over words."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_FEED = 0x0A
SPACE = 0x20
# 2**64 divided by the golden ratio. It is odd, so multiplying by it mixes keys without collisions.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            flag_run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, so release freed memory to make it available to the next one.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of ``mask``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offset buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build one list of structs per row from flat field arrays and their ascending row indices."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def numbered(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer ids and the distinct values by id."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class WordBatch:
    """A batch of texts tokenized into words and lines. Null texts are treated as empty.

    Words are delimited by ASCII whitespace. Lines are split on line feeds, so every text has at
    least one. Positions are byte offsets into ``data``, where a line feed follows each text.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffers(texts)
        self.data = np.insert(data, offsets[1:], LINE_FEED)
        self.text_offsets = offsets + np.arange(len(offsets))
        self.in_word = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first_word_of_text = np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def line_offsets(self) -> np.ndarray:
        """Start offset of each line, plus the final end offset. Lines include their line feed."""
        return np.concatenate([[0], np.flatnonzero(self.data == LINE_FEED) + 1])

    @cached_property
    def first_line_of_text(self) -> np.ndarray:
        """Text offsets, expressed as line indices."""
        return np.searchsorted(self.line_offsets, self.text_offsets)

    @cached_property
    def first_word_of_line(self) -> np.ndarray:
        """Line offsets, expressed as word indices."""
        return np.searchsorted(self.starts, self.line_offsets)

    @cached_property
    def continues_character(self) -> np.ndarray:
        """Boolean mask of UTF-8 continuation bytes."""
        return (self.data & 0xC0) == 0x80

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Return the id of each word and the vocabulary that the ids index into."""
        return numbered(
            to_binary_array(
                self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
            )
        )

    def code_points(self, text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.continues_character)
        text_starts = self.text_offsets[text_ids]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(text_starts)
        return positions - text_starts - n_continuations
