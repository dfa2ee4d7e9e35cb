"""Remove duplicate substrings from a corpus using a depth-limited radix sort of its suffixes.

Two suffixes start with the same window if their first ``window`` bytes match, so the sort stops at
that depth. The groups still tied at that point are exactly the duplicate windows.

The most significant digit of a suffix is the *signature* of its window: the minimum hash of any
32-byte substring in it. As with a prefix, equal windows have equal signatures. Unlike a prefix, a
signature is usually shared by neighbouring suffixes too, so they are shuffled as a single *run*
instead of one row each. There are three passes:

1. Group the runs by signature, shuffling only positions. A suffix in a singleton group is unique.
2. Fetch the bytes of the remaining runs and sort them by signature.
3. Split each group by the next eight bytes until the depth limit is reached.

Identical texts are sorted only once, under their minimum id. To avoid skew, a hot signature (one
still shared by very many runs) is not sent to a single task. Its suffixes are sorted map-side, and
only the first occurrence of each window is shuffled, keyed by a hash of the whole window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sha2,
    sort_array,
    struct,
    unhex,
)

from basketry.llm.frames import doc_id, deduplicate_by_key
from basketry.llm.texts import (
    HASH_MULTIPLIER,
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffers,
    flag_run_starts,
    count_per_segment,
    sliding_uint64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    build_struct_lists,
)
from basketry.scale.scratch import materialize
from basketry.scale.skew import get_shuffle_partitions

_SIGNATURE_DIGITS = 4
_MAX_RUN_LENGTH = 1024
_BATCH_BYTES = 1 << 19
_HOT_BATCH_BYTES = 1 << 21
_SAMPLES_PER_HOT_SIGNATURE = 40
_HOT_SIGNATURES_PER_PARTITION = 8

_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _digit_offsets(window: int) -> tuple[int, ...]:
    """Return the offset of each 8-byte digit in a window. The last two may overlap to fit."""
    return (*range(0, window - 8, 8), window - 8)


class _SignatureRuns:
    """Runs of consecutive windows that share a signature, for a batch of documents."""

    def __init__(self, docs: pa.RecordBatch, window: int):
        self._doc_ids = docs["doc_id"]
        self._window = window
        self._data, self.offsets = data, offsets = to_byte_buffers(docs["text"])
        n_digits = min(_SIGNATURE_DIGITS, max(window // 24, 1))
        digits = sliding_uint64(
            np.concatenate([data, np.zeros(window + 8 * n_digits, np.uint8)])
        )
        hashes = np.zeros(len(data) + window, np.uint64)
        for i in range(n_digits):
            hashes = _mix_bits(hashes + digits[8 * i : 8 * i + len(hashes)])
        hashes = _mix_bits(hashes)
        hashes_per_window = window - 8 * n_digits + 1
        signatures = _sliding_minimum(hashes, hashes_per_window)

        n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
        n_chunks = -(-n_windows // _MAX_RUN_LENGTH)
        chunk_starts = offsets[:-1].repeat(n_chunks) + _MAX_RUN_LENGTH * expand_ranges(
            0, n_chunks
        )
        is_boundary = flag_run_starts(signatures[: len(data) + 1])
        is_boundary[chunk_starts] = is_boundary[offsets[:-1] + n_windows] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = offsets.searchsorted(boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < (offsets[:-1] + n_windows)[doc_indices]
        self.starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]
        self._owners = doc_indices[in_bounds]
        self._lengths = ends - self.starts
        self.signatures = signatures[self.starts].view(np.int64)

        # A window can repeat within a run only if the bytes that produced its signature recur.
        # Then either their hash ties with the minimum of the following hashes, or the run has more
        # windows than a single hash can cover.
        ties = np.flatnonzero(hashes[: len(data)] == signatures[1 : len(data) + 1])
        n_ties = ties.searchsorted(ends + hashes_per_window) - ties.searchsorted(
            self.starts
        )
        self.may_repeat_itself = (n_ties > 0) | (self._lengths > hashes_per_window)

    def positions(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return the ``signature``, ``doc_id`` and ``start`` of the runs selected by ``mask``."""
        doc_indices = self._owners[mask]
        return pa.record_batch(
            {
                "signature": self.signatures[mask],
                "doc_id": self._doc_ids.take(doc_indices),
                "start": (self.starts[mask] - self.offsets[doc_indices]).astype(
                    np.int32
                ),
            }
        )

    def with_bytes(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return :meth:`positions` plus the ``end`` and ``text`` spanned by each run's windows."""
        runs = self.positions(mask)
        sizes = self._lengths[mask] + self._window - 1
        ends = pa.array(runs["start"].to_numpy() + sizes, pa.int32())
        byte_indices = expand_ranges(self.starts[mask], sizes)
        texts = to_binary_array(self._data[byte_indices], lengths_to_offsets(sizes))
        return runs.append_column("end", ends).append_column("text", texts)


def _find_run_positions(
    docs: DataFrame, window: int, leaving_out: np.ndarray
) -> DataFrame:
    def extract_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            runs = _SignatureRuns(batch, window)
            yield runs.positions(~np.isin(runs.signatures, leaving_out))

    return docs.mapInArrow(
        extract_positions, "signature bigint, doc_id bigint, start int"
    )


def _find_hot_signatures(docs: DataFrame, window: int, hot_runs: int) -> np.ndarray:
    """Find signatures that have at least ``hot_runs`` runs and would fill an eighth of a partition.

    The second condition bounds the number of hot signatures. They are estimated from a small
    sample, and affect only how runs are processed, not the result.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_SIGNATURE / hot_runs)
    sampled_runs = _find_run_positions(
        docs.sample(fraction, seed=0), window, np.empty(0, np.int64)
    )
    run_counts = materialize(sampled_runs.groupBy("signature").count())
    total = run_counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(
        hot_runs * fraction, total / (_HOT_SIGNATURES_PER_PARTITION * n_partitions)
    )
    return (
        run_counts.filter(col("count") >= threshold).toArrow()["signature"].to_numpy()
    )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_group_start: np.ndarray, window: int
) -> np.ndarray:
    """Flag suffixes whose first ``window`` bytes match a suffix listed earlier in their group.

    Each pass stable-sorts the groups whose next digit differs, and drops the resulting singleton
    groups.
    """
    digits = sliding_uint64(data)
    candidates = np.arange(len(suffixes))
    for depth in _digit_offsets(window):
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        candidates = candidates[is_tied]
        is_group_start = is_group_start[is_tied]
        digit = digits[suffixes[candidates] + depth]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(candidates) + 1, bool)
        needs_sort[group_ids[flag_run_starts(digit) & ~is_group_start]] = True
        unsorted = np.flatnonzero(needs_sort[group_ids])
        order = unsorted[np.lexsort((digit[unsorted].byteswap(), group_ids[unsorted]))]
        candidates[unsorted], digit[unsorted] = candidates[order], digit[order]
        is_group_start = is_group_start | flag_run_starts(digit)
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[candidates[~is_group_start]] = True
    return is_duplicate


class _SortedRuns:
    """Suffix sort results for runs that are already ordered by signature, document and start."""

    def __init__(self, runs: pa.RecordBatch, window: int):
        self._runs, self._window = runs, window
        self._data, offsets = to_byte_buffers(runs["text"])
        n_windows = np.diff(offsets) - window + 1
        self._suffixes = expand_ranges(offsets[:-1], n_windows)
        self._run = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        self._shift = runs["start"].to_numpy() - offsets[:-1]
        self._signatures = runs["signature"].to_numpy()[self._run]
        self._is_later = find_duplicate_suffixes(
            self._data, self._suffixes, flag_run_starts(self._signatures), window
        )

    def _located(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> dict[str, pa.Array | np.ndarray]:
        run_ids = self._run[first_indices]
        return {
            "doc_id": self._runs["doc_id"].take(run_ids),
            "start": (self._suffixes[first_indices] + self._shift[run_ids]).astype(
                np.int32
            ),
            "end": (
                self._suffixes[last_indices] + self._shift[run_ids] + self._window
            ).astype(np.int32),
        }

    def repeated_spans(self) -> pa.RecordBatch:
        """Return the byte spans covered by duplicate windows, excluding first occurrences."""
        duplicates = np.flatnonzero(self._is_later)
        is_span_start = flag_run_starts(
            self._suffixes[duplicates] - np.arange(len(duplicates))
        )
        return pa.record_batch(
            self._located(
                duplicates[is_span_start], duplicates[np.roll(is_span_start, -1)]
            )
        )

    def first_windows(self) -> pa.RecordBatch:
        """Return each window's first occurrence as its own run, keyed by a full-window hash."""
        first_indices = np.flatnonzero(~self._is_later)
        suffixes = self._suffixes[first_indices]
        digits = sliding_uint64(self._data)
        hashes = np.zeros(len(first_indices), np.uint64)
        for depth in _digit_offsets(self._window):
            hashes = _mix_bits(hashes + digits[suffixes + depth])
        windows = np.lib.stride_tricks.sliding_window_view(self._data, self._window)[
            suffixes
        ]
        texts = to_binary_array(
            windows.ravel(), self._window * np.arange(len(first_indices) + 1)
        )
        spans = self._located(first_indices, first_indices)
        return pa.record_batch(
            {"signature": hashes.view(np.int64), **spans, "text": texts}
        )

    def still_needed(self) -> pa.RecordBatch:
        """Return the last signature's runs that contain a first occurrence.

        These are carried over because that signature's group may continue in the next batch.
        """
        carryover_mask = ~self._is_later & (self._signatures == self._signatures[-1])
        return self._runs.take(np.unique(self._run[carryover_mask]))


def _find_candidate_runs(
    docs: DataFrame, window: int, hot_signatures: np.ndarray
) -> DataFrame:
    """Pass 1: collect, per document, the ``starts`` of runs whose signature is not unique."""
    return (
        _find_run_positions(docs, window, leaving_out=hot_signatures)
        .withColumn("n_runs", count("*").over(Window.partitionBy("signature")))
        .filter("n_runs > 1")
        .groupBy("doc_id")
        .agg(collect_list("start").alias("starts"))
    )


def _deduplicate_hot_runs(
    hot_runs: list[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Reduce runs to the first occurrence of each window and duplicate spans with null ``text``."""
    if any(map(len, hot_runs)):
        sort_keys = [(name, "ascending") for name in ("signature", "doc_id", "start")]
        sorted_runs = _SortedRuns(
            pa.concat_batches(hot_runs).sort_by(sort_keys), window
        )
        yield sorted_runs.first_windows()
        spans = sorted_runs.repeated_spans()
        spans = spans.add_column(0, "signature", spans["doc_id"])
        yield spans.append_column("text", pa.nulls(len(spans), pa.large_binary()))


def _attach_run_text(
    docs_with_starts: DataFrame, window: int, hot_signatures: np.ndarray
) -> DataFrame:
    """Pass 2: return the runs that may contain a duplicate window, each with its ``text``."""

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_runs = []
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            runs = _SignatureRuns(batch, window)
            start_lists = batch["starts"]
            candidate_starts = (
                runs.offsets[start_lists.value_parent_indices().to_numpy()]
                + start_lists.flatten()
            )
            is_hot = np.isin(runs.signatures, hot_signatures)
            yield runs.with_bytes(
                ~is_hot
                & (np.isin(runs.starts, candidate_starts) | runs.may_repeat_itself)
            )
            hot_runs.append(runs.with_bytes(is_hot))
            if sum(run_batch.nbytes for run_batch in hot_runs) > _HOT_BATCH_BYTES:
                yield from _deduplicate_hot_runs(hot_runs, window)
                hot_runs = []
        yield from _deduplicate_hot_runs(hot_runs, window)

    return docs_with_starts.mapInArrow(
        extract_runs, f"signature bigint, {_SPAN_SCHEMA}, text binary"
    )


def _find_repeated_spans(runs: DataFrame, window: int) -> DataFrame:
    """Pass 3: find duplicate spans by streaming over the sorted runs.

    For a large group, only first occurrences are kept in memory.
    """

    def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_carried = [], 0
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            yield batch.filter(batch["text"].is_null()).select(
                ["doc_id", "start", "end"]
            )
            pending.append(batch.filter(batch["text"].is_valid()))
            # Carried-over runs are re-sorted, so buffer as many new ones to keep the work linear.
            if sum(map(len, pending)) > 2 * n_carried:
                sorted_runs = _SortedRuns(pa.concat_batches(pending), window)
                yield sorted_runs.repeated_spans()
                pending = [sorted_runs.still_needed()]
                n_carried = len(pending[0])
        if sum(map(len, pending)) > n_carried:
            yield _SortedRuns(pa.concat_batches(pending), window).repeated_spans()

    partitioned = runs.repartition("signature").sortWithinPartitions(
        "signature", "doc_id", "start"
    )
    return partitioned.mapInArrow(find_spans, _SPAN_SCHEMA)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's overlapping or adjacent ``spans`` and remove their bytes."""
    for batch in split_batches_by_bytes(batches):
        data, offsets = to_byte_buffers(batch["text"])
        spans = batch["spans"].flatten()
        doc_indices = batch["spans"].value_parent_indices().to_numpy()
        starts = spans.field("start").to_numpy() + offsets[doc_indices]
        ends = np.maximum.accumulate(
            spans.field("end").to_numpy() + offsets[doc_indices]
        )
        is_span_start = flag_run_starts(doc_indices) | (starts > np.roll(ends, 1))
        doc_indices = doc_indices[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        is_removed = np.zeros(len(data), bool)
        is_removed[expand_ranges(starts, ends - starts)] = True
        output_sizes = np.diff(offsets) - count_per_segment(is_removed, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": build_struct_lists(
                    doc_indices,
                    len(batch),
                    start=starts - offsets[doc_indices],
                    end=ends - offsets[doc_indices],
                ),
                "kept": to_binary_array(
                    data[~is_removed], lengths_to_offsets(output_sizes)
                ).cast(pa.binary()),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 100, hot_runs: int = 2000
) -> DataFrame:
    """Remove every ``window``-byte substring of ``text`` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Occurrences may overlap, never cross documents, and are matched against the original input. Each
    output row has ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept``
    bytes. Removal may split a multi-byte character, so decode ``kept`` with ``make_valid_utf8``.
    ``hot_runs`` affects the execution plan but not the result.

    Null texts are treated as empty. Rows that share an id are deduplicated, keeping the one whose
    text sorts last. Rows with a null id cannot be ordered, so they are returned intact and do not
    affect other rows. Other columns are ignored, and empty input produces empty output.
    """
    if window < 8:
        raise ValueError("a window has at least 8 bytes")
    texts = docs.select(doc_id(), col("text").cast("binary").alias("text"))
    hot_signatures = _find_hot_signatures(texts, window, hot_runs)

    # All downstream uses of the texts reuse this shuffle exchange.
    unique_docs = deduplicate_by_key(texts, "doc_id", "text")
    canonical_ids = unique_docs.groupBy(unhex(sha2("text", 256))).agg(
        F.min("doc_id").alias("doc_id")
    )
    flagged = unique_docs.join(
        canonical_ids.selectExpr("doc_id", "true AS is_first"), "doc_id", "left"
    )
    distinct_texts = flagged.selectExpr("doc_id", "if(is_first, text, NULL) AS text")
    candidates = _find_candidate_runs(distinct_texts, window, hot_signatures)
    runs = _attach_run_text(
        distinct_texts.join(candidates, "doc_id", "left"), window, hot_signatures
    )
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans = _find_repeated_spans(runs, window).groupBy("doc_id").agg(sorted_spans)
    is_duplicate_sql = f"is_first IS NULL AND length(text) >= {window:d}"
    full_span_sql = "array(struct(0 AS start, length(text) AS end))"
    docs_with_spans = flagged.join(spans, "doc_id", "left").selectExpr(
        "doc_id", "text", f"if({is_duplicate_sql}, {full_span_sql}, spans) AS spans"
    )
    # Spark keeps redundant aliases on the left side of a union, which would prevent exchange reuse.
    all_docs = texts.filter("doc_id IS NULL").unionByName(
        docs_with_spans, allowMissingColumns=True
    )
    return all_docs.mapInArrow(_remove_spans, _RESULT_SCHEMA)
