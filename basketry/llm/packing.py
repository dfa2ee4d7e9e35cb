"""Pack document pieces into training sequences using best-two-fit bin packing."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from basketry.llm.frames import doc_id, sanitise_text, unpack_row, pack_row
from basketry.llm.tokens import PIECE_SCHEMA, make_tokenize_kernel

# An ordered sequence id stores the piece's position within its partition in the low bits and the
# partition id in the high bits.
_POSITION_BITS = 36


class _LengthHistogram:
    """Histogram of unpacked piece lengths, which keeps search cost independent of pool size."""

    def __init__(self, lengths: np.ndarray):
        self._counts = np.bincount(lengths).tolist()
        self._present = np.unique(lengths).tolist()

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._present[bisect_left(self._present, length)]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._present, length)
        self._counts[length] += 1

    def longest_within(self, gap: int) -> int:
        """Return the largest remaining length that fits in ``gap``, or 0 if none does."""
        idx = bisect_right(self._present, gap)
        return self._present[idx - 1] if idx else 0

    def tightest_pair(self, gap: int, least: int) -> tuple[int, ...]:
        """Return the two lengths >= ``least`` that best fill ``gap``, or ``()`` if no pair fits.

        Ties go to the most balanced pair, which saves short pieces for small gaps.
        """
        best_pair: tuple[int, ...] = ()
        start = bisect_left(self._present, least)
        end = bisect_right(self._present, gap // 2)
        for shorter in reversed(self._present[start:end]):
            longer = self.longest_within(gap - shorter)
            if (
                longer > shorter or self._counts[shorter] > 1
            ) and longer + shorter > sum(best_pair):
                best_pair = (longer, shorter)
                if longer + shorter == gap:
                    break
        return best_pair


def best_two_fit(lengths: np.ndarray, capacity: int) -> Iterator[list[int]]:
    """Pack lengths from 1 to ``capacity`` into bins, and yield the lengths in each bin.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped
    for two unpacked pieces if that leaves less unused space. As in Friesen and Langston (1991),
    both must be at least a sixth of the capacity: shorter pieces are more useful for filling gaps
    in later bins.
    """
    histogram = _LengthHistogram(lengths)
    while histogram.longest_within(capacity):
        bin_lengths, gap = [], capacity
        while length := histogram.longest_within(gap):
            bin_lengths.append(histogram.take(length))
            gap -= length
        if gap and len(bin_lengths) > 1:
            pair = histogram.tightest_pair(
                gap + bin_lengths[-1], least=math.ceil(capacity / 6)
            )
            if sum(pair) > bin_lengths[-1]:
                histogram.put_back(bin_lengths.pop())
                bin_lengths += map(histogram.take, pair)
        yield bin_lengths


def _assign_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin id and offset. Equal-length pieces are assigned in input order."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"pieces must be 1 to {capacity} ids long")
    slots = []
    for bin_id, bin_lengths in enumerate(best_two_fit(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            slots.append((length, bin_id, offset))
            offset += length
    assignments = np.empty((len(lengths), 2), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = np.array(sorted(slots))[:, 1:]
    return assignments.T


def estimate_max_pieces(docs: DataFrame, capacity: int = 1024) -> tuple[int, int]:
    """Return upper bounds on the short and full piece counts of ``docs``, without tokenising."""
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return n_docs, ((n_bytes or 0) + n_docs) // capacity


def pack_pieces(
    pieces: DataFrame,
    estimated_counts: tuple[int, int],
    capacity: int = 1024,
    pool_size: int = 8192,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Pieces are hash-partitioned on ``doc_id`` and ``piece`` into pools of about ``pool_size``, and
    each pool is packed independently. This takes one shuffle, bounds memory, and gives the same
    result for any input partitioning. ``estimated_counts`` comes from :func:`estimate_max_pieces`
    and sets the number of pools. Full pieces already fill a sequence, so they get separate pools.

    All other columns are passed through; drop ``ids`` first if only the layout is needed. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Ties in ``length`` are broken by
    ``doc_id`` (nulls last), then ``piece``. Duplicate rows are each packed, and empty input returns
    an empty result.
    """
    n_short_pools, n_full_pools = (
        max(1, math.ceil(n / pool_size)) for n in estimated_counts
    )
    piece_hash = xxhash64("doc_id", "piece")
    pool_id = when(
        col("length") < capacity, pmod(piece_hash, lit(n_short_pools))
    ).otherwise(n_short_pools + pmod(piece_hash, lit(n_full_pools)))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        doc_ids, piece_indices, lengths = (
            pool[name] for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort((piece_indices, doc_ids.fill_null(np.iinfo(np.int64).max)))
        bin_ids, offsets = _assign_bins(lengths.to_numpy()[order], capacity)[
            :, np.argsort(order)
        ]
        sequence_ids = bin_ids * (n_short_pools + n_full_pools) + key[0].as_py()
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled = pieces.select(
        pack_row(), "doc_id", "piece", "length", pool_id.alias("pool")
    )
    schema = StructType([pooled.schema["row"]])
    schema.add("sequence_id", LongType()).add("offset", LongType())
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def _rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield tables of ``batch_size`` consecutive rows.

    A remainder of up to half that size is merged into the last table.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) > batch_size + batch_size // 2:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, batch_size)
            pending = table.slice(batch_size).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def pack_in_order(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, pool_size: int = 8192
) -> DataFrame:
    """Tokenise and pack ordered documents, such as a data mix, in one pass without a shuffle.

    The result has the columns of ``tokenize_into_pieces`` and :func:`pack_pieces`. Each pool holds
    about ``pool_size`` consecutive pieces, and each sequence is numbered by the input position of
    its longest piece. Sorting by ``sequence_id`` therefore preserves each partition's order to
    within one pool. Partitions are packed independently, so each should hold a few thousand
    documents.

    Null or empty text produces only the end-of-text token. Every row is treated as a document,
    including duplicates and rows with a null id. Ties in length are broken by position, other
    columns are ignored, and empty input returns an empty result.
    """
    tokenize = make_tokenize_kernel(tokenizer_file, capacity)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId() << _POSITION_BITS
        for pool in _rebatch(tokenize(batches), pool_size):
            bin_ids, offsets = _assign_bins(pool["length"].to_numpy(), capacity)
            first_piece_rows = np.flatnonzero(offsets == 0)
            sequence_ids = (
                position
                + first_piece_rows[np.argsort(bin_ids[first_piece_rows])][bin_ids]
            )
            packed = pool.append_column("sequence_id", [sequence_ids])
            yield from packed.append_column("offset", [offsets]).to_batches()
            position += len(pool)

    texts = docs.select(doc_id(), sanitise_text())
    return texts.mapInArrow(
        pack_partition, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries that attention must not cross. A sequence has at most as many
    pieces as token ids, which bounds the collected list.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
