"""Detect near-duplicate texts using SimHash and a grid index over per-segment bit counts.

Each fingerprint is split into segments, whose set-bit counts are the coordinates of its grid cell.
Flipping one bit moves it to an adjacent cell, so the Manhattan distance between two cells is a
lower bound on the Hamming distance between their fingerprints. Any two cells within the distance
threshold have a cell halfway between them. Each fingerprint is therefore replicated to all cells
within half the threshold, an equi-join on the cell generates candidate pairs, and the candidates
are filtered by exact Hamming distance. There are no false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from basketry.llm.components import find_connected_components
from basketry.llm.frames import doc_id, deduplicate_by_key, unpack_row, pack_row
from basketry.llm.texts import (
    SPACE,
    WordBatch,
    split_batches_by_bytes,
    lengths_to_offsets,
    expand_ranges,
)
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

HASH_SEED = 42
# Selects the lowest bit of each byte. Summing masked values counts eight bit positions at once.
_BYTE_LANE_MASK = np.uint64(0x0101010101010101)
_LANE_CAPACITY = 255


def _hash_shingles(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle in a batch, and the number of shingles per text."""
    is_upper = (words.data >= ord("A")) & (words.data <= ord("Z"))
    lowercased = words.data + is_upper * np.uint8(32)
    keep_mask = words.in_word.copy()
    lowercased[words.ends], keep_mask[words.ends] = SPACE, True
    normalized = lowercased[keep_mask].tobytes()
    offsets = lengths_to_offsets(words.ends - words.starts + 1)

    n_words = np.diff(words.first_word_of_text)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = expand_ranges(words.first_word_of_text[:-1], n_shingles)
    bounds = zip(
        offsets[first_words].tolist(),
        (offsets[first_words + width.repeat(n_shingles)] - 1).tolist(),
    )
    hashes = [
        xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in bounds
    ]
    return np.array(hashes, np.uint64), n_shingles


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Return one integer per text, with the bits that are set in more than half of its hashes."""
    offsets = lengths_to_offsets(n_hashes)
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), _LANE_CAPACITY))
    bit_counts = np.zeros((len(chunk_offsets), 8, 8), np.int64)
    for bit in range(8):
        lane_sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _BYTE_LANE_MASK, chunk_offsets[:-1]
        )
        bit_counts[1:, :, bit] = lane_sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = np.diff(
        bit_counts.reshape(-1, 64).cumsum(axis=0)[chunk_offsets.searchsorted(offsets)],
        axis=0,
    )
    return np.packbits(2 * totals > n_hashes[:, None], bitorder="little").view("<i8")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each ``text``.

    ASCII letters are lowercased and each shingle is hashed with XXH64. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 1 << 20):
            fingerprints = _majority_bits(
                *_hash_shingles(WordBatch(batch["text"]), shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(doc_id(), "text")
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def _expand_to_neighbour_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per grid ``cell`` within ``radius`` steps of its own.

    A cell is packed into one integer, with each segment's bit count stored at the segment's offset.
    """
    mask = (1 << segment_bits) - 1
    shifts = range(0, 64, segment_bits)
    cell_sql = " | ".join(
        f"(bigint(bit_count((fingerprint >>> {shift}) & {mask})) << {shift})"
        for shift in shifts
    )
    moves = [(0, 0), *((shift, step) for shift in shifts for step in (-1, 1))]
    moves_sql = ", ".join(
        f"struct({shift} AS shift, {step} AS step)" for shift, step in moves
    )
    cells = fingerprints.selectExpr("fingerprint", f"{cell_sql} AS cell")
    for _ in range(radius):
        cells = (
            cells.selectExpr("*", f"inline(array({moves_sql}))")
            .withColumn("bits", expr(f"(cell >>> shift) & {mask}"))
            .filter(f"bits + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint", "cell ^ ((bits ^ (bits + step)) << shift) AS cell"
            )
        )
    return cells.distinct() if radius > 1 else cells


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Find pairs ``a < b`` of distinct fingerprints within Hamming distance ``max_distance``.

    A pair may appear more than once. Shorter segments produce more rows and sparser cells. With
    two-bit segments, unrelated fingerprints collide with a probability of about 3e-11.
    Near-duplicates differ in scattered bits and map to different cells, so even a very large
    cluster does not skew the join.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("a segment has 2, 4, 8 or 16 bits")
    left_radius = max_distance // 2
    left = _expand_to_neighbour_cells(fingerprints, left_radius, segment_bits).toDF(
        "a", "cell"
    )
    right = _expand_to_neighbour_cells(
        fingerprints, max_distance - left_radius, segment_bits
    ).toDF("b", "cell")
    # Force a sort-merge join: Spark underestimates exploded rows and might broadcast either side.
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance:d}").select(
        "a", "b"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the minimum ``doc_id`` in the connected component. Fingerprints are
    deduplicated before the pair search, so exact duplicates add nothing to its cost.

    Each input row, including duplicates, produces one output row. Null and empty texts share
    fingerprint 0 and are matched like any other. Rows with a null id are grouped but never supply
    the ``component_id``, so it is null for a group of only such rows. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    edges = find_similar_pairs(nodes, max_distance, segment_bits)
    components = find_connected_components(nodes.toDF("node", "id"), edges)
    grouped = salted_join(
        fingerprints, components.toDF("fingerprint", "component_id"), ["fingerprint"]
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts last. Rows with a null
    id cannot be distinguished and are all kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    unique_docs = deduplicate_by_key(
        docs.select(pack_row(), doc_id()), "doc_id", "row.text"
    )
    return unpack_row(unique_docs.join(canonical_ids, "doc_id", "semi")).union(
        docs.filter("doc_id IS NULL")
    )
