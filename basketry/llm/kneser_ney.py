"""Per-language interpolated modified Kneser-Ney models of byte n-grams, estimated on Spark.

Byte n-grams need no tokenizer or vocabulary, so all scripts are modelled the same way. Each n-gram
is packed into an integer with its last byte most significant: a right shift drops the first byte,
and a mask extracts the context. Languages are keyed by the 64-bit hash of their name.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketry.llm.texts import (
    HASH_MULTIPLIER,
    split_batches_by_bytes,
    to_byte_buffers,
    sliding_uint64,
    numbered,
    lengths_to_offsets,
)
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

# Start-of-text padding. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_VOCAB_SIZE = 256
_MAX_BUFFERED_ROWS = 1 << 20
_NGRAM_KEYS = ["language", "gram"]


def language_key() -> Column:
    """Return the hash of ``lang``. Null is treated as a separate language."""
    return xxhash64("lang").alias("language")


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and the offset of each text."""
    data, offsets = to_byte_buffers(texts)
    padded = np.concatenate([np.full(order - 1, _START_BYTE, np.uint8), data])
    ngrams = sliding_uint64(padded)[: len(data)] & np.uint64((1 << 8 * order) - 1)
    for position in range(order - 1):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_indices] |= np.uint64((1 << 8 * (order - 1 - position)) - 1)
    return ngrams.view(np.int64), offsets


def _count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Return corpus-wide ``(language, gram, count)``, pre-aggregated per task before shuffling."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(_NGRAM_KEYS, use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_bytes(batches):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                ngrams, _ = _extract_ngrams(
                    batch["text"].filter(languages == language), order
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                keys = np.full(len(ngrams), language)
                buffer.append(
                    pa.table({"language": keys, "gram": ngrams, "count": counts})
                )
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS:
                buffer = [merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_ROWS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = docs.select(language_key(), "text").mapInArrow(
        count_partition, "language bigint, gram bigint, count bigint"
    )
    return partial_counts.groupBy(*_NGRAM_KEYS).agg(F.sum("count").alias("count"))


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return counts for each order ``n``. Lower orders count distinct preceding bytes."""
    continuation_counts = (
        counts.selectExpr(*_NGRAM_KEYS, f"explode(sequence(1, {order - 1})) AS n")
        .selectExpr("language", "n", f"gram >> (8 * ({order - 1} - n)) AS extended")
        .distinct()
        .groupBy("language", "n", expr("extended >> 8").alias("gram"))
        .count()
    )
    return continuation_counts.unionByName(counts.withColumn("n", lit(order)))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate Chen-Goodman discounts for counts of 1, 2 and 3+, falling back to half the count."""
    n_with_count = {k: count_if(col("count") == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(n_with_count[1], n_with_count[1] + 2 * n_with_count[2])

    def discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * try_divide(
            n_with_count[k + 1], n_with_count[k]
        )
        return when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return counts.groupBy("language", "n").agg(
        array(*map(discount, (1, 2, 3))).alias("cuts")
    )


def _ngram_context() -> Column:
    return expr("gram & ((1L << (8 * (n - 1))) - 1)")


def _compute_model_terms(counts: DataFrame) -> DataFrame:
    """Build the model table ``(language, n, key, own, freed, left_out)`` from adjusted counts.

    For each n-gram key, ``own`` is its discounted probability given its context, and ``freed`` is
    the context's backoff weight. ``left_out`` holds both values with the n-gram's count reduced by
    one, and whether it would then be ``unseen``. To score unseen n-grams, the backoff weight is
    also keyed by the bitwise complement of the context.
    """

    def discount(count: Column) -> Column:
        return coalesce(get("cuts", least(count, lit(3)).cast("int") - 1), lit(0))

    # Each window partition has at most 256 rows, one per byte that can follow the context.
    window = Window.partitionBy("language", "n", _ngram_context())
    count = col("count")
    total = F.sum(count).over(window)
    total_discount = F.sum(discount(count)).over(window)
    loo_prob = try_divide(count - 1 - discount(count - 1), total - 1)
    loo_backoff = try_divide(
        total_discount - discount(count) + discount(count - 1), total - 1
    )
    loo_terms = struct(
        coalesce(loo_prob, lit(0)).alias("own"),
        coalesce(loo_backoff, lit(1)).alias("freed"),
        (count == 1).alias("unseen"),
    )
    is_first = col("gram") == F.min("gram").over(window)
    keys = array_compact(array("gram", when(is_first, bitwise_not(_ngram_context()))))
    terms = {
        "own": (count - discount(count)) / total,
        "freed": total_discount / total,
        "left_out": loo_terms,
    }
    return (
        salted_join(counts, materialize(_estimate_discounts(counts)), ["language", "n"])
        .withColumns({"keys": keys, **terms})
        .select("language", "n", explode("keys").alias("key"), *terms)
    )


def _hash_ngrams(languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return (languages ^ ngrams).view(np.uint64) * HASH_MULTIPLIER


@dataclass(frozen=True)
class NgramLookupTable:
    """N-gram log probabilities, sorted by hash for binary search."""

    order: int
    hashes: np.ndarray
    log_probabilities: np.ndarray

    def score(
        self, texts: pa.Array, languages: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's total log probability of matched n-grams, and its lookup misses."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        lengths = np.diff(offsets)
        ngram_ids, query_hashes = numbered(
            _hash_ngrams(languages.repeat(lengths), ngrams)
        )
        # Search in ascending order for better cache locality between consecutive lookups.
        query_hashes, positions = query_hashes.to_numpy(), np.empty(
            len(query_hashes), np.intp
        )
        sort_indices = np.argsort(query_hashes)
        positions[sort_indices] = self.hashes.searchsorted(query_hashes[sort_indices])
        is_hit = positions < len(self.hashes)
        is_hit[is_hit] = self.hashes[positions[is_hit]] == query_hashes[is_hit]
        log_probs = np.zeros(len(query_hashes))
        log_probs[is_hit] = self.log_probabilities[positions[is_hit]]

        sums = np.zeros(len(lengths))
        sums[lengths > 0] = np.add.reduceat(
            log_probs[ngram_ids], offsets[:-1][lengths > 0]
        )
        misses = np.flatnonzero(~is_hit[ngram_ids])
        miss_offsets = lengths_to_offsets(np.diff(misses.searchsorted(offsets))).astype(
            np.int32
        )
        return sums, pa.ListArray.from_arrays(miss_offsets, ngrams[misses])


@dataclass(frozen=True)
class KneserNey:
    """Unpruned Kneser-Ney model of a full corpus, stored as materialized tables.

    Set ``leave_one_out`` when scoring the training corpus. Each n-gram occurrence is then excluded
    from the counts used to score it; otherwise unique gibberish would get an inflated probability.
    """

    order: int
    counts: DataFrame
    terms: DataFrame
    leave_one_out: bool = False

    @classmethod
    def count(
        cls, docs: DataFrame, order: int = 5, leave_one_out: bool = False
    ) -> "KneserNey":
        """Estimate one model per ``lang`` from every byte of every ``text``."""
        if not 2 <= order <= 7:
            raise ValueError("an n-gram has 2 to 7 bytes")
        adjusted = materialize(
            _compute_adjusted_counts(materialize(_count_ngrams(docs, order)), order)
        )
        counts = adjusted.filter(col("n") == order).drop("n")
        return cls(
            order, counts, materialize(_compute_model_terms(adjusted)), leave_one_out
        )

    def log_probabilities(self, ngrams: DataFrame, all_seen: bool = False) -> DataFrame:
        """Compute the ``log_probability`` of each distinct ``(language, gram)``.

        Set ``all_seen`` to skip the context lookups that only unseen n-grams need.
        """
        keys = (
            array("gram") if all_seen else array("gram", bitwise_not(_ngram_context()))
        )
        lookups = (
            ngrams.selectExpr("language", "gram AS whole")
            .withColumn("n", expr(f"explode(sequence(1, {self.order}))"))
            .withColumn("gram", expr(f"whole >> (8 * ({self.order} - n))"))
            .select("language", "whole", "n", explode(keys).alias("key"))
        )
        joined = salted_join(lookups, self.terms, ["language", "n", "key"], "left")

        def get_term(n: int, column: str) -> Column:
            return expr(f"max(if(n = {n} AND key >= 0, {column}, NULL))")

        probability = lit(1 / _VOCAB_SIZE)
        for n in range(1, self.order + 1):
            discounted = coalesce(get_term(n, "own"), lit(0))
            backoff = expr(f"coalesce(max(if(n = {n}, freed, NULL)), 1)")
            # A lower-order count is decremented only if all higher-order n-grams become unseen.
            is_decremented = lit(self.leave_one_out)
            for higher_order in range(n + 1, self.order + 1):
                is_decremented &= get_term(higher_order, "left_out.unseen")
            discounted = coalesce(
                when(is_decremented, get_term(n, "left_out.own")), discounted
            )
            backoff = coalesce(
                when(is_decremented, get_term(n, "left_out.freed")), backoff
            )
            probability = discounted + backoff * probability
        return joined.groupBy("language", col("whole").alias("gram")).agg(
            log(probability).alias("log_probability")
        )

    def most_frequent(self, max_ngrams: int) -> NgramLookupTable:
        """Collect up to ``max_ngrams`` of the most frequent n-grams to send to scoring tasks."""
        histogram = self.counts.groupBy(length(F.bin("count")).alias("digits")).count()
        total_ngrams, min_count = 0, 1
        for bit_length, bucket_size in sorted(histogram.collect(), reverse=True):
            total_ngrams += bucket_size
            if total_ngrams > max_ngrams:
                min_count = 1 << bit_length
                break
        frequent = self.counts.filter(col("count") >= min_count)
        table = self.log_probabilities(frequent, all_seen=True).toArrow()
        hashes = _hash_ngrams(table["language"].to_numpy(), table["gram"].to_numpy())
        sort_indices = np.argsort(hashes)
        return NgramLookupTable(
            self.order,
            hashes[sort_indices],
            table["log_probability"].to_numpy()[sort_indices],
        )

    def summed_log_probabilities(self, ngram_lists: DataFrame, key: str) -> DataFrame:
        """Sum the ``log_probability`` of each ``key``'s ``grams`` by joining with the model."""
        ngrams = ngram_lists.select(key, "language", explode("grams").alias("gram"))
        ngrams = materialize(ngrams.groupBy(key, *_NGRAM_KEYS).count())
        log_probs = materialize(
            self.log_probabilities(materialize(ngrams.select(*_NGRAM_KEYS).distinct()))
        )
        total = F.sum(col("count") * col("log_probability")).alias("log_probability")
        return salted_join(ngrams, log_probs, _NGRAM_KEYS).groupBy(key).agg(total)
