"""Filter documents using count-based heuristics and per-language perplexity bounds.

Perplexity is normalized by the number of words containing a letter or digit, so markup adds to a
text's negative log-likelihood but not to its length. Gibberish, keyword lists and text with the
wrong language label then score too high, while boilerplate and filler score too low. Each language
has its own upper and lower bound.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketry.llm.frames import doc_id, unpack_row, pack_row
from basketry.llm.kneser_ney import KneserNey, language_key
from basketry.llm.texts import (
    WordBatch,
    to_binary_array,
    split_batches_by_bytes,
    count_per_segment,
    numbered,
    offsets_to_segment_ids,
)
from basketry.scale.scratch import materialize, materialize_and_count
from basketry.scale.skew import salted_join

# Characters typical of markup and formatting rather than prose.
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BINS_PER_LOG_UNIT = 1000
# Distance from the median of a normal distribution to either quartile, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each language's bounds are set around the median log perplexity of its documents that pass the
    count checks, at ``spreads_below`` and ``spreads_above`` robust standard deviations. The
    deviations are relative and floored at ``least_spread``, so only outliers are rejected in a
    language with few or uniform documents. Each side is estimated separately, because duplicates
    have low perplexity and must not widen the upper bound.
    ``broadcast_grams`` limits how much of the model tasks hold in memory. Rarer n-grams are looked
    up with a join, so it affects the query plan but not the result.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    order: int = 5
    spreads_below: float = 8.0
    spreads_above: float = 5.0
    least_spread: float = 0.05
    broadcast_grams: int = 2_000_000


def _find_duplicate_pairs(
    keys: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of keys that recur within a text, and of their next occurrences."""
    order = np.argsort(keys, kind="stable")
    keys, text_ids = keys[order], text_ids[order]
    matches = np.flatnonzero((keys[1:] == keys[:-1]) & (text_ids[1:] == text_ids[:-1]))
    return order[matches], order[matches + 1]


def _count_duplicate_lines(words: WordBatch) -> np.ndarray:
    line_ids, _ = numbered(to_binary_array(words.data, words.line_offsets))
    is_duplicate = np.zeros(len(line_ids), bool)
    is_duplicate[
        _find_duplicate_pairs(
            line_ids, offsets_to_segment_ids(words.first_line_of_text)
        )[1]
    ] = True
    has_word = np.diff(words.first_word_of_line) > 0
    return count_per_segment(is_duplicate & has_word, words.first_line_of_text)


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    word_ids, vocabulary = words.vocabulary()
    text_ids = offsets_to_segment_ids(words.first_word_of_text)
    bigram_ids, _ = numbered(word_ids[:-2] * len(vocabulary) + word_ids[1:-1])
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigram_ids = (bigram_ids * len(vocabulary) + word_ids[2:])[starts]
    repeated_starts = starts[
        np.concatenate(_find_duplicate_pairs(trigram_ids, text_ids[starts]))
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return count_per_segment(is_repeated, words.first_word_of_text)


def _counts(words: WordBatch) -> dict[str, np.ndarray]:
    offsets = words.text_offsets
    n_excluded_bytes = count_per_segment(
        ~words.in_word | words.continues_character, offsets
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return {
        "n_words": np.diff(words.first_word_of_text),
        "word_chars": np.diff(offsets) - n_excluded_bytes,
        "n_symbols": count_per_segment(is_symbol[words.data], offsets),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_alphanumeric_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that contain a letter, digit or any non-ASCII character."""
    is_alphanumeric = np.array(
        [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
    )
    has_alphanumeric = np.logical_or.reduceat(is_alphanumeric[words.data], words.starts)
    return count_per_segment(has_alphanumeric, words.first_word_of_text)


def _row_key() -> Column:
    """Build a join key shared by rows that must get the same result, even if ids are not unique."""
    return struct(doc_id(), xxhash64("lang", "text").alias("content")).alias("row_key")


def _compute_quality_metrics(
    docs: DataFrame, model: KneserNey, broadcast_grams: int
) -> DataFrame:
    """Compute the counts and ``log_perplexity`` of every row, materializing the raw metrics."""
    frequent_ngrams = model.most_frequent(broadcast_grams)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 1 << 20):
            known_log_prob, rare_ngrams = frequent_ngrams.score(
                batch["text"], batch["language"].to_numpy()
            )
            words = WordBatch(batch["text"])
            passthrough = {name: batch[name] for name in ("row_key", "language")}
            counts = {
                "n_real_words": _count_alphanumeric_words(words),
                **_counts(words),
            }
            yield pa.record_batch(
                {**passthrough, "known": known_log_prob, "grams": rare_ngrams, **counts}
            )

    count_columns = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = (
        "row_key struct<doc_id: bigint, content: bigint>, language bigint, known double, "
        f"grams array<bigint>, n_real_words bigint, {count_columns}"
    )
    texts = docs.select(_row_key(), language_key(), "text")
    has_rare_ngrams = size("grams") > 0
    metrics, n_with_rare_ngrams = materialize_and_count(
        texts.mapInArrow(score_batches, schema), has_rare_ngrams
    )
    if n_with_rare_ngrams:
        ngram_lists = metrics.filter(has_rare_ngrams).dropDuplicates(["row_key"])
        joined = metrics.join(
            model.summed_log_probabilities(ngram_lists, "row_key"), "row_key", "left"
        )
        scored = joined.withColumn(
            "known", expr("known + coalesce(log_probability, 0)")
        )
        metrics = materialize(scored.drop("grams"))
    return metrics.withColumn(
        "log_perplexity", try_divide(-col("known"), "n_real_words")
    )


def _compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's ``lowest`` and ``highest`` log perplexity from a full histogram."""
    log_bin = F.round(log("log_perplexity") * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
    by_language = Window.partitionBy("language")
    cdf = F.sum("count").over(by_language.orderBy("level")) / F.sum("count").over(
        by_language
    )
    q1, median, q3 = (
        F.min(when(col("reached") >= quantile, col("level")))
        for quantile in (0.25, 0.5, 0.75)
    )
    lower_stddev, upper_stddev = (
        greatest(distance / _QUARTILE_Z_SCORE, lit(rules.least_spread))
        for distance in (median - q1, q3 - median)
    )
    return (
        metrics.filter("log_perplexity > 0")
        .groupBy("language", log_bin.alias("level"))
        .count()
        .withColumn("reached", cdf)
        .groupBy("language")
        .agg(
            exp(median - rules.spreads_below * lower_stddev).alias("lowest"),
            exp(median + rules.spreads_above * upper_stddev).alias("highest"),
        )
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: KneserNey | None
) -> DataFrame:
    too_short = col("n_words") < rules.least_words
    too_repetitive = 100 * col("n_repeat_words") > rules.most_repeat_percent * col(
        "n_words"
    )
    model = model or KneserNey.count(docs, rules.order, leave_one_out=True)
    metrics = _compute_quality_metrics(docs, model, rules.broadcast_grams)
    metrics = metrics.withColumn("base_failed", too_short | too_repetitive)
    bounds = materialize(
        _compute_perplexity_bounds(metrics.filter("NOT base_failed"), rules)
    )
    in_bounds = coalesce(expr("log_perplexity BETWEEN lowest AND highest"), lit(False))
    metrics_with_bounds = salted_join(metrics, bounds, ["language"], "left")
    return metrics_with_bounds.withColumn("kept", ~col("base_failed") & in_bounds)


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return the counts, perplexity and filter result for each ``(doc_id, text, lang)`` row.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated trigrams.
    ``base_failed`` is set if a document has too few words or too many repeated words. A document is
    ``kept`` if it passes both checks and its per-word ``perplexity`` is within its language's
    bounds. If no model is given, one is trained on all of ``docs``.

    Each input row produces one output row, and duplicate rows each contribute to the model. Null or
    empty texts have zero counts and null perplexity, and are rejected. A null language is treated
    as a separate language, ids may be null, the bounds are inclusive, and other columns are
    ignored.
    """
    return _apply_quality_rules(docs, rules, model).select(
        "row_key.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        exp("log_perplexity").alias("perplexity"),
        exp("lowest").alias("lowest_perplexity"),
        exp("highest").alias("highest_perplexity"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, preserving all columns."""
    rejected_keys = materialize(
        _apply_quality_rules(docs, rules, model).filter("NOT kept").select("row_key")
    )
    return unpack_row(
        docs.select(pack_row(), _row_key()).join(rejected_keys, "row_key", "anti")
    )
