"""Span-level language identification.

Each word's script determines its candidate languages, which are scored on the word's character
n-grams. Viterbi decoding then assigns a language to each word, with a penalty for every switch, so
an isolated foreign-looking word is ignored while a foreign sentence gets its own span.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, desc, pmod, struct, xxhash64

from basketry.llm.chains import viterbi
from basketry.llm.frames import doc_id, sanitise_text
from basketry.llm.texts import (
    HASH_MULTIPLIER,
    SPACE,
    WordBatch,
    split_batches_by_bytes,
    to_byte_buffers,
    flag_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    build_struct_lists,
)

UNDETERMINED = "und"
# Inclusive Unicode code point ranges per script. All other letters map to a catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
_NO_LETTER, _OTHER_SCRIPT = 0, 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
# A task flushes its counts (512 KB per language) once it has buffered this many languages.
_MAX_BUFFERED_LANGUAGES = 256
_SMOOTHING = 0.1
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, "
    "spans array<struct<start: bigint, end: bigint, lang: string>>"
)


class _NormalisedVocabulary:
    """Distinct words as lowercase code points, with non-letters replaced by spaces."""

    def __init__(self, vocabulary: pa.Array):
        lowered = pc.utf8_lower(vocabulary.cast(pa.string()))
        padded = pc.binary_join_element_wise(" ", lowered, " ", "")
        codes = np.frombuffer(
            to_byte_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(codes.view("<U1"))
        self._codes = np.where(is_letter, codes, SPACE)
        self.offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        self.n_letters = np.add.reduceat(is_letter, self.offsets[:-1], dtype=np.int32)

        script_lookup = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
        script_lookup[SPACE] = _NO_LETTER
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
            for first, last in ranges:
                script_lookup[first : last + 1] = script_id
        # Latin letters appear alongside all other scripts, so mixed words use the highest script id.
        self.scripts = np.maximum.reduceat(
            script_lookup[self._codes], self.offsets[:-1]
        )

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hash buckets of within-word n-grams for each length."""
        is_letter = self._codes != SPACE
        hashes = self._codes * HASH_MULTIPLIER
        within_word = np.ones(len(is_letter), bool)
        is_valid = is_letter
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            ends = np.flatnonzero(is_valid)
            yield ends, (hashes[ends] >> np.uint64(64 - _BUCKET_BITS)).astype(np.intp)
            hashes = (
                np.roll(hashes ^ (hashes >> np.uint64(31)), 1) + self._codes
            ) * HASH_MULTIPLIER
            is_valid = within_word & (is_letter | np.roll(is_letter, 1))
            within_word &= np.roll(is_letter, length)


class _SparseNgramScores:
    """One language's log probability per n-gram bucket, storing only the observed buckets."""

    def __init__(self, counts: np.ndarray):
        total = (counts + _SMOOTHING).sum()
        self._occurred = np.packbits(counts > 0)
        self._scores = np.log((counts[counts > 0] + _SMOOTHING) / total).astype(
            np.float32
        )
        self._unseen = np.log(_SMOOTHING / total)

    def by_bucket(self) -> np.ndarray:
        scores = np.full(1 << _BUCKET_BITS, self._unseen, np.float32)
        scores[np.unpackbits(self._occurred).view(bool)] = self._scores
        return scores


@dataclass(frozen=True)
class LanguageModel:
    """Each language's n-gram bucket log probabilities and the scripts it uses."""

    languages: list[str]
    gram_scores: list[_SparseNgramScores]
    writes_script: np.ndarray

    def word_scores(self, vocab: _NormalisedVocabulary) -> np.ndarray:
        """Return a word-by-language score matrix. Words without letters score 0 everywhere."""
        ngrams = list(vocab.grams())
        scores = np.full(
            (len(vocab.scripts), len(self.languages)), _EXCLUDED_SCORE, np.float32
        )
        is_candidate = self.writes_script[vocab.scripts]
        for language in np.flatnonzero(is_candidate[vocab.n_letters > 0].any(axis=0)):
            position_scores = np.zeros(vocab.offsets[-1], np.float32)
            bucket_scores = self.gram_scores[language].by_bucket()
            for ends, buckets in ngrams:
                position_scores[ends] += bucket_scores[buckets]
            # Each letter was counted once per n-gram length.
            totals = (
                np.add.reduceat(position_scores, vocab.offsets[:-1]) / _MAX_NGRAM_LENGTH
            )
            scores[:, language] = totals
        max_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
        relative_scores = np.where(
            is_candidate, scores - max_scores, np.float32(_EXCLUDED_SCORE)
        )
        return relative_scores * (vocab.n_letters > 0)[:, None]


def _flush_counts(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Drain ``totals`` into ``(language, feature, count)`` record batches."""
    while totals:
        language, counts = totals.popitem()
        features = np.flatnonzero(counts).astype(np.int32)
        keys = np.full(len(features), language)
        yield pa.record_batch(
            {"language": keys, "feature": features, "count": counts[features]}
        )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per ``language`` id. Feature ids cover n-gram buckets first, then scripts."""
    n_buckets, totals = 1 << _BUCKET_BITS, {}
    for batch in split_batches_by_bytes(batches, 1 << 22):
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            word_ids, raw_vocab = WordBatch(
                batch["text"].filter(languages == language)
            ).vocabulary()
            vocab = _NormalisedVocabulary(raw_vocab)
            word_counts = np.bincount(word_ids)
            counts = totals.setdefault(language, np.zeros(n_buckets + _N_SCRIPTS))
            position_weights = word_counts[offsets_to_segment_ids(vocab.offsets)]
            for ends, buckets in vocab.grams():
                counts[:n_buckets] += np.bincount(
                    buckets, position_weights[ends], n_buckets
                )
            counts[n_buckets:] += np.bincount(vocab.scripts, word_counts, _N_SCRIPTS)
            if len(totals) >= _MAX_BUFFERED_LANGUAGES:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 10_000,
    *,
    min_script_share: float = 0.01,
) -> LanguageModel:
    """Fit on the full ``text`` of about ``docs_per_language`` documents per non-null ``lang``.

    Every label is included. The model is serialized with each task and takes from 8 KB for a rare
    language to 264 KB for one that uses all buckets. A language is a candidate for a script if more
    than ``min_script_share`` of its words use it; a script with no candidates allows all languages.
    If there are no labels, all text is classified as undetermined.
    """
    doc_counts = docs.filter("lang IS NOT NULL").groupBy("lang").count()
    labels = doc_counts.orderBy(desc("count"), "lang").toArrow()
    labels = labels.append_column("language", pa.array(range(len(labels)), pa.int32()))
    feature_table = (
        docs.select("lang", sanitise_text(), xxhash64("doc_id").alias("lot"))
        .join(broadcast(docs.sparkSession.createDataFrame(labels)), "lang")
        .filter(pmod("lot", "count") < docs_per_language)
        .select("language", "text")
        .mapInArrow(_count_features, "language int, feature int, count double")
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(collect_list(struct("feature", "count")).alias("features"))
        .toArrow()
    )
    languages = labels["lang"].to_pylist() or [UNDETERMINED]
    features_by_lang = dict(
        zip(feature_table["language"].to_pylist(), feature_table["features"])
    )
    ngram_scores = []
    script_counts = np.zeros((_N_SCRIPTS, len(languages)))
    for language in range(len(languages)):
        counts = np.zeros((1 << _BUCKET_BITS) + _N_SCRIPTS)
        if language in features_by_lang:
            features, feature_counts = map(
                np.asarray, features_by_lang[language].values.flatten()
            )
            counts[features] = feature_counts
        ngram_scores.append(_SparseNgramScores(counts[:-_N_SCRIPTS]))
        script_counts[:, language] = counts[-_N_SCRIPTS:]
    script_counts[_NO_LETTER] = 0
    uses_script = script_counts > min_script_share * script_counts.sum(axis=0)
    uses_script[~uses_script.any(axis=1)] = True
    return LanguageModel(languages, ngram_scores, uses_script)


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, switch_penalty: float
) -> pa.RecordBatch:
    words = WordBatch(batch["text"])
    word_ids, raw_vocab = words.vocabulary()
    vocab = _NormalisedVocabulary(raw_vocab)
    doc_offsets = words.first_word_of_text
    scores = model.word_scores(vocab).take(word_ids, axis=0)
    path = viterbi(scores, np.diff(doc_offsets), -switch_penalty)

    span_bounds = np.union1d(np.flatnonzero(flag_run_starts(path)), doc_offsets)
    starts = span_bounds[:-1]
    ends = span_bounds[1:] - 1
    doc_indices = doc_offsets.searchsorted(starts, side="right") - 1
    languages = path[starts]
    n_letters = np.add.reduceat(vocab.n_letters[word_ids], starts)
    span_scores = np.add.reduceat(scores, starts, axis=0)
    likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(starts)), languages] / likelihoods.sum(
        axis=1
    )

    letter_counts, weighted_counts = np.zeros((2, len(batch), len(model.languages)))
    np.add.at(letter_counts, (doc_indices, languages), n_letters)
    np.add.at(weighted_counts, (doc_indices, languages), n_letters * confidence)
    primary = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    labels = pa.array([*model.languages, UNDETERMINED])
    has_letters = n_letters > 0
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": labels.take(
                np.where(total_letters > 0, primary, len(model.languages))
            ),
            "score": weighted_counts[np.arange(len(batch)), primary]
            / np.maximum(total_letters, 1),
            "spans": build_struct_lists(
                doc_indices[has_letters],
                len(batch),
                start=words.code_points(doc_indices, words.starts[starts])[has_letters],
                end=words.code_points(doc_indices, words.ends[ends])[has_letters],
                lang=labels.take(languages[has_letters]),
            ),
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 25.0
) -> DataFrame:
    """Return each ``doc_id`` with its primary language and language ``spans`` in code points.

    ``lang_pred`` is the language with the most letters. ``score`` is its fraction of all letters,
    with each span weighted by its confidence. A language switch must improve the log likelihood by
    ``switch_penalty``. No shuffle is needed, and predictions depend only on the text.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language with more
    training documents. Each input row produces one output row, including duplicates and null ids.
    Other columns are ignored.
    """
    # Large batches amortise Viterbi steps on long texts; more languages need smaller batches.
    batch_bytes = min(1 << 22, (1 << 25) // len(model.languages))

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield _predict_batch(batch, model, switch_penalty)

    return docs.select(doc_id(), sanitise_text()).mapInArrow(
        predict_partition, _RESULT_SCHEMA
    )
