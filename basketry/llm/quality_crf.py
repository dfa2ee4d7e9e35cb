"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Features are surface statistics of a line and its two neighbours, such as the fractions of capitals,
symbols and repeated words. There are no lexical features, so the model is language-independent. A
document's score is the length-weighted mean probability that its lines are good.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, regexp_count, xxhash64

from basketry.llm.chains import ChainCrf, forward_backward, shift_within_sequences
from basketry.llm.frames import doc_id
from basketry.llm.texts import (
    WordBatch,
    split_batches_by_bytes,
    flag_run_starts,
    count_per_segment,
    offsets_to_segment_ids,
)
from basketry.scale.scratch import materialize

BAD, GOOD = 0, 1
# Byte classes counted per line. Lowercase letters and non-ASCII bytes fall into a default class.
_BYTE_CLASSES = {
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "stop": b".",
    "pause": b",;:'\"()-",
    "outcry": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "bar": b"|",
}
_SHORT_WORD_BYTES = 3
_WORD_COUNT_THRESHOLDS = (1, 5, 20, 50)
# Number of documents concatenated into each training sequence.
_DOCS_PER_CHAIN = 4


def _extract_local_features(words: WordBatch) -> np.ndarray:
    """Return one feature row per line, using only that line. Values are roughly unit scale."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class[words.data]
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = np.diff(words.line_offsets)
    n_words = np.diff(words.first_word_of_line)
    line_class_keys = (np.arange(len(n_bytes)) * n_classes).repeat(n_bytes) + class_ids
    class_counts = np.bincount(
        line_class_keys, minlength=len(n_bytes) * n_classes
    ).reshape(-1, n_classes)

    word_ids, vocabulary = words.vocabulary()
    line_word_keys = (
        offsets_to_segment_ids(words.first_word_of_line) * len(vocabulary) + word_ids
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, words.first_word_of_line) / np.maximum(
            n_words, 1
        )

    last_byte = words.data[
        np.maximum(words.line_offsets[1:] - 2, words.line_offsets[:-1])
    ]
    return np.column_stack(
        [
            np.sqrt(class_counts / n_bytes[:, None]),
            np.log(n_bytes) / 5,
            np.log(n_bytes / np.maximum(n_words, 1)) / 2,
            compute_word_fraction(words.ends - words.starts <= _SHORT_WORD_BYTES),
            compute_word_fraction(~flag_run_starts(line_word_keys)),
            compute_word_fraction(~flag_run_starts(np.sort(line_word_keys))),
            np.isin(
                words.data[words.line_offsets[:-1]], list(_BYTE_CLASSES["capital"])
            ),
            np.isin(last_byte, list(b".!?")),
            n_words == 0,
        ]
    )


def extract_line_features(words: WordBatch) -> np.ndarray:
    """Return one row per line: local and neighbour features, document length flags and a bias."""
    local_features = _extract_local_features(words)
    n_lines = np.diff(words.first_line_of_text)
    short_doc_flags = (
        np.diff(words.first_word_of_text)[:, None] < _WORD_COUNT_THRESHOLDS
    )
    context_features = [
        shift_within_sequences(local_features, n_lines, offset) for offset in (-1, 1)
    ]
    return np.column_stack(
        [
            local_features,
            *context_features,
            short_doc_flags.repeat(n_lines, axis=0),
            np.ones(len(local_features)),
        ]
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_lines: int
) -> DataFrame:
    """Sample labelled documents in hash order, up to the ``max_docs`` and ``max_lines`` limits."""
    doc_hash = xxhash64("doc_id")
    valid_labels = labels.filter("quality IN (0, 1)").select(
        doc_id(), col("quality").cast("int")
    )
    sampled_labels = broadcast(
        valid_labels.orderBy(doc_hash, "quality").limit(max_docs)
    )
    labelled_docs = materialize(
        docs.select(doc_id(), "text").join(sampled_labels, "doc_id")
    )
    n_lines = F.sum(1 + coalesce(regexp_count("text", lit("\n")), lit(0)))
    # The unpartitioned window only sees one row per sampled id. Documents that would use over 5% of
    # the line budget sort last.
    sampling_window = Window.orderBy(col("n_lines") > max_lines / 20, doc_hash)
    ids_within_budget = (
        labelled_docs.groupBy("doc_id")
        .agg(n_lines.alias("n_lines"))
        .withColumn("so_far", F.sum("n_lines").over(sampling_window))
        .filter(col("so_far") <= max_lines)
    )
    return labelled_docs.join(broadcast(ids_within_budget), "doc_id", "semi")


def fit_line_crf(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 5_000,
    max_lines: int = 100_000,
    l2: float = 1.0,
) -> ChainCrf:
    """Fit a line-level CRF from ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    Training uses at most ``max_docs`` whole documents and ``max_lines`` total lines, sampled by a
    hash of the document id. Each line inherits its document's label. Documents are concatenated
    into longer sequences, as the model would otherwise never see transitions between good and bad
    lines.

    Labels that are null, out of range or have no matching document are ignored. With no valid
    labels, the model scores every line 0.5.
    """

    def featurise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = WordBatch(batch["text"])
            features = extract_line_features(words)
            offsets = (words.first_line_of_text * features.shape[1]).astype(np.int32)
            doc_features = pa.ListArray.from_arrays(offsets, features.ravel())
            yield batch.drop_columns("text").append_column("features", doc_features)

    n_features = extract_line_features(WordBatch(pa.array([""]))).shape[1]
    featurised_docs = _sample_training_docs(
        docs, labels, max_docs, max_lines
    ).mapInArrow(
        featurise_partition, "doc_id bigint, quality int, features array<double>"
    )
    examples = (
        featurised_docs.withColumn("lot", xxhash64("doc_id", "quality"))
        .toArrow()
        .sort_by("lot")
    )
    doc_features = examples["features"].combine_chunks()
    n_lines = doc_features.value_lengths().to_numpy() // n_features
    chain_lengths = np.add.reduceat(
        n_lines, np.arange(0, len(n_lines), _DOCS_PER_CHAIN)
    )
    states = examples["quality"].to_numpy().repeat(n_lines)
    return ChainCrf.fit(
        doc_features.flatten().to_numpy().reshape(-1, n_features),
        states,
        chain_lengths,
        2,
        l2,
    )


def score_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each ``doc_id`` with its quality ``score`` from 0 to 1 and its ``line_scores``.

    ``line_scores`` holds the probability that each line is good. No shuffle is required. Scores
    depend only on the text, so identical texts score the same. Null or empty text is treated as one
    empty line. Every input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = WordBatch(batch["text"])
            doc_offsets = words.first_line_of_text
            line_lengths = np.diff(words.line_offsets)
            state_scores = extract_line_features(words) @ model.weights
            line_scores = forward_backward(
                state_scores, np.diff(doc_offsets), model.transitions
            )[0][:, GOOD]
            doc_scores = np.add.reduceat(
                line_scores * line_lengths, doc_offsets[:-1]
            ) / np.diff(words.text_offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": doc_scores.clip(0, 1),
                    "line_scores": pa.ListArray.from_arrays(
                        doc_offsets.astype(np.int32), line_scores
                    ),
                }
            )

    schema = "doc_id bigint, score double, line_scores array<double>"
    return docs.select(doc_id(), "text").mapInArrow(score_partition, schema)
