"""Finding personal data: fixed patterns, and a conditional random field for what they cannot state.

The field sees each word as its shape, such as ``Aa`` or ``999-99-9999``, plus a cue if it starts
with a word like "password", and likewise sees the words around it. It so tags national phone
numbers, identity numbers, credentials, titled names and spelled-out addresses in any language.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    greatest,
    lit,
    sign,
    struct,
    substr,
    substring,
    upper,
    when,
    xxhash64,
)

from basketry.llm.chains import ChainCrf, shift_within_sequences, viterbi
from basketry.llm.frames import doc_id, sanitise_text
from basketry.llm.pii_examples import OUTSIDE_TAG
from basketry.llm.pii_patterns import PATTERNS, PREFILTER_PATTERN, find_pattern_spans
from basketry.llm.texts import (
    WordBatch,
    to_binary_array,
    split_batches_by_bytes,
    to_byte_buffers,
    flag_run_starts,
    numbered,
    lengths_to_offsets,
)

# Words and API key prefixes that signal PII, grouped by category.
CUE_WORDS = {
    "title": ["mr", "mrs", "ms", "dr", "prof"],
    "credential": ["password", "passwd", "secret", "token", "api", "key", "bearer"],
    "key_prefix": ["akia", "ghp"],
    "phone": ["call", "phone", "tel", "fax", "mobile"],
    "identity": ["ssn"],
    "separator": ["[at", "[dot"],
}
_CUE_PATTERN = "(?i)^(?P<cue>akia|[[]?[a-z]+)"
# Feature context window, as word offsets relative to the word being tagged.
_CONTEXT_OFFSETS = (-2, -1, 0, 1)
_LONG_WORD_BYTES = 16
_CLOSING_PUNCTUATION = b".,;!?"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_pattern", pa.bool_()),
    ]
)
_RESULT_SCHEMA = (
    "doc_id bigint, "
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


def _extract_word_features(shape: str, is_long: bool, cue: str) -> list[str]:
    stripped_shape = shape.rstrip(_CLOSING_PUNCTUATION.decode()) or shape
    char_classes = "".join(sorted(set(stripped_shape)))
    coarse_shape = re.sub("[aA9]+", "x", stripped_shape)
    n_transitions = min(len(re.findall("[aA]9|9[aA]", stripped_shape)), 2)
    return [
        "any",
        f"shape {coarse_shape if n_transitions else stripped_shape}",
        f"kinds {char_classes} {is_long}",
        f"switches {n_transitions} {is_long}",
        f"closed {stripped_shape != shape}",
        f"cue {cue}",
        f"cue {cue} {coarse_shape if cue else ''}",
    ]


def _encode_word_types(vocabulary: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
    """Return a type id for each word and the feature names of each type.

    Words share a type if they have the same shape, length class and cue. In a shape, every digit
    becomes 9, each run of capitals becomes A, and each run of other letters becomes a.
    """
    data, offsets = to_byte_buffers(vocabulary)
    byte_to_symbol = np.arange(256, dtype=np.uint8)
    for (first, last), symbol in {
        "az": "a",
        "AZ": "A",
        "09": "9",
        "\x80\xff": "a",
    }.items():
        byte_to_symbol[ord(first) : ord(last) + 1] = ord(symbol)
    symbols = byte_to_symbol[data]
    keep_mask = flag_run_starts(symbols) | (symbols == ord("9"))
    keep_mask[offsets[:-1]] = True
    shape_ids, shapes = numbered(
        to_binary_array(symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets])
    )

    cue_words = pa.array([word for words in CUE_WORDS.values() for word in words])
    cue_names = [*(name for name, words in CUE_WORDS.items() for _ in words), ""]
    prefixes = pc.struct_field(
        pc.extract_regex(vocabulary.cast(pa.string()), _CUE_PATTERN), "cue"
    )
    cue_ids = (
        pc.index_in(pc.ascii_lower(prefixes), cue_words)
        .fill_null(len(cue_words))
        .to_numpy()
    )

    dims = (len(shapes) + 1, 2, len(cue_names))
    is_long = np.diff(offsets) >= _LONG_WORD_BYTES
    type_ids, type_codes = numbered(
        np.ravel_multi_index((shape_ids, is_long, cue_ids), dims)
    )
    return type_ids, [
        _extract_word_features(
            shapes[shape_id].as_py().decode(), bool(long_flag), cue_names[cue_id]
        )
        for shape_id, long_flag, cue_id in zip(
            *np.unravel_index(type_codes.to_numpy(), dims)
        )
    ]


def _build_feature_matrix(
    type_features: list[list[str]], feature_index: dict[str, int]
) -> np.ndarray:
    """Multi-hot encode the known features of each word type, with a final all-zero padding row."""
    matrix = np.zeros((len(type_features) + 1, len(feature_index)))
    for row, names in zip(matrix, type_features):
        row[[feature_index[name] for name in names if name in feature_index]] = 1
    return matrix


@dataclass(frozen=True)
class PiiTagger:
    """A fitted field. ``tags`` names its states, and the first is "no personal data"."""

    tags: list[str]
    columns: dict[str, int]
    field: ChainCrf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return ``(row, kind, start, end)`` for each run of words with the same PII tag.

        Each line is decoded as a separate sequence.
        """
        words = WordBatch(texts)
        word_ids, vocabulary = words.vocabulary()
        word_to_type, type_features = _encode_word_types(vocabulary)
        type_ids = word_to_type[word_ids]
        lengths = np.diff(words.first_word_of_line)
        feature_matrix = _build_feature_matrix(type_features, self.columns)
        scores = np.zeros((len(type_ids), len(self.tags)), np.float32)
        for offset, weights in zip(
            _CONTEXT_OFFSETS, np.split(self.field.weights, len(_CONTEXT_OFFSETS))
        ):
            type_scores = (feature_matrix @ weights).astype(np.float32)
            scores += type_scores.take(
                shift_within_sequences(type_ids, lengths, offset, len(type_features)),
                axis=0,
            )
        path = viterbi(scores, lengths, self.field.transitions)

        run_bounds = np.union1d(
            np.flatnonzero(flag_run_starts(path)), words.first_word_of_line
        )
        is_pii = path[run_bounds[:-1]] > 0
        first_words, ends = (
            run_bounds[:-1][is_pii],
            words.ends[run_bounds[1:][is_pii] - 1],
        )
        starts = words.starts[first_words]
        rows = words.first_word_of_text.searchsorted(first_words, side="right") - 1
        ends -= np.isin(words.data[ends - 1], list(_CLOSING_PUNCTUATION)) & (
            ends - 1 > starts
        )
        kinds = [self.tags[state] for state in path[first_words]]
        starts, ends = (
            words.code_points(rows, byte_offsets).tolist()
            for byte_offsets in (starts, ends)
        )
        return zip(rows.tolist(), kinds, starts, ends)


def fit_tagger(
    labelled_lines: DataFrame, max_lines: int = 5_000, l2: float = 0.1
) -> PiiTagger:
    """Fit a tagger on up to ``max_lines`` lines, each with parallel ``words`` and ``tags`` arrays.

    A tag is a PII kind or ``none``. A line is skipped if its arrays are null, contain a null or an
    empty word, or differ in length. With no training lines, the tagger never tags a word.
    """
    valid_lines = labelled_lines.filter(
        "size(words) = size(tags) AND forall(words, word -> word != '') "
        "AND forall(tags, tag -> tag IS NOT NULL)"
    )
    sample = valid_lines.orderBy(xxhash64("words", "tags")).limit(max_lines).toArrow()
    words, tags = (sample[name].combine_chunks() for name in ("words", "tags"))
    tag_names = [OUTSIDE_TAG, *sorted(set(tags.flatten().to_pylist()) - {OUTSIDE_TAG})]
    states = pc.index_in(tags.flatten(), pa.array(tag_names)).to_numpy()

    type_ids, type_features = _encode_word_types(words.flatten())
    feature_index = {
        name: idx for idx, name in enumerate(sorted(set().union(*type_features)))
    }
    local_features = _build_feature_matrix(type_features, feature_index)[type_ids]
    lengths = words.value_lengths().to_numpy()
    features = np.hstack(
        [
            shift_within_sequences(local_features, lengths, offset)
            for offset in _CONTEXT_OFFSETS
        ]
    )
    return PiiTagger(
        tag_names,
        feature_index,
        ChainCrf.fit(features, states, lengths, len(tag_names), l2),
    )


def _detect_spans(texts: pa.Array, tagger: PiiTagger) -> pa.Array:
    spans: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(len(texts))]
    pattern_masks = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        pattern_masks[row] = np.zeros(len(text), bool)
        for kind, start, end in find_pattern_spans(text):
            spans[row].append((kind, start, end, True))
            pattern_masks[row][start:end] = True
    for row, kind, start, end in tagger.spans(texts):
        if row not in pattern_masks or not pattern_masks[row][start:end].all():
            spans[row].append((kind, start, end, False))

    kind_rank = {
        kind: idx for idx, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.tags]))
    }
    sorted_spans = [
        sorted(row_spans, key=lambda span: (kind_rank[span[0]], span[1]))
        for row_spans in spans
    ]
    return pa.array(sorted_spans, pa.list_(_SPAN_TYPE))


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each ``doc_id`` with the PII ``spans (kind, start, end, by_pattern)`` in its text.

    Offsets are in code points. The result includes all pattern matches, plus any tagger spans that
    they do not fully cover. Spans are sorted by kind (pattern kinds first), then by start, and may
    overlap. No shuffle is required.

    Null or empty text has no spans. Every input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored.
    """

    def detect_in_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 1 << 22):
            spans = _detect_spans(batch["text"], tagger)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select(doc_id(), sanitise_text()).mapInArrow(
        detect_in_partition, _RESULT_SCHEMA
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a ``[KIND]`` placeholder, merging overlapping spans."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["done"] + 1, span["start"] - acc["done"])
        redacted = concat(
            acc["out"], preceding_text, lit("["), upper(span["kind"]), lit("]")
        )
        output = when(span["start"] >= acc["done"], redacted).otherwise(acc["out"])
        return struct(
            output.alias("out"), greatest(acc["done"], span["end"]).alias("done")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["out"], substr(text, acc["done"] + 1))

    sorted_spans = array_sort(
        spans, lambda a, b: sign(a["start"] - b["start"]).cast("int")
    )
    initial_acc = struct(lit("").alias("out"), lit(0).cast("bigint").alias("done"))
    return aggregate(sorted_spans, initial_acc, redact_span, append_remaining_text)
