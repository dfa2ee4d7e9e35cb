"""Tests for PII patterns against reference regexes, and for the tagger on held-out lines.

All addresses, numbers, names and keys in these tests are synthetic.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from basketry.llm import jobs
from basketry.llm.pii import detect_pii, fit_tagger, redact_spans
from basketry.llm.pii_examples import (
    OUTSIDE_TAG,
    generate_example_lines,
    create_examples_df,
)
from basketry.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import collect_sorted_by_id, documents, prose
from tests.support import load, to_pandas

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 16 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_examples_df(spark))


@pytest.fixture(scope="module")
def find(spark, tagger):
    def extract_pii(*texts):
        rows = collect_sorted_by_id(detect_pii(documents(spark, texts), tagger))
        return [
            [(span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]]
            for text, row in zip(texts, rows)
        ]

    return extract_pii


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"a_@@..  -+()é٣",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1111 ",
        "x.y",
        "+49 ",
        "1.2.",
    ]
    kinds = set()
    for _ in range(4000):
        text = "".join(rng.choices(rng.sample(parts, 6), k=25))
        assert list(find_pattern_spans(text)) == list(reference_spans(text)), text
        kinds |= {kind for kind, *_ in reference_spans(text)}
    assert kinds == set(REFERENCE_PATTERNS)


def test_long_character_runs_are_scanned_in_linear_time():
    text = f"{'a' * 200_000} @ {'7' * 200_000} {'0' * 9000}1.2.3.4"
    assert [kind for kind, *_ in find_pattern_spans(text)] == ["ip"]


def test_tagger_detects_pii_missed_by_patterns(find):
    text = (
        "Grüße 😀 from Dr. Ada Quill, who is at ada@example.org or (555) 010-9999.\n"
        "Her number is 078-05-1120 and the login has password=3fa9c1d07be2 in it"
    )
    assert find(text) == [
        [
            ("email", "ada@example.org"),
            ("phone", "(555) 010-9999"),
            ("name", "Ada Quill"),
            ("secret", "password=3fa9c1d07be2"),
            ("ssn", "078-05-1120"),
        ]
    ]


def test_tagger_does_not_duplicate_pattern_spans(find):
    assert find("ring +1 (555) 010-9999 now") == [[("phone", "+1 (555) 010-9999")]]


def test_no_false_positives_on_clean_text(find):
    texts = [
        prose(3000, 1),
        prose(300, 2).upper(),
        prose(300, 3).title(),
        "In 2021 version 3.4.1 cost $12.50, up 15% since 2019-03-04, in New York. See 300.1.1.1.",
        "The key to a good password is length. Order 1234567812345678 has shipped.",
    ]
    assert find(*texts) == [[]] * len(texts)


def test_accuracy_on_held_out_lines(find):
    lines = generate_example_lines(600, seed=1)
    detected = find(*(" ".join(line["words"]) for line in lines))
    expected = [list(set(line["tags"]) - {OUTSIDE_TAG}) for line in lines]
    is_correct = [
        [kind for kind, _ in spans] == kinds for spans, kinds in zip(detected, expected)
    ]
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_patterns_apply_with_untrained_tagger(spark):
    untrained_tagger = fit_tagger(create_examples_df(spark).limit(0))
    [row] = collect_sorted_by_id(
        detect_pii(documents(spark, ["a@b.cd 078-05-1120"]), untrained_tagger)
    )
    assert row["spans"] == [{"kind": "email", "start": 0, "end": 6, "by_pattern": True}]


def test_redaction_merges_overlapping_spans(spark, tagger):
    docs = documents(
        spark, ["é root@10.0.0.1 paid with 4111 1111 1111 1111.", "nothing", None]
    )
    redacted_text = redact_spans(col("text"), col("spans")).alias("text")
    rows = collect_sorted_by_id(
        docs.join(detect_pii(docs, tagger), "doc_id").select("doc_id", redacted_text)
    )
    assert [row["text"] for row in rows] == [
        "é [EMAIL] paid with [CARD].",
        "nothing",
        None,
    ]


def test_pii_job_on_sample_corpus(spark, sample_dir):
    result = to_pandas(jobs.personal_data(spark, sample_dir)).merge(
        load(sample_dir, "documents")
    )
    for row in result.itertuples():
        spans = list(reference_spans(row.text))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in REFERENCE_PATTERNS:
            assert getattr(row, f"n_{kind}") == sum(span[0] == kind for span in spans)
    with_secret = result[result.text.str.contains("password=|AKIA|token = ")]
    assert with_secret.spans.str.contains("secret").all()
    assert (result[~result.text.str.contains("[0-9]|AKIA")].spans == "").all()
