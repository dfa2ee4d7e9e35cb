"""Tests for counts and perplexities against Python references, and for filtering against labels."""

import math
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm import jobs
from basketry.llm.kneser_ney import KneserNey
from basketry.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    drop_low_quality,
    judge_quality,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import load, to_pandas

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:i] and bool(WORD_PATTERN.search(line))
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    ]


class ReferenceKneserNey:
    """Textbook recursive implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order, without=()):
        self.texts = texts
        self.order = order
        self.after = defaultdict(dict)
        self.cuts = {}
        counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        ) - Counter(without)
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.cuts[n] = [
                0,
                *(self.discount(count_of_counts, freq) for freq in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, freq):
        if not (count_of_counts[freq] and count_of_counts[1]):
            return freq / 2
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            freq
            - (freq + 1) * ratio * count_of_counts[freq + 1] / count_of_counts[freq]
        )
        return estimate if 0 < estimate < freq else freq / 2

    def grams(self, text):
        data = b"\xff" * (self.order - 1) + text.encode()
        return [data[i : i + self.order] for i in range(len(data) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        next_counts = self.after.get(ngram[:-1])
        backoff_prob = self.probability(ngram[1:])
        if not next_counts:
            return backoff_prob
        discounts = self.cuts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(freq, 3)] for freq in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def left_out(self, ngram):
        leave_one_out_model = ReferenceKneserNey(
            self.texts, self.order, without=[ngram]
        )
        leave_one_out_model.cuts = self.cuts
        return leave_one_out_model.probability(ngram)

    def log_perplexity(self, text):
        probability = self.left_out if text in self.texts else self.probability
        log_likelihood = sum(math.log(probability(ngram)) for ngram in self.grams(text))
        return -log_likelihood / len(WORD_PATTERN.findall(text))


def test_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a|b <c> #",
        "p q",
        "r p q",
        "r",
        "go " * 60,
        prose(49, 1),
        prose(50, 1),
    ]
    rows = collect_sorted_by_id(judge_quality(documents(spark, texts)))
    for row, text in zip(rows, texts, strict=True):
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(text or "")
    assert [row["base_failed"] for row in rows] == [True] * (len(texts) - 1) + [False]
    assert [row["kept"] for row in rows] == [False] * (len(texts) - 1) + [True]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([prose(300, 1)], 3)
    for context in (b"ka", b"zz", b"\xff\xff"):
        assert sum(
            model.probability(context + bytes([b])) for b in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("broadcast_grams", [1_000_000, 200, 0])
def test_perplexity_is_independent_of_broadcast_limit(spark, broadcast_grams):
    texts_by_lang = {
        "xx": [prose(30, n) for n in range(3)],
        None: [prose(20, 9, ("zé", "qu", "ix"))] * 2,
    }
    docs = documents(spark, texts_by_lang["xx"]).union(
        documents(spark, [None] * 5 + texts_by_lang[None], lang=None)
    )
    result = judge_quality(docs, QualityRules(broadcast_grams=broadcast_grams))
    actual = [
        math.log(row["perplexity"])
        for row in collect_sorted_by_id(result.where("n_words > 0"))
    ]
    expected = [
        ReferenceKneserNey(texts, 5).log_perplexity(text)
        for texts in texts_by_lang.values()
        for text in texts
    ]
    assert actual == pytest.approx(expected, rel=1e-10)


def test_unseen_text_backs_off_to_lower_order_ngrams(splitting_spark):
    train_texts = [prose(200, 1)]
    unseen_texts = [prose(40, 2), "Quite ünlike kalo the rest"]
    model = KneserNey.count(documents(splitting_spark, train_texts), order=3)
    rows = collect_sorted_by_id(
        judge_quality(documents(splitting_spark, unseen_texts), model=model)
    )
    expected = [
        ReferenceKneserNey(train_texts, 3).log_perplexity(text) for text in unseen_texts
    ]
    assert [math.log(row["perplexity"]) for row in rows] == pytest.approx(
        expected, rel=1e-10
    )


def test_rejects_high_and_low_perplexity_outliers(spark):
    gibberish = prose(
        120, 0, tuple(f"{a}{b}q" for a in "bcdfghjpwxz" for b in "0123456789")
    )
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vo", "ne"]
    filler = " ".join(f"{a} {b}" for a in syllables for b in syllables if a < b)
    docs = documents(spark, [gibberish, filler, *(prose(150, n) for n in range(40))])
    high_row, low_row, *other_rows = collect_sorted_by_id(judge_quality(docs))
    assert (
        not high_row["base_failed"]
        and high_row["perplexity"] > high_row["highest_perplexity"]
    )
    assert (
        not low_row["base_failed"]
        and low_row["perplexity"] < low_row["lowest_perplexity"]
    )
    assert [
        row["doc_id"] for row in collect_sorted_by_id(drop_low_quality(docs))
    ] == list(range(2, 42))
    assert all(row["kept"] for row in other_rows)


def test_rejects_gibberish_when_corpus_has_many_duplicates(spark):
    gibberish = prose(
        120, 0, tuple(f"{a}{b}" for a in "bcdfghjpwxz" for b in "0123456789")
    )
    duplicate_text = prose(
        150, 1, tuple(f"{a}{b}" for a in "BCDFGHJPWXZ" for b in "AEIOU")
    )
    docs = documents(
        spark, [gibberish, *(prose(150, n) for n in range(40)), *[duplicate_text] * 20]
    )
    gibberish_row, *other_rows = collect_sorted_by_id(judge_quality(docs))
    assert not gibberish_row["base_failed"] and not gibberish_row["kept"]
    assert all(row["kept"] for row in other_rows)


def test_perplexity_filter_keeps_good_documents_and_rejects_most_bad_ones(
    spark, sample_dir
):
    result = to_pandas(jobs.quality_verdicts(spark, sample_dir)).merge(
        load(sample_dir, "labels")
    )
    pass_rates = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99
    assert pass_rates[0] <= 0.2
