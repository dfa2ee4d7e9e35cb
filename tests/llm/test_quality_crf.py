"""Tests for the line classifier's held-out accuracy and per-document score aggregation."""

import zlib

import numpy as np
import pytest

from basketry.llm import jobs
from basketry.llm.quality_crf import fit_line_crf, score_quality
from tests.llm.corpus import collect_sorted_by_id, documents, prose
from tests.support import make_df, load, to_pandas

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def junk(n_words, seed):
    """Generate deliberately corrupted prose to use as low-quality text."""
    return prose(n_words, seed).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def examples(spark):
    docs = documents(spark, [(prose if n % 2 else junk)(120, n) for n in range(60)])
    return docs, make_df(
        spark, LABELS_SCHEMA, [*((n, n % 2) for n in range(60)), (0, None), (99, 1)]
    )


def test_held_out_accuracy(spark, sample_dir):
    scored = to_pandas(jobs.quality_scores(spark, sample_dir))
    assert len(scored) == len(load(sample_dir, "documents"))
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(load(sample_dir, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_document_score_is_length_weighted_mean_of_line_scores(spark, examples):
    lines = [
        make_text(30, n).replace("\n", "")
        for n, make_text in enumerate([prose] * 6 + [junk] * 4)
    ]
    [row] = collect_sorted_by_id(
        score_quality(documents(spark, ["\n".join(lines)]), fit_line_crf(*examples))
    )
    assert min(row["line_scores"][:5]) > 0.9 and max(row["line_scores"][7:]) < 0.1
    lengths = [len(line) + 1 for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=lengths)
    )


def test_max_docs_and_max_lines_limit_training_data(spark, examples):
    for limit_kwargs in ({"max_docs": 0}, {"max_lines": 0}):
        scored = score_quality(
            documents(spark, [junk(50, 1), None]),
            fit_line_crf(*examples, **limit_kwargs),
        )
        assert [row["score"] for row in collect_sorted_by_id(scored)] == pytest.approx(
            [0.5, 0.5]
        )
