"""Every operator and stage on nulls, repeats, very long texts, clashing names and no rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from basketry.llm import (
    language_id,
    line_dedup,
    mixing,
    pii,
    quality_crf,
    quality_rules,
    simhash,
    suffix_dedup,
)
from basketry.llm.pii_examples import create_examples_df
from basketry.scale.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
)
from tests.support import make_df


def score_quality(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    return quality_crf.score_quality(
        docs, quality_crf.fit_line_crf(docs, labels, max_lines=500)
    )


ROW_PRESERVING_OPERATORS = {
    "mixing": lambda docs: mixing.interleave_sources(
        docs, mixing.compute_temperature_shares(docs)
    ),
    "quality classifier": score_quality,
    "personal data": lambda docs: pii.detect_pii(
        docs, pii.fit_tagger(create_examples_df(docs.sparkSession))
    ),
    "language": lambda docs: language_id.identify_languages(
        docs, language_id.fit_language_model(docs)
    ),
    "quality rules": quality_rules.judge_quality,
    "line dedup": lambda docs: line_dedup.drop_boilerplate_lines(docs, col("source")),
    "simhash": simhash.near_duplicate_groups,
}
TABLES = {
    "odd": [
        *((n, text, "xx", "web", 0) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *((20 + n, prose(80, n), "xx", f"site{n % 2}", None) for n in range(8)),
        *[(30, prose(80, 30), None, None, 5)] * 3,
        *[(None, prose(80, 31), "xx", "web", 5)] * 2,
        (-(2**63), prose(60_000, 32), "xx", "web", 5),
        (2**63 - 1, "é" * 1_200_000, "xx", "web", 5),
    ],
    "all null": [(None,) * 5, (1, None, None, None, None)],
    "empty": [],
}


@pytest.fixture(scope="module", params=TABLES)
def docs(request, spark):
    df = make_df(spark, DOCUMENTS_SCHEMA, TABLES[request.param]).coalesce(2)
    return materialize(
        df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})
    )


def ids(df):
    return Counter(df.toArrow()["doc_id"].to_pylist())


@pytest.mark.parametrize("operator", ROW_PRESERVING_OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, operator):
    assert ids(ROW_PRESERVING_OPERATORS[operator](docs)) == ids(docs)


def test_suffix_dedup_returns_one_row_per_id_and_keeps_all_null_id_rows(docs):
    expected = {doc_id: n if doc_id is None else 1 for doc_id, n in ids(docs).items()}
    assert ids(suffix_dedup.remove_duplicate_substrings(docs)) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_and_passthrough_columns(spark, docs, name, stage):
    result = materialize(stage(spark, docs, "unused"))
    assert result.dtypes == docs.dtypes
    assert ids(result) <= ids(docs)
    table = result.toArrow()
    assert all(
        set(table[column].to_pylist()) <= {"mine"}
        for column in CONFLICTING_COLUMN_NAMES
    )


def test_every_row_is_packed(spark, docs):
    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert ids(pieces.filter("piece = 0")) == ids(docs)
