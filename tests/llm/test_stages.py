"""Tests for resuming a failed pipeline run and rejecting checkpoints from a different run."""

import pytest
from pyspark.sql.functions import expr

from basketry.llm.stages import run_stages
from tests.llm.corpus import collect_sorted_by_id, documents


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner for stages that each set ``text`` to a SQL expression.

    The runner returns the output texts and the names of the stages that executed.
    """
    documents(spark, ["a", "b"]).write.parquet(f"{tmp_path}/documents.parquet")

    def run_pipeline(resume=False, **expressions):
        executed_stages = []

        def make_stage(name):
            def transform(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.withColumn("text", expr(expressions[name])).filter(
                    "text != ''"
                )

            return name, transform

        stages = [make_stage(name) for name in expressions]
        result = run_stages(spark, stages, str(tmp_path), f"{tmp_path}/out", resume)
        return [row["text"] for row in collect_sorted_by_id(result)], executed_stages

    return run_pipeline


def test_resume_starts_at_failed_stage(run, tmp_path):
    with pytest.raises(Exception, match="broken"):
        run(first="upper(text)", second="if(doc_id = 1, raise_error('broken'), text)")
    assert not (tmp_path / "out/second").exists()
    fixed_expressions = {"first": "upper(text)", "second": "text || '!'"}
    assert run(resume=True, **fixed_expressions) == (["A!", "B!"], ["second"])
    assert run(resume=True, **fixed_expressions) == (["A!", "B!"], [])


def test_existing_output_is_not_overwritten(run):
    run(first="upper(text)")
    with pytest.raises(FileExistsError, match="resume"):
        run(first="'other'")
    assert run(resume=True, first="upper(text)") == (["A", "B"], [])


def test_resume_rejects_changed_input(spark, run, tmp_path):
    run(first="upper(text)")
    documents(spark, ["c"]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    with pytest.raises(FileExistsError, match="other input"):
        run(resume=True, first="upper(text)")


def test_stage_output_may_be_empty(run):
    assert run(first="''", second="upper(text)") == ([], ["first", "second"])
