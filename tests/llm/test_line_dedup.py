"""Test boilerplate removal on synthetic sites and against reference SQL on the sample corpus."""

from pyspark.sql.functions import col, expr

from basketry.llm import jobs, jobs_sql
from basketry.llm.line_dedup import drop_boilerplate_lines
from tests.llm.corpus import collect_sorted_by_id, documents, get_physical_plan
from tests.support import assert_same_table, make_df, run_sql


def cleaned_texts(docs, **options):
    return [
        row["text"]
        for row in collect_sorted_by_id(
            drop_boilerplate_lines(docs, col("source"), **options)
        )
    ]


def test_boilerplate_is_detected_per_host(any_spark):
    rows = [(n, f"https://small.example/{n}", f"Menu\nstory {n}") for n in range(4)]
    rows += [
        (n, f"http://large.example/{n}?q", f"Menu\nstory {n}") for n in range(4, 8)
    ]
    rows += [(n, f"https://large.example/{n}", f"story {n}") for n in range(8, 20)]
    pages = make_df(any_spark, "doc_id bigint, url string, text string", rows)
    cleaned = collect_sorted_by_id(
        drop_boilerplate_lines(pages, expr("try_parse_url(url, 'HOST')"), ratio=0.5)
    )
    assert [row["n_dropped"] for row in cleaned] == [1] * 4 + [0] * 16
    assert [cleaned[0]["text"], cleaned[4]["text"]] == ["story 0", "Menu\nstory 4"]


def test_ratio_is_exclusive_threshold_on_document_frequency(spark):
    texts = [
        "half\nmost",
        "half\n most\r",
        "half\nmost\n\nmost",
        "most",
        "own\nown\nown\nown",
        None,
    ]
    expected = ["half", "half", "half\n", "", "own\nown\nown\nown", None]
    assert cleaned_texts(documents(spark, texts, source=None), ratio=0.5) == expected


def test_preserves_lines_for_small_sites(spark):
    assert cleaned_texts(documents(spark, ["a\nb", "a\nc"])) == ["a\nb", "a\nc"]


def test_removes_large_number_of_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(20_000))
    texts = [f"{boilerplate}\nown {n}" for n in range(3)]
    assert cleaned_texts(documents(spark, texts)) == ["own 0", "own 1", "own 2"]


def test_job_matches_reference_sql_without_python_udfs(any_spark, sample_dir):
    result = jobs.texts_without_boilerplate(any_spark, sample_dir)
    assert_same_table(
        result.toArrow(), run_sql(sample_dir, jobs_sql.TEXTS_WITHOUT_BOILERPLATE)
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_small_boilerplate_set_avoids_shuffling_texts(spark, sample_dir):
    assert "hashpartitioning" not in get_physical_plan(
        jobs.texts_without_boilerplate(spark, sample_dir)
    )
