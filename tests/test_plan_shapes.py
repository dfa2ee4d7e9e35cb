"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from basketry.operators import panel_index, quotes
from basketry.operators.cleaning import apply_lossless_price_cleaning
from basketry.operators.reshape import to_long
from basketry.operators.revisions import build_revised_cells
from basketry.operators.wide_index import build_fixed_series, summarise_baskets
from basketry.plans import (
    get_all_jobs,
    breakdowns,
    loading,
    reports,
    steps,
    writes_output,
)
from basketry.scale.skew import rebalance_small_scan
from basketry.sources.csv_files import read_lines
from basketry.sources.deliveries import basket_layout, validate_lines
from basketry.sources.tables import read_table, read_tables
from tests.support import make_session

# These jobs run their expensive stages eagerly, so the final plan omits most of their work.
ITERATIVE_JOBS = {
    "cluster_baskets",
    "rake_weights",
    "quality_adjusted_index",
    "replacement_index",
    "replacement_chains",
}
ITEM_TABLES = ("basket_panel", "panel_revisions", "price_quotes")
SINGLE_PLAN_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if not (writes_output(job) or name in ITERATIVE_JOBS)
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    """Return the partition keys of each hash shuffle, in reverse execution order."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_executed_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_cross_join_row_udf_or_single_partition(spark, awkward_dir, name):
    plan = get_executed_plan(SINGLE_PLAN_JOBS[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    # The shipment index is a single series, so its final stages process only one row per year.
    assert "SinglePartition" not in plan or name == "shipment_price_index"


def test_unpivot_uses_single_scan_without_shuffle(spark, awkward_dir):
    plan = get_executed_plan(to_long(read_table(spark, awkward_dir, "basket_wide")))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_wide_fixed_index_prunes_columns_and_avoids_joins_and_sorts(spark, awkward_dir):
    levels_df = build_fixed_series(
        summarise_baskets(read_table(spark, awkward_dir, "basket_wide"))
    )
    assert not re.search(
        "Join|Sort|Window|weight_2021|category", get_executed_plan(levels_df)
    )
    assert get_shuffle_keys(levels_df) == ["basket_id", "basket_id, item"]


def test_panels_and_quotes_are_shuffled_once(spark, awkward_dir):
    panel_df, revisions_df, quotes_df = read_tables(spark, awkward_dir, *ITEM_TABLES)
    assert get_shuffle_keys(panel_index.fixed_index(panel_df)) == ["basket_id"]
    revised_df = build_revised_cells(panel_df, revisions_df)
    assert get_shuffle_keys(panel_index.compute_chained_levels(revised_df)) == [
        "basket_id"
    ]
    assert get_shuffle_keys(quotes.monthly_tornqvist(quotes_df)) == ["basket_id"]


def test_hot_baskets_are_salted_by_item_then_shuffle_only_aggregates(
    splitting_spark, sample_dir
):
    panel_df, revisions_df, quotes_df = read_tables(
        splitting_spark, sample_dir, *ITEM_TABLES
    )
    for result_df in (
        panel_index.fixed_index(panel_df),
        panel_index.compute_chained_levels(build_revised_cells(panel_df, revisions_df)),
        quotes.monthly_tornqvist(quotes_df),
    ):
        *later_keys, first_keys = get_shuffle_keys(result_df)
        assert first_keys == "basket_id, _slice" and not any(
            "item" in keys for keys in later_keys
        )


def test_hot_item_is_pre_aggregated_on_finer_keys(splitting_spark, awkward_dir):
    panel_df, _, quotes_df = read_tables(splitting_spark, awkward_dir, *ITEM_TABLES)
    assert (
        get_shuffle_keys(panel_index.fixed_index(panel_df))[-1]
        == "basket_id, item, year"
    )
    assert "quote_id" in get_shuffle_keys(quotes.monthly_tornqvist(quotes_df))[-1]


def test_base_year_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(year,2020)" in get_executed_plan(
        steps.base_prices(spark, awkward_dir)
    )


@pytest.mark.parametrize("job", [breakdowns.top_item_drivers, reports.report_summary])
def test_top_n_limit_is_applied_before_shuffle(splitting_spark, awkward_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(job(splitting_spark, awkward_dir)),
    )


def test_filtering_on_reason_does_not_repeat_line_validation(spark, awkward_dir):
    validated_df = validate_lines(
        read_table(spark, awkward_dir, "delivery_lines"), basket_layout()
    )
    assert (
        get_executed_plan(validated_df.filter("reason IS NOT NULL")).count(
            "array_position"
        )
        == 1
    )


def test_line_numbering_does_not_shuffle_text(splitting_spark, tmp_path):
    (tmp_path / "basket.csv").write_text("one\ntwo\n")
    lines_plan, offsets_plan = get_executed_plan(
        read_lines(splitting_spark, str(tmp_path))
    ).split("BroadcastExchange")
    assert not re.search("Exchange|Sort", lines_plan) and "value" not in offsets_plan


def test_small_files_are_scanned_once_into_few_partitions(spark, tmp_path):
    for file_no in range(600):
        (tmp_path / f"{file_no}.csv").write_text("one\ntwo\n")
    session = make_session(spark, {"spark.sql.files.maxPartitionBytes": "4m"})
    lines_df = read_lines(session, str(tmp_path))
    assert get_executed_plan(lines_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_executed_plan(lines_df)
    assert lines_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert lines_df.count() == 1200


def test_price_cleaning_uses_single_scan_without_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        apply_lossless_price_cleaning(read_table(spark, awkward_dir, "delivery_lines"))
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_cleaned_lines_are_split_after_shuffle(spark, awkward_dir, monkeypatch):
    exported_dfs = []
    original_csv = DataFrameWriter.csv

    def csv_spy(writer, *args, **kwargs):
        # Ignore writes from jobs running in the background in other sessions.
        if writer._df.sparkSession is spark:
            exported_dfs.append(writer._df)
        original_csv(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "csv", csv_spy)
    loading.clean_prices(spark, awkward_dir)
    post_shuffle, pre_shuffle = get_executed_plan(*exported_dfs).split(
        "Exchange rangepartitioning"
    )
    assert "split(" in post_shuffle and "split(" not in pre_shuffle
    assert "price_" not in pre_shuffle


def test_skewed_scan_is_rebalanced_before_parsing(spark):
    skewed_df = spark.range(0, 700_000, 1, 1).union(spark.range(0, 300_000, 1, 7))
    partition_sizes = [
        n
        for _, n in rebalance_small_scan(skewed_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 1.01 * min(partition_sizes)
