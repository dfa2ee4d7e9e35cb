"""End-to-end tests for the file-based refresh pipeline: outputs, validation and recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from basketry.cli import main
from basketry.plans.refresh import (
    STEPS,
    TABLES,
    RefreshPipeline,
    RefreshSettings,
    RefreshStoppedError,
)
from basketry.plans.release import SiteMismatchError, release, verify_export
from basketry.sources.store import TableStore, derive_namespace
from tests.support import assert_rows

BASKET_CSV = """item,category,p0,p1,p2,w0,w1,w2
rent,housing,100,110,121,5,4,3
lunch,food,10,12,15,3,4,4
phone,tech,50,45,45,2,2,3
"""
OFFICIAL_INDEX_CSV = "year,level,growth\n2010,1,\n2011,1.1,0.1\n2012,1.2,0.09\n"
EXPECTED_COMPARISON = [
    (7, 2010, 1, 1, 1, 0, 0),
    (7, 2011, 1.09, 1.09, 1.1, -0.01, -0.01),
    (7, 2012, 1.235, 1.2426, 1.2, 0.035, 0.0426),
]


def write_delivery(settings, delivery_id, **files):
    delivery_dir = Path(settings.input_location) / str(delivery_id)
    delivery_dir.mkdir(parents=True, exist_ok=True)
    for file_kind, content in files.items():
        (delivery_dir / f"{file_kind}.csv").write_text(content)


def collect_tables(pipeline):
    return {
        name: sorted(pipeline.tables.read(name).collect(), key=str) for name in TABLES
    }


@pytest.fixture
def settings(tmp_path):
    refresh_settings = RefreshSettings(
        input_location=f"{tmp_path}/in",
        namespace=derive_namespace(str(tmp_path)),
        output_dir=f"{tmp_path}/out",
        years=(2010, 2011, 2012),
        base_year=2010,
        input_format="files",
    )
    write_delivery(refresh_settings, 7, basket=BASKET_CSV, official=OFFICIAL_INDEX_CSV)
    return refresh_settings


def test_invalid_deliveries_are_recorded_without_blocking_valid_ones(spark, settings):
    write_delivery(settings, 1, basket=BASKET_CSV)
    write_delivery(
        settings,
        2,
        basket=BASKET_CSV.replace("110", "$110"),
        official=OFFICIAL_INDEX_CSV,
    )
    write_delivery(
        settings, 3, basket=BASKET_CSV, official=OFFICIAL_INDEX_CSV + "2012,1.2,0.09\n"
    )
    write_delivery(
        settings, 4, basket=BASKET_CSV, official=OFFICIAL_INDEX_CSV + ",1.3,\n"
    )
    write_delivery(
        settings,
        5,
        basket=BASKET_CSV.replace("phone", "rent"),
        official=OFFICIAL_INDEX_CSV,
    )
    write_delivery(
        settings, 6, basket=BASKET_CSV.replace("110", "0"), official=OFFICIAL_INDEX_CSV
    )
    pipeline = RefreshPipeline(spark, settings)
    pipeline.run()

    assert_rows(pipeline.exported("comparison"), EXPECTED_COMPARISON)
    assert_rows(spark.table(f"{settings.namespace}.comparison"), EXPECTED_COMPARISON)
    assert_rows(pipeline.exported("fixed").select("delivery_id").distinct(), [(7,)])
    assert_rows(
        pipeline.tables.read("refused"),
        [
            (1, "missing_official_file"),
            (2, "bad_basket_line"),
            (3, "repeated_official_year"),
            (4, "null_official_year"),
            (5, "repeated_item"),
            (6, "zero_prior_price"),
        ],
    )


def test_cleaning_strips_currency_symbol_and_rejects_unparseable_price(spark, settings):
    write_delivery(settings, 7, basket=BASKET_CSV.replace("110", "$110"))
    write_delivery(
        settings,
        8,
        basket=BASKET_CSV.replace("110", "USD 110"),
        official=OFFICIAL_INDEX_CSV,
    )
    pipeline = RefreshPipeline(spark, replace(settings, clean_prices=True))
    pipeline.run()
    assert_rows(pipeline.exported("comparison"), EXPECTED_COMPARISON)
    assert_rows(pipeline.tables.read("refused"), [(8, "bad_basket_line")])


def test_release_publishes_only_deliveries_that_pass_validation(
    spark, settings, tmp_path
):
    def refresh_and_release():
        pipeline.run()
        return release(pipeline, store)

    write_delivery(settings, 1, basket=BASKET_CSV)
    write_delivery(
        settings,
        2,
        basket=BASKET_CSV.replace("2,2,3", "2,2,-3"),
        official=OFFICIAL_INDEX_CSV,
    )
    write_delivery(
        settings,
        3,
        basket=BASKET_CSV.replace("121", ""),
        official=OFFICIAL_INDEX_CSV.replace(",1,", ",100,"),
    )
    pipeline, store = RefreshPipeline(spark, settings), TableStore(
        spark, f"{tmp_path}/release"
    )
    expected_statuses = [
        (1, "refused", None, None, None, 0),
        (2, "held", False, True, 0, 0),
        (3, "held", True, False, 1, 0),
    ]
    assert_rows(
        refresh_and_release(), [*expected_statuses, (7, "released", True, True, 0, 9)]
    )
    expected_reasons = [
        (1, "missing_official_file"),
        (2, "bad_weights"),
        (3, "base_level_not_one"),
    ]
    assert_rows(store.read("withheld").drop("status"), expected_reasons)
    with pytest.raises(SiteMismatchError):
        verify_export(pipeline.tables.read("fixed"), store.path("site/fixed"))

    write_delivery(settings, 7, official="header\n")
    pipeline = RefreshPipeline(spark, replace(settings, overwrite=True))
    assert_rows(
        refresh_and_release(), [*expected_statuses, (7, "held", True, False, 0, 0)]
    )


def test_replacing_results_requires_overwrite(spark, settings):
    first_pipeline = RefreshPipeline(spark, settings)
    first_pipeline.run()
    tables_before = collect_tables(first_pipeline)
    with pytest.raises(FileExistsError):
        RefreshPipeline(spark, settings).run()
    second_pipeline = RefreshPipeline(spark, replace(settings, overwrite=True))
    assert second_pipeline.run() == list(STEPS)
    assert collect_tables(second_pipeline) == tables_before
    assert_rows(second_pipeline.exported("comparison"), EXPECTED_COMPARISON)


def test_stopped_run_resumes_without_manual_cleanup(spark, settings):
    stopped = RefreshPipeline(spark, settings)
    with pytest.raises(RefreshStoppedError):
        stopped.run(stop_after="fixed")
    assert stopped.tables.exists("fixed")
    assert not stopped.tables.exists("chained") and not stopped.exports.exists("fixed")
    # Simulate the partial output of an interrupted write.
    Path(settings.output_dir, "tables/chained").mkdir()
    Path(settings.output_dir, "tables/chained/part-0.parquet").write_text("torn")
    # A new application starts with an empty catalog.
    for name in ("basket", "official", "fixed", "refused"):
        spark.sql(f"DROP TABLE {settings.namespace}.{name}")

    restarted = RefreshPipeline(spark, settings)
    assert restarted.run() == ["chained", "comparison", "exports"]
    assert {
        table.name for table in spark.catalog.listTables(settings.namespace)
    } == set(TABLES)
    assert_rows(restarted.exported("comparison"), EXPECTED_COMPARISON)


def test_stopped_run_reruns_all_steps_when_input_changes(spark, settings):
    settings = replace(settings, overwrite=True)
    with pytest.raises(RefreshStoppedError):
        RefreshPipeline(spark, settings).run(stop_after="inputs")
    write_delivery(settings, 8, basket=BASKET_CSV, official=OFFICIAL_INDEX_CSV)
    restarted = RefreshPipeline(spark, settings)
    assert restarted.run() == list(STEPS)
    assert restarted.exported("comparison").count() == 2 * len(EXPECTED_COMPARISON)


def test_missing_input_fails_before_writing_output(spark, settings):
    with pytest.raises(FileNotFoundError):
        RefreshPipeline(
            spark, replace(settings, input_location=f"{settings.input_location}/absent")
        )
    assert not Path(settings.output_dir).exists()


def test_file_outside_delivery_directory_fails_refresh(spark, settings):
    write_delivery(settings, "backup/7", basket=BASKET_CSV)
    with pytest.raises(SparkRuntimeException, match="numbered delivery folder"):
        RefreshPipeline(spark, settings).run()


def test_namespace_must_be_valid_identifier(spark, settings):
    with pytest.raises(ValueError):
        RefreshPipeline(spark, replace(settings, namespace="two words"))


def test_refresh_command(spark, settings, capsys):
    command = ["refresh", settings.input_location, settings.output_dir]
    command += [
        "--namespace",
        settings.namespace,
        "--years",
        "2010-2012",
        "--base-year",
        "2010",
    ]
    assert main(command) == 0
    assert_rows(spark.table(f"{settings.namespace}.comparison"), EXPECTED_COMPARISON)
    assert main(command) == 1
    assert "overwrite" in capsys.readouterr().err
    assert main([*command, "--overwrite", "--release"]) == 0
    assert any(Path(settings.output_dir, "release/site/comparison").glob("*.csv"))


def test_list_and_run_commands(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "fixed_base_index" in capsys.readouterr().out
    command = [
        "run",
        "fixed_base_index",
        awkward_dir,
        "--output-dir",
        f"{tmp_path}/out",
    ]
    assert main(command) == 0
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/out/fixed_refused").select("reason").distinct()
    )
    assert_rows(reasons_df, [("repeated_item",), ("zero_base_price",)])
    assert main(command) == 1
