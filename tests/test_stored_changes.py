"""Tests for incremental tables: versioning, compaction, upserts and appending years."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from basketry.incremental.chained import StoredChainedIndex, add_year
from basketry.incremental.change_log import (
    BUCKET_BYTES_CONF_KEY,
    MAX_LOG_DIRS,
    AppendLog,
    AffectedGroups,
    UpsertLog,
)
from basketry.incremental.revised_panel import RevisedPanel
from basketry.plans import updates
from basketry.plans.updates_sql import (
    APPEND_NEW_YEAR,
    INCREMENTAL_INDEX_UPDATE,
    MERGE_PANEL_REVISIONS,
)
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table, read_tables
from tests.support import assert_rows, assert_same_table, make_df, run_sql, make_session

SCHEMA = "key bigint, value string"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_append_is_idempotent_and_ignores_partial_writes(spark, store, tmp_path):
    log = AppendLog(store, "log", SCHEMA)
    assert_rows(log.read(), [])
    log.append(0, make_df(spark, SCHEMA, [(1, "a")]))
    log.append(0, make_df(spark, SCHEMA, [(1, "a")]))
    # Simulate the partial output of an interrupted write.
    (tmp_path / "log/version-1").mkdir()
    (tmp_path / "log/version-1/part-0.parquet").write_text("torn")
    assert_rows(log.read(), [(1, "a")])
    log.append(1, make_df(spark, SCHEMA, [(2, "b")]))
    assert_rows(log.read(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("compacted", [False, True])
def test_upsert_replaces_deletes_and_reinserts_rows(spark, store, compacted):
    def to_df(*rows):
        return make_df(spark, SCHEMA, rows)

    log = UpsertLog(store, "log", SCHEMA, ["key"])
    log.upsert(0, to_df((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    log.upsert(1, to_df((1, "e")), replacing=to_df((1, None), (2, None)))
    log.upsert(2, to_df((3, "gone"), (4, None)), remove_if="value = 'gone'")
    if compacted:
        log.compact()
    log.upsert(3, to_df((2, "g")))
    assert_rows(log.read(), [(1, "e"), (2, "g"), (4, None)])
    assert_rows(log.read(as_of=1), [(1, "e"), (3, "d")])
    assert any("version-0/" in path for path in log.read().inputFiles()) != compacted


def test_partial_compaction_bounds_directory_count_and_preserves_deletes(
    spark, store, tmp_path
):
    log = UpsertLog(store, "log", SCHEMA, ["key"])
    log.upsert(0, spark.range(5000).selectExpr("id AS key", "sha(string(id)) AS value"))
    for version in range(1, 13):
        changes_df = make_df(
            spark, SCHEMA, [(version, "gone"), (0, str(version))]
        ).coalesce(1)
        log.upsert(version, changes_df, remove_if="value = 'gone'")
        assert (
            len({Path(path).parent for path in log.read().inputFiles()}) <= MAX_LOG_DIRS
        )
    assert_rows(log.read().filter("key < 13"), [(0, "12")])
    assert (tmp_path / "log/version-0").exists() and not (
        tmp_path / "log/version-1"
    ).exists()
    assert log.read(as_of=0).count() == 5000
    with pytest.raises(LookupError):
        log.read(as_of=2)


def test_crash_during_compaction_loses_no_data(spark, store, tmp_path):
    def fail_compaction(df):
        return df.withColumn("value", raise_error("stopped").cast("string"))

    rows = [(version, "a") for version in range(MAX_LOG_DIRS + 1)]
    failing_log = AppendLog(store, "log", SCHEMA, shrink=fail_compaction)
    with pytest.raises(SparkRuntimeException):
        for row in rows:
            failing_log.append(row[0], make_df(spark, SCHEMA, [row]))
    reopened_log = AppendLog(store, "log", SCHEMA)
    assert_rows(reopened_log.read(), rows[:-1])
    reopened_log.append(MAX_LOG_DIRS, make_df(spark, SCHEMA, rows[-1:]))
    reopened_log.compact()
    assert_rows(reopened_log.read(), rows)
    assert f"{reopened_log.location}/version-0" in reopened_log.superseded()


def test_read_prunes_buckets_to_affected_groups(spark, tmp_path):
    session = make_session(spark, {BUCKET_BYTES_CONF_KEY: "500"})
    log = AppendLog(TableStore(session, str(tmp_path)), "log", SCHEMA, group="key")
    log.load(session.range(-500, 500).selectExpr("id AS key", "'a' AS value"))
    affected_df = log.read(
        touched=AffectedGroups(
            make_df(session, SCHEMA, [(-3, None), (40, None)]), "key"
        )
    )
    assert_rows(affected_df, [(-3, "a"), (40, "a")])
    assert (len(affected_df.inputFiles()), len(log.read().inputFiles())) == (2, 31)


def test_revision_merge_is_order_independent_and_idempotent(spark, store, awkward_dir):
    original_df, revisions_df = read_tables(
        spark, awkward_dir, "basket_panel", "panel_revisions"
    )
    is_recent = col("revised_at") > datetime.datetime(2026, 5, 1)
    panel = RevisedPanel(store)
    panel.initialise(original_df)
    panel.merge(revisions_df.filter(is_recent))
    with pytest.raises(SparkRuntimeException):
        panel.merge(
            revisions_df.withColumn("price", raise_error("stopped").cast("double"))
        )
    panel.merge(revisions_df.filter(~is_recent))
    expected = run_sql(awkward_dir, MERGE_PANEL_REVISIONS)
    assert_same_table(panel.read().toArrow(), expected)
    panel.merge(revisions_df)
    assert_same_table(RevisedPanel(store).read().toArrow(), expected)


def test_update_writes_only_revised_baskets_and_is_idempotent(
    spark, store, awkward_dir
):
    original_df, revisions_df = read_tables(
        spark, awkward_dir, "basket_panel", "panel_revisions"
    )
    chained_index = StoredChainedIndex(store, original_df)
    chained_index.update(revisions_df.filter("basket_id = 2"))
    written_df = spark.read.parquet(f"{chained_index.index.location}/version-1")
    assert_rows(written_df.select("basket_id").distinct(), [(2,)])

    chained_index.update(revisions_df)
    chained_index.update(revisions_df)
    expected_sql = f"""SELECT basket_id, year, index_after AS index_chain
        FROM ({INCREMENTAL_INDEX_UPDATE}) WHERE index_after IS NOT NULL"""
    actual_df = chained_index.index.read().select("basket_id", "year", "index_chain")
    assert_same_table(actual_df.toArrow(), run_sql(awkward_dir, expected_sql))


def test_add_year_rerun_leaves_earlier_partitions_unchanged(
    spark, store, awkward_dir, tmp_path
):
    def get_published_mtimes():
        paths = Path(tmp_path).glob("chained_by_year/year=202[0-4]/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    updates.append_new_year(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_published_mtimes()
    required_cols = ["basket_id", "item", "price_2024", "price_2025", "weight_2024"]
    wide_df = read_table(spark, awkward_dir, "basket_wide").select(*required_cols)
    add_year(store, "chained_by_year", wide_df, 2025)

    assert mtimes_before and get_published_mtimes() == mtimes_before
    assert (
        store.read("chained_by_year").count()
        == run_sql(awkward_dir, APPEND_NEW_YEAR).num_rows
    )
    rejected_df = store.read("chained_by_year_refused_2025").filter(
        "basket_id IN (7, 8)"
    )
    assert_rows(rejected_df, [(7, "nonpositive_link"), (8, "zero_prior_price")])
