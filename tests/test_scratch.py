"""Tests for materializing intermediate results in scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from basketry import files
from basketry.scale.scratch import (
    SHARED_DIR_SETTING,
    materialize,
    materialize_and_count,
    scratch_scope,
    get_shared_dir,
)


def test_materialize_writes_to_shared_directory(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(spark.conf.get(SHARED_DIR_SETTING) in path for path in paths)


def test_materialize_and_count_keeps_all_rows_and_counts_matches(spark):
    materialized_df, n_matching = materialize_and_count(spark.range(10), col("id") > 6)
    assert (materialized_df.count(), n_matching) == (10, 3)


def test_cluster_does_not_fall_back_to_local_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_paths = materialize(outer_df).inputFiles()
    assert not any(files.exists(spark, path) for path in scoped_paths)
    assert outer_df.count() == 3
