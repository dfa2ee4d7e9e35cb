"""Test that skew handling spreads hot keys across partitions without changing results."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from basketry.scale import skew
from basketry.scale.ordered import compute_running_totals, with_previous
from basketry.scale.quantiles import compute_exact_quantiles
from basketry.scale.scratch import materialize
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_rows,
    make_df,
    make_session,
    to_pandas,
)

N_ROWS = 3000


def skewed(spark):
    """Build a DataFrame with a third of its rows each in key 0, the null key and 200 small keys."""
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 200 END AS key",
        "id",
        "1 + pmod(hash(id), 400) / 1e5 AS value",
    )


def test_find_hot_keys_returns_only_large_groups(splitting_spark):
    assert_rows(
        skew.find_hot_keys(skewed(splitting_spark), ["key"]).select("key"),
        [(0,), (None,)],
    )
    assert skew.find_hot_keys(skewed(splitting_spark), ["id"]) is None


def test_sampling_detects_hot_key_at_default_threshold(spark):
    assert skew.find_hot_keys(skewed(spark), ["key"]) is None
    df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows(skew.find_hot_keys(df, ["key"]).select("key"), [(-1,)])


def test_hot_key_detection_is_cached_for_same_input_and_keys(spark):
    session = make_session(spark, LARGE_SCALE_SETTINGS)
    sc = spark.sparkContext

    def get_detection_job_ids(job_group):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        skew.find_hot_keys(skewed(session), ["key"])
        sc.setLocalProperty("spark.jobGroup.id", None)
        return sc.statusTracker().getJobIdsForGroup(job_group)

    assert get_detection_job_ids("first probe") and not get_detection_job_ids(
        "second probe"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(splitting_spark, how, null_safe):
    df = skewed(splitting_spark)
    tags = [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    lookup_df = make_df(splitting_spark, "key bigint, tag string", tags)
    unsalted_join = partial(skew.null_safe_join, df) if null_safe else df.join
    unsalted_df = unsalted_join(lookup_df, ["key"], how)
    salted_df = skew.salted_join(df, lookup_df, ["key"], how, null_safe)
    assert salted_df.columns == unsalted_df.columns
    assert sorted(salted_df.collect(), key=str) == sorted(
        unsalted_df.collect(), key=str
    )


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(spark, columns):
    session = make_session(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    df = skewed(session).select(*columns)
    joined_df = skew.salted_join(df, session.range(201).toDF("key"), ["key"])
    partition_counts = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < N_ROWS / 6


def test_with_group_aggregates_adds_group_total_to_each_row(any_spark):
    pdf = to_pandas(
        skew.with_group_aggregates(skewed(any_spark), ["key"], {"total": F.sum("id")})
    )
    assert len(pdf) == N_ROWS
    assert (
        pdf["total"] == pdf.groupby("key", dropna=False)["id"].transform("sum")
    ).all()


@pytest.mark.parametrize("n_ids", [0, 10, 6000])
def test_group_filter_with_small_and_large_id_sets(spark, n_ids):
    group_filter = skew.make_group_filter(
        spark.range(n_ids).union(spark.range(n_ids)), "id"
    )
    assert group_filter(spark.range(10_000)).count() == n_ids


def test_group_filter_avoids_shuffle_for_many_ids_from_large_table(spark):
    group_filter = skew.make_group_filter(
        spark.range(2_000_000).selectExpr("id % 6000 AS id"), "id"
    )
    filtered_df = group_filter(spark.range(2_000_000))
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert filtered_df.count() == 6000


@pytest.mark.parametrize(
    "share, join",
    [(1, "BroadcastHashJoin"), (0.5, "ShuffledHashJoin"), (0.01, "SortMergeJoin")],
)
def test_hash_join_is_used_only_for_small_lookup_partitions(spark, share, join):
    session = spark.newSession()
    lookup_df = materialize(session.range(1000))
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold",
        int(share * skew.estimate_input_bytes(lookup_df)),
    )
    joined_df = skew.salted_join(
        session.range(100_000), skew.hint_hash_join_if_small(lookup_df), ["id"]
    )
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert joined_df.count() == 1000


def test_with_previous_matches_grouped_lag(any_spark):
    lagged_df = with_previous(skewed(any_spark), ["key"], ["value", "id"], ["id"])
    pdf = to_pandas(lagged_df).sort_values(["value", "id"])
    expected = pdf.groupby("key", dropna=False)["id"].shift()
    pd.testing.assert_series_equal(pdf["previous_id"], expected, check_names=False)


def test_running_totals(any_spark):
    sum_exprs = {"weight": col("id"), "n": lit(1)}
    pdf = to_pandas(
        compute_running_totals(skewed(any_spark), ["key"], ["value"], sum_exprs)
    )
    pdf = pdf.sort_values("value")
    weights = pdf.groupby("key", dropna=False)["weight"]
    assert pdf["n"].sum() == N_ROWS and not pdf.duplicated(["key", "value"]).any()
    assert (pdf["before"] == weights.cumsum() - pdf["weight"]).all()
    assert (pdf["total"] == weights.transform("sum")).all()


def test_exact_quantiles_of_tightly_clustered_values(any_spark):
    probabilities = {"least": 0.0, "q1": 0.25, "q9": 0.9, "most": 1.0}
    df = skewed(any_spark)
    actual = to_pandas(
        compute_exact_quantiles(df, ["key"], "value", probabilities)
    ).sort_values("key")
    values = to_pandas(df).groupby("key", dropna=False)["value"]
    for name, probability in probabilities.items():
        np.testing.assert_allclose(
            actual[name], values.quantile(probability), rtol=1e-14
        )
