"""Test the ML models for holdout accuracy and target leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from basketry.models import forecast
from basketry.plans import estimates
from basketry.sources.tables import read_table, read_tables, get_table_path
from tests.support import (
    assert_rows,
    assert_same_table,
    make_df,
    load,
    to_pandas,
    write_tables,
)


def write_modified_table(spark, data_dir, output_dir, table_name, **column_exprs):
    """Copy a table, replacing columns with SQL expressions, and return the new data directory."""
    df = read_table(spark, data_dir, table_name)
    df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).write.parquet(get_table_path(output_dir, table_name))
    return str(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        estimates.classify_item_category,
        estimates.predict_missing_prices,
        estimates.nowcast_official_growth,
        estimates.score_quote_errors,
        estimates.cluster_baskets,
    ],
)
def test_edge_case_estimates_match_across_execution_plans(
    spark, splitting_spark, awkward_dir, job
):
    result = job(spark, awkward_dir).toArrow()
    assert result.num_rows > 0 and np.isfinite(result.columns[-1].to_numpy()).all()
    assert_same_table(job(splitting_spark, awkward_dir).toArrow(), result)


def test_classifies_unseen_items_without_label_leakage(spark, sample_dir, tmp_path):
    catalog = load(sample_dir, "item_catalog")
    predictions = estimates.classify_item_category(spark, sample_dir).toArrow()
    pdf = predictions.to_pandas().merge(catalog)
    is_training = catalog.category.notna() & (catalog.entered_on.astype(str) < "2025")
    assert sorted(pdf.item) == sorted(catalog.item[~is_training])
    assert pdf.confidence.between(0, 1).all()
    assert (
        pdf.dropna(subset="category").eval("predicted_category == category").mean()
        >= 0.75
    )

    perturbed_dir = write_modified_table(
        spark,
        sample_dir,
        tmp_path,
        "item_catalog",
        category="if(year(entered_on) >= 2025, 'hidden', category)",
        description="concat(' ', replace(translate(description, 'aeiou', 'AEIOU'), ' ', '\t '))",
    )
    assert_same_table(
        estimates.classify_item_category(spark, perturbed_dir).toArrow(), predictions
    )


def test_classifier_returns_null_without_training_labels(spark, awkward_dir, tmp_path):
    unlabelled_dir = write_modified_table(
        spark, awkward_dir, tmp_path, "item_catalog", category="string(NULL)"
    )
    predictions_df = estimates.classify_item_category(spark, unlabelled_dir)
    assert_rows(predictions_df.drop("item").distinct(), [(None, None)])


def test_price_predictions_beat_carry_forward_baseline(spark, sample_dir, tmp_path):
    predictions = to_pandas(
        estimates.predict_missing_prices(spark, sample_dir, str(tmp_path))
    )
    wide_pdf = load(sample_dir, "basket_wide").drop_duplicates(
        ["basket_id", "item"], keep=False
    )
    pdf = wide_pdf.query("item.notna() and price_2024 > 0").merge(
        predictions, how="outer"
    )
    assert (
        len(pdf) == len(predictions)
        and (pdf.predicted_price * pdf.price_2024 > 0).all()
    )
    model_error, baseline_error = (
        np.log(pdf[estimate_col] / pdf.observed_price).abs().median()
        for estimate_col in ("predicted_price", "price_2024")
    )
    assert model_error <= 0.7 * baseline_error
    metrics = spark.read.parquet(f"{tmp_path}/prediction_errors").first()
    assert metrics.error_ratio == pytest.approx(model_error / baseline_error, rel=0.01)


def test_target_price_does_not_leak_into_its_prediction(spark, awkward_dir):
    wide_df = read_table(spark, awkward_dir, "basket_wide")
    row_filter = "basket_id = 1 AND item = 'item 1'"

    def predict_with_price(price_expr):
        modified_df = wide_df.withColumn(
            "price_2025", expr(f"if({row_filter}, {price_expr}, price_2025)")
        )
        return (
            forecast.predict_prices(modified_df)
            .where(row_filter)
            .first()
            .predicted_price
        )

    assert (
        predict_with_price("price_2024 * 1.01")
        == predict_with_price("1e9")
        == predict_with_price("NULL")
    )


def test_price_is_carried_forward_without_training_data(spark):
    row = {"basket_id": 1, "item": "milk", "price_2024": 3.0, "price_2025": 4.0}
    predictions_df = forecast.predict_prices(make_df(spark, "basket_wide", [row]))
    assert predictions_df.first().predicted_price == 3.0


def test_nowcast_beats_prior_year_growth_baseline(spark, data_root):
    pdf = to_pandas(estimates.nowcast_official_growth(spark, f"{data_root}/sf0.1"))
    assert np.isfinite(pdf.predicted_yoy).all()
    labelled_pdf = pdf.dropna()
    errors = (
        labelled_pdf[["predicted_yoy", "last_yoy"]]
        .sub(labelled_pdf.actual_yoy, axis=0)
        .abs()
        .median()
    )
    assert len(labelled_pdf) >= 200 and errors.predicted_yoy <= 0.8 * errors.last_yoy
    assert labelled_pdf.predicted_yoy.rank().corr(labelled_pdf.actual_yoy.rank()) >= 0.4


def test_nowcast_has_no_target_leakage(spark, sample_dir):
    *basket_dfs, official_df = read_tables(
        spark, sample_dir, "basket_wide", "baskets", "official_yearly"
    )
    with_targets, without_targets = (
        forecast.nowcast_growth(*basket_dfs, history_df).drop("actual_yoy").toArrow()
        for history_df in (official_df, official_df.where("year < 2025"))
    )
    assert_same_table(with_targets, without_targets)


def test_error_scores_rank_errors_above_valid_quotes(spark, data_root):
    pdf = to_pandas(estimates.score_quote_errors(spark, f"{data_root}/sf0.1"))
    quotes = load(f"{data_root}/sf0.1", "price_quotes")
    holdout_quotes = quotes.query(
        "item.notna() and price > 0 and observed_at >= '2025-01-01'"
    )
    assert sorted(pdf.quote_id) == sorted(holdout_quotes.quote_id.unique())
    assert pdf.error_score.between(0, 1).all()
    scores = pdf.error_score.to_numpy()
    error_scores = scores[pdf.is_error.eq(True)]
    valid_scores = scores[pdf.is_error.eq(False)]
    assert min(len(error_scores), len(valid_scores)) >= 50
    assert (np.sign(error_scores[:, None] - valid_scores).mean() + 1) / 2 >= 0.85


def test_error_scores_ignore_holdout_labels(spark, sample_dir, tmp_path):
    flip_label_expr = (
        "if(year(observed_at) >= 2025, NOT coalesce(is_error, false), is_error)"
    )
    flipped_dir = write_modified_table(
        spark, sample_dir, tmp_path, "price_quotes", is_error=flip_label_expr
    )
    original_scores, flipped_label_scores = (
        estimates.score_quote_errors(spark, data_dir).drop("is_error").toArrow()
        for data_dir in (sample_dir, flipped_dir)
    )
    assert_same_table(original_scores, flipped_label_scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_centroids_are_saved(
    spark, data_root, tmp_path, scale
):
    data_dir = f"{data_root}/{scale}"
    valid_pdf = load(data_dir, "basket_wide").query("weight_2025 > 0")
    valid_pdf = valid_pdf[
        valid_pdf.category.isin(load(data_dir, "category_tree").category)
    ]
    weights = valid_pdf.pivot_table(
        "weight_2025", "basket_id", "category", "sum", fill_value=0
    )
    profiles = weights.div(weights.sum(axis=1), axis=0)

    assignments = to_pandas(estimates.cluster_baskets(spark, data_dir, str(tmp_path)))
    assignments = assignments.set_index("basket_id").sort_index()
    centroids = profiles.groupby(assignments.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assignments.n_categories == (profiles > 0).sum(axis=1)).all()
    assigned_distances = assignments.cluster_no.to_numpy().choose(distances.T)
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-12)
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()

    saved_profiles = to_pandas(spark.read.parquet(f"{tmp_path}/cluster_profiles"))
    saved_centroids = saved_profiles.pivot_table(
        "mean_share", "cluster_no", "category", fill_value=0
    )
    np.testing.assert_allclose(
        saved_centroids[centroids.columns], centroids, atol=1e-12
    )
    cluster_sizes = saved_profiles.groupby("cluster_no").n_baskets.max()
    assert dict(cluster_sizes) == dict(assignments.cluster_no.value_counts())


@pytest.mark.parametrize("n_baskets", [1, 3])
def test_fewer_baskets_than_clusters(spark, tmp_path, n_baskets):
    rows = [
        {"basket_id": n, "category": "rent", "weight_2025": 1.0}
        for n in range(n_baskets)
    ]
    data_dir = write_tables(
        tmp_path, basket_wide=rows, category_tree=[("rent", None, 1.0)]
    )
    assignments_df = estimates.cluster_baskets(spark, data_dir)
    assert_rows(
        assignments_df, [(basket_id, 1, 0, 0) for basket_id in range(n_baskets)]
    )


def test_clustering_with_high_cardinality_categories(spark, tmp_path):
    # Each basket spends most on one of five shared categories, and the rest on categories unique to it.
    rows = [
        {"basket_id": basket_id, "category": category, "weight_2025": weight}
        for basket_id in range(5000)
        for category, weight in [
            (f"staple {basket_id % 5}", 6.0),
            *((f"{basket_id}.{n}", 1.0) for n in range(4)),
        ]
    ]
    tree = [(category, None, None) for category in {row["category"] for row in rows}]
    data_dir = write_tables(tmp_path, basket_wide=rows, category_tree=tree)
    assignments = to_pandas(estimates.cluster_baskets(spark, data_dir))
    assert sorted(assignments.groupby(assignments.basket_id % 5).cluster_no.mean()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    np.testing.assert_allclose(assignments.distance, np.sqrt(4 * 0.1**2 * 0.999))
