"""Jobs for statistical estimation, sampling and machine learning."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import YEARS
from basketry.models import (
    bootstrap,
    categorise,
    forecast,
    multilateral,
    profiles,
    quality_adjustment,
    quote_errors,
    raking,
    regression,
)
from basketry.operators import sampling
from basketry.operators.quotes import with_month_start
from basketry.scale.scratch import materialize
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table, read_tables

__all__ = [
    "chain_drift_geks",
    "area_price_parities",
    "time_product_index",
    "hedonic_index",
    "quality_adjusted_index",
    "replacement_index",
    "rake_weights",
    "sample_items_by_weight",
    "bootstrap_index_error",
    "cluster_baskets",
    "classify_item_category",
    "predict_missing_prices",
    "nowcast_official_growth",
    "score_quote_errors",
]

# Models are trained on data before this year and score data from this year onward.
FIRST_HOLDOUT_YEAR = YEARS[-1]


def chain_drift_geks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly chain drift caused by promotions against a GEKS index over all months."""
    return with_month_start(
        multilateral.compute_geks_drift(read_table(spark, data_dir, "price_quotes"))
    )


def area_price_parities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly Geary-Khamis parities to compare price levels across areas."""
    return multilateral.compute_area_parities(
        *read_tables(spark, data_dir, "price_quotes", "baskets")
    )


def time_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a time-product-dummy index per basket, using all prices in the unbalanced panel."""
    return regression.time_product_index(read_table(spark, data_dir, "basket_panel"))


def hedonic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a hedonic price index per category, controlling for pack size, grade and brand."""
    return regression.hedonic_index(
        *read_tables(spark, data_dir, "basket_wide", "item_catalog")
    )


def quality_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each basket's index across item replacements, with and without quality adjustment."""
    panel, catalog = read_tables(spark, data_dir, "basket_panel", "item_catalog")
    return quality_adjustment.quality_adjusted_index(panel, catalog)


def replacement_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quality-adjusted index for baskets with regular item replacements."""
    panel, catalog = read_tables(spark, data_dir, "replacement_panel", "item_catalog")
    return quality_adjustment.quality_adjusted_index(panel, catalog)


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake the baskets' latest category weights so their totals approach the official weights."""
    return raking.rake(
        *read_tables(spark, data_dir, "basket_wide", "baskets", "category_tree")
    )


def sample_items_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample items for next year's price collection: 25 expenditure-weighted draws per basket."""
    return sampling.draw_by_weight(read_table(spark, data_dir, "basket_wide"))


def bootstrap_index_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each basket's latest index level by bootstrapping items."""
    return bootstrap.bootstrap_level(read_table(spark, data_dir, "basket_wide"))


def cluster_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster baskets into five spending profiles to find households that merit a separate index.

    Writes each cluster's size and mean profile to ``cluster_profiles``.
    """
    wide, tree = read_tables(spark, data_dir, "basket_wide", "category_tree")
    assignments, centroids = profiles.cluster_profiles(wide, tree)
    TableStore(spark, output_dir).replace("cluster_profiles", centroids)
    return assignments


def classify_item_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on manually labelled items and predict categories for new and unlabelled items.

    Writes the model to ``word_votes``.
    """
    catalog = read_table(spark, data_dir, "item_catalog")
    is_training = (
        f"category IS NOT NULL AND entered_on < DATE '{FIRST_HOLDOUT_YEAR}-01-01'"
    )
    model = categorise.fit_word_votes(catalog.filter(is_training))
    saved_model = TableStore(spark, output_dir).replace("word_votes", model)
    return categorise.predict_categories(
        catalog.filter(f"({is_training}) IS NOT TRUE"), saved_model
    )


def predict_missing_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the latest year's prices and return them with observed prices where available.

    Writes ``prediction_errors``, which compares the model's error with a carry-forward baseline.
    """
    store = TableStore(spark, output_dir)
    wide = read_table(spark, data_dir, "basket_wide")
    predictions = store.replace("predicted_prices", forecast.predict_prices(wide))
    store.replace("prediction_errors", forecast.prediction_errors(predictions))
    return predictions.drop("last_price")


def nowcast_official_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each official series' latest inflation from its baskets ahead of publication."""
    tables = read_tables(spark, data_dir, "basket_wide", "baskets", "official_yearly")
    return forecast.nowcast_growth(*tables)


def score_quote_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical labelled quotes and score recent ones for recording-error probability."""
    features = materialize(
        quote_errors.build_quote_features(read_table(spark, data_dir, "price_quotes"))
    )
    error_rates = quote_errors.fit_error_rates(
        features.filter(f"year < {FIRST_HOLDOUT_YEAR}")
    )
    return quote_errors.score_quotes(
        features.filter(f"year >= {FIRST_HOLDOUT_YEAR}"), error_rates
    )
