"""Publish refreshed results to the site's serving directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from basketry.defaults import DELIVERY_KEYS
from basketry.functions.years import alias_exprs
from basketry.operators.delivery_index import run_release_checks
from basketry.plans.refresh import (
    RESULT_TABLES,
    RefreshPipeline,
    build_stored_lines_settings,
)
from basketry.scale.scratch import materialize_and_count
from basketry.scale.skew import salted_join
from basketry.sources.csv_files import export_csv, read_export
from basketry.sources.store import TableStore, run_concurrently

__all__ = ["release_checked_results"]


class SiteMismatchError(RuntimeError):
    """Raised when a site export does not match its source results when read back."""


def verify_export(expected: DataFrame, location: str) -> DataFrame:
    """Return ``site_rows`` per delivery, raising unless the export exactly matches ``expected``."""
    actual = read_export(expected.sparkSession, location, expected.schema)
    signed_rows = actual.withColumn("side", lit(1)).union(
        expected.withColumn("side", lit(-1))
    )
    delivery_counts, n_mismatched = materialize_and_count(
        signed_rows.groupBy(*expected.columns)
        .agg(*alias_exprs(on_site="count_if(side > 0)", surplus="sum(side)"))
        .groupBy(*DELIVERY_KEYS)
        .agg(*alias_exprs(site_rows="sum(on_site)", differs="bool_or(surplus <> 0)")),
        col("differs"),
    )
    if n_mismatched:
        raise SiteMismatchError(
            f"{location} differs from the stored results in {n_mismatched} deliveries"
        )
    return delivery_counts.drop("differs")


def release(pipeline: RefreshPipeline, store: TableStore) -> DataFrame:
    """Validate a completed refresh and overwrite the CSVs in ``site`` with the passing deliveries.

    Held and rejected deliveries are first written to ``withheld`` with their reasons.
    """
    tables = pipeline.tables
    settings = pipeline.settings
    inputs = (tables.read(name) for name in ("basket", "comparison", "refused"))
    check_results = store.replace(
        "verdicts", run_release_checks(*inputs, settings.years, settings.base_year)
    )
    reasons = check_results.select(
        *DELIVERY_KEYS, "status", explode("reasons").alias("reason")
    )
    store.replace("withheld", reasons)
    released_keys = check_results.filter("status = 'released'").select(*DELIVERY_KEYS)

    def publish(name: str) -> DataFrame:
        released_rows = salted_join(
            tables.read(name), released_keys, DELIVERY_KEYS, "semi"
        )
        export_csv(released_rows, store.path(f"site/{name}"), [*DELIVERY_KEYS, "year"])
        return verify_export(released_rows, store.path(f"site/{name}"))

    table_counts = run_concurrently(
        store.spark, *(partial(publish, name) for name in RESULT_TABLES)
    )
    total_rows = F.sum("site_rows").alias("site_rows")
    site_counts = (
        reduce(DataFrame.union, table_counts).groupBy(*DELIVERY_KEYS).agg(total_rows)
    )
    return (
        check_results.drop("reasons")
        .join(site_counts, list(DELIVERY_KEYS), "left")
        .fillna(0, "site_rows")
    )


def release_checked_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh and publish only deliveries with valid weights and a base-year level of 1."""
    store = TableStore(spark, output_dir)
    pipeline = RefreshPipeline(
        spark, build_stored_lines_settings(spark, data_dir, store.path("refresh"))
    )
    pipeline.run()
    return release(pipeline, store)
