"""Jobs that compute, write and export indices for wide-format baskets."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import BASKET_KEYS
from basketry.operators import formulas
from basketry.operators.screening import accepted
from basketry.operators.wide_index import (
    build_chained_series,
    build_fixed_series,
    compute_indices_by_base_year,
    summarise_baskets,
)
from basketry.plans.common import publish_with_rejections
from basketry.scale.scratch import materialize
from basketry.sources.csv_files import export_csv, read_export
from basketry.sources.store import TableStore, run_concurrently
from basketry.sources.tables import read_table

__all__ = [
    "fixed_base_index",
    "chained_index",
    "export_results_csv",
    "matched_item_index",
    "substitution_bias",
    "base_year_sensitivity",
    "trimmed_mean_inflation",
]


def fixed_base_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each basket's fixed-base Laspeyres index and its year-over-year growth.

    Overwrites the ``fixed`` table. Baskets with a duplicate item or a zero base price are excluded
    and recorded in ``fixed_refused``.
    """
    summary = summarise_baskets(read_table(spark, data_dir, "basket_wide"))
    return publish_with_rejections(
        TableStore(spark, output_dir), "fixed", build_fixed_series(summary)
    )


def chained_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each basket's annually reweighted chained Laspeyres index, with links and growth.

    Overwrites the ``chained`` table. Baskets with a duplicate item, a price that rises from zero
    or a non-positive link are excluded and recorded in ``chained_refused``.
    """
    summary = summarise_baskets(read_table(spark, data_dir, "basket_wide"))
    return publish_with_rejections(
        TableStore(spark, output_dir), "chained", build_chained_series(summary)
    )


def export_results_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both indices as sorted, full-precision CSV and read them back for auditing."""
    store = TableStore(spark, output_dir)
    summary = materialize(summarise_baskets(read_table(spark, data_dir, "basket_wide")))
    sort_cols = [*BASKET_KEYS, "year"]

    def export_and_read_back(
        name: str, validated: DataFrame, level_col: str
    ) -> DataFrame:
        valid_rows = accepted(validated).select(*sort_cols, level_col, "yoy")
        export_csv(valid_rows, store.path(f"exports/{name}"), sort_cols)
        exported = read_export(
            spark, store.path(f"exports/{name}"), valid_rows.schema, numbered=True
        )
        return exported.selectExpr(
            f"'{name}' AS export_name",
            *sort_cols,
            "row_no",
            f"{level_col} AS index_level",
            "yoy",
        )

    fixed, chained = run_concurrently(
        spark,
        lambda: export_and_read_back(
            "fixed", build_fixed_series(summary), "index_fixed"
        ),
        lambda: export_and_read_back(
            "chain", build_chained_series(summary), "index_chain"
        ),
    )
    return fixed.unionByName(chained)


def matched_item_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both indices excluding unpriced items and their weights, so the base is always 1."""
    return formulas.compute_matched_indices(read_table(spark, data_dir, "basket_wide"))


def substitution_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chained Laspeyres with Paasche, Fisher and Tornqvist to measure substitution bias."""
    return formulas.compute_superlative_indices(
        read_table(spark, data_dir, "basket_wide")
    )


def base_year_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed-base index for every base year to measure sensitivity to that choice."""
    return compute_indices_by_base_year(read_table(spark, data_dir, "basket_wide"))


def trimmed_mean_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted median and 8% trimmed-mean inflation, which are robust to outliers."""
    return formulas.compute_trimmed_inflation(
        read_table(spark, data_dir, "basket_wide")
    )
