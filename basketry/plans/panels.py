"""Jobs for long-format panels: reshaping, weight shares, price relatives and indices."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import BASKET_KEYS
from basketry.operators import panel_index, relatives
from basketry.operators.reshape import to_long, to_wide
from basketry.operators.screening import get_rejections
from basketry.operators.weights import with_shares
from basketry.plans.common import publish_with_rejections
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join
from basketry.sources.csv_files import export_csv_per_group
from basketry.sources.deliveries import basket_layout
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table

__all__ = [
    "unpivot_basket",
    "panel_to_wide",
    "period_weight_shares",
    "base_relatives",
    "period_relatives",
    "panel_fixed_index",
    "panel_chained_index",
]


def unpivot_basket(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot wide-format baskets into the ``panel`` table, with one row per item and year."""
    wide = read_table(spark, data_dir, "basket_wide")
    return TableStore(spark, output_dir).replace("panel", to_long(wide))


def panel_to_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot panels to wide format and export them as CSV, one directory per basket.

    Baskets with duplicate rows for an item and year are excluded and recorded in ``wide_refused``.
    """
    store = TableStore(spark, output_dir)
    pivoted = materialize(to_wide(read_table(spark, data_dir, "basket_panel")))
    rejected = store.replace("wide_refused", get_rejections(pivoted))
    wide = salted_join(pivoted.drop("refusal"), rejected, BASKET_KEYS, "anti")
    export_csv_per_group(
        wide, store.path("exports/wide"), *BASKET_KEYS, "item", basket_layout().names
    )
    return wide


def period_weight_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's share of the total weight for its basket and year."""
    columns = [*BASKET_KEYS, "item", "year", "weight"]
    panel = read_table(spark, data_dir, "basket_panel").select(*columns)
    return with_shares(panel).select(*columns, "share")


def base_relatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute fixed-base index terms: price relatives to the base year, with base-year shares.

    Baskets that fail fixed-base index validation are recorded in ``base_relatives_refused``.
    """
    panel = read_table(spark, data_dir, "basket_panel")
    store = TableStore(spark, output_dir)
    rejected = store.replace(
        "base_relatives_refused", relatives.find_base_rejections(panel)
    )
    return relatives.compute_fixed_terms(panel, rejected)


def period_relatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute chain link terms: year-over-year price relatives, with prior-year shares.

    Baskets with a duplicate item or a price that rises from zero are recorded in
    ``period_relatives_refused``.
    """
    panel = read_table(spark, data_dir, "basket_panel")
    store = TableStore(spark, output_dir)
    rejected = store.replace(
        "period_relatives_refused", relatives.find_prior_rejections(panel)
    )
    return relatives.compute_link_terms(panel, rejected)


def panel_fixed_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fixed-base index for unbalanced panels, which may start before the base year.

    Overwrites the ``panel_fixed`` and ``panel_fixed_refused`` tables.
    """
    validated = panel_index.fixed_index(read_table(spark, data_dir, "basket_panel"))
    return publish_with_rejections(
        TableStore(spark, output_dir), "panel_fixed", validated
    )


def panel_chained_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the chained index for panels that may be missing items or entire years.

    Overwrites the ``panel_chained`` and ``panel_chained_refused`` tables.
    """
    validated = panel_index.chained_index(read_table(spark, data_dir, "basket_panel"))
    return publish_with_rejections(
        TableStore(spark, output_dir), "panel_chained", validated
    )
