"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from basketry.defaults import YEARS
from basketry.functions.years import measure_columns

SCHEMAS = {
    "delivery_lines": "delivery_id bigint, file_kind string, line_no bigint, line_text string",
    "report_lines": "report_id bigint, edition bigint, line_no bigint, line_text string",
    "basket_wide": "basket_id bigint, item string, category string, "
    + ", ".join(f"{column} double" for column in measure_columns(YEARS)),
    "basket_panel": (
        "basket_id bigint, item string, category string, year bigint, price double, weight double"
    ),
    "baskets": "basket_id bigint, cohort string, area string, series_id bigint, households bigint",
    "official_yearly": "series_id bigint, year bigint, official_index double, yoy double",
    "official_monthly": "series_id bigint, year bigint, month_no bigint, official_index double",
    "price_quotes": (
        "quote_id bigint, basket_id bigint, item string, outlet_id bigint, "
        "observed_at timestamp_ntz, received_at timestamp_ntz, price double, quantity double, "
        "on_promo boolean, is_error boolean"
    ),
    "panel_revisions": (
        "revision_id bigint, basket_id bigint, item string, year bigint, is_delete boolean, "
        "category string, price double, weight double, "
        "revised_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "item_catalog": (
        "item string, description string, brand string, pack_size double, grade bigint, "
        "entered_on date, replaced_by string, category string"
    ),
    "category_tree": "category string, parent string, official_weight double",
    "lineitem": (
        "l_partkey bigint, l_quantity double, l_extendedprice double, l_shipdate timestamp_ntz"
    ),
    "part": "p_partkey bigint, p_brand string, p_type string",
    "orders": "o_totalprice double, o_orderdate timestamp_ntz",
}
SCHEMAS["replacement_panel"] = SCHEMAS["basket_panel"]


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
