"""Jobs that validate, clean and load delivered CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.cleaning import clean_price_lines
from basketry.scale.scratch import materialize
from basketry.scale.skew import rebalance_small_scan
from basketry.sources import deliveries
from basketry.sources.csv_files import export_csv_per_group
from basketry.sources.store import TableStore
from basketry.sources.tables import read_table

__all__ = ["load_basket_csv", "load_official_csv", "delivery_rejects", "clean_prices"]


def _validate_and_load(
    store: TableStore, lines: DataFrame, layout: deliveries.Layout
) -> DataFrame:
    """Validate every field in one pass, then cast and load the valid files in a second pass."""
    validated = deliveries.validate_lines(
        lines.filter(f"file_kind = '{layout.kind}'"), layout
    )
    rejected = store.replace(
        f"{layout.kind}_refused", deliveries.get_rejected_files(validated)
    )
    return store.replace(layout.kind, deliveries.load_accepted(lines, layout, rejected))


def load_basket_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered basket files into the typed table ``basket``.

    A file with any invalid line is rejected entirely and recorded in ``basket_refused``.
    """
    lines = read_table(spark, data_dir, "delivery_lines")
    return _validate_and_load(
        TableStore(spark, output_dir), lines, deliveries.basket_layout()
    )


def load_official_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered official files into the typed table ``official``.

    A file with any invalid line is rejected entirely and recorded in ``official_refused``.
    """
    lines = read_table(spark, data_dir, "delivery_lines")
    return _validate_and_load(
        TableStore(spark, output_dir), lines, deliveries.OFFICIAL_LAYOUT
    )


def delivery_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record every missing file and invalid line in ``quarantine`` for data providers to fix."""
    lines = read_table(spark, data_dir, "delivery_lines")
    return TableStore(spark, output_dir).replace(
        "quarantine", deliveries.find_load_errors(lines)
    )


def clean_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strip currency symbols and thousands separators from delivered prices.

    The ``cleaned`` export has one directory per delivery, in the basket loader's CSV format.
    Malformed lines are written to ``set_aside_lines``. Returns the cleaned prices as numbers.
    """
    store = TableStore(spark, output_dir)
    lines = read_table(spark, data_dir, "delivery_lines")
    parsed = materialize(clean_price_lines(rebalance_small_scan(lines)))
    store.replace(
        "set_aside_lines", parsed.filter("n_unreadable IS NULL").select(*lines.columns)
    )
    cleaned = parsed.filter("n_unreadable IS NOT NULL")
    layout = deliveries.basket_layout().as_text()
    parse_fields = partial(
        deliveries.typed_rows, layout=layout, keep=["delivery_id", "line_no"]
    )
    export_csv_per_group(
        cleaned,
        store.path("exports/cleaned"),
        "delivery_id",
        "line_no",
        layout.names,
        parse_fields,
    )
    return cleaned.drop("file_kind", "line_text")
