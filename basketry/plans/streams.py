"""Backfills that replay a stored feed through a streaming job and return its output table.

The feed is replayed in several batches, with the job restarting between them. Each ``output_dir``
is bound to one backfill: rerunning resumes an interrupted run, and different input is rejected.
To consume a live source instead, pass any streaming DataFrame to the job's ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.store import TableStore
from basketry.sources.tables import read_table, get_table_path
from basketry.streaming.deliveries import DeliveryRefresh
from basketry.streaming.quotes import LiveIndex, MonthlyPrices, PriceJumps, QuoteIngest
from basketry.streaming.replay import RECEIVED_AT_SECONDS, bind_store_to_inputs, replay
from basketry.streaming.revisions import RevisedIndex

__all__ = [
    "stream_delivery_refresh",
    "stream_quote_ingest",
    "stream_monthly_prices",
    "stream_live_index",
    "stream_price_jumps",
    "stream_revised_index",
]


def _open_backfill_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, *input_tables: str
) -> TableStore:
    store = TableStore(spark, output_dir)
    bind_store_to_inputs(
        store, [get_table_path(data_dir, name) for name in input_tables]
    )
    return store


def stream_delivery_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh each delivery as its lines arrive, and return the status of every delivery."""
    job = DeliveryRefresh(
        _open_backfill_store(spark, data_dir, output_dir, "delivery_lines")
    )
    # Lines have no arrival timestamp, so replay them in an arbitrary but deterministic order.
    arrival_expr = "xxhash64(delivery_id, file_kind, line_no)"
    replay(job, read_table(spark, data_dir, "delivery_lines"), arrival_expr)
    return job.status.read().drop("refusal")


def stream_quote_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated quotes, quarantine invalid ones and count by basket, month and status."""
    job = QuoteIngest(_open_backfill_store(spark, data_dir, output_dir, "price_quotes"))
    replay(job, read_table(spark, data_dir, "price_quotes"), RECEIVED_AT_SECONDS)
    return job.counts()


def stream_monthly_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly item prices and spending, including late-arriving quotes."""
    job = MonthlyPrices(
        _open_backfill_store(spark, data_dir, output_dir, "price_quotes")
    )
    replay(job, read_table(spark, data_dir, "price_quotes"), RECEIVED_AT_SECONDS)
    return job.prices.read()


def stream_live_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live fixed-weight index per basket from the latest quote for each item."""
    store = _open_backfill_store(
        spark, data_dir, output_dir, "price_quotes", "basket_wide"
    )
    job = LiveIndex(store, read_table(spark, data_dir, "basket_wide"))
    replay(job, read_table(spark, data_dir, "price_quotes"), RECEIVED_AT_SECONDS)
    return job.index.read()


def stream_price_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when an item's price at an outlet doubles or halves between consecutive quotes."""
    job = PriceJumps(_open_backfill_store(spark, data_dir, output_dir, "price_quotes"))
    replay(job, read_table(spark, data_dir, "price_quotes"), RECEIVED_AT_SECONDS)
    return job.alerts.read()


def stream_revised_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a stream of upserts and deletes to the panel and keep the fixed index up to date."""
    store = _open_backfill_store(
        spark, data_dir, output_dir, "panel_revisions", "basket_panel"
    )
    job = RevisedIndex(store, read_table(spark, data_dir, "basket_panel"))
    replay(job, read_table(spark, data_dir, "panel_revisions"), RECEIVED_AT_SECONDS)
    return job.index.read()
