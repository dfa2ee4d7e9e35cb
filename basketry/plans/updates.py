"""Jobs that incrementally update stored panels and indices."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry.defaults import BASKET_KEYS, YEARS
from basketry.incremental.chained import StoredChainedIndex, add_year
from basketry.incremental.revised_panel import RevisedPanel
from basketry.operators.revisions import compute_fixed_index_vintages
from basketry.operators.screening import accepted
from basketry.operators.wide_index import build_chained_series, summarise_baskets
from basketry.sources.store import TableStore, run_concurrently
from basketry.sources.tables import read_table, read_tables

__all__ = [
    "merge_panel_revisions",
    "incremental_index_update",
    "append_new_year",
    "index_vintages",
]

VINTAGE_DATES = (
    datetime.date(2026, 1, 1),
    datetime.date(2026, 4, 1),
    datetime.date(2026, 7, 1),
    datetime.date(2026, 10, 1),
    datetime.date(2027, 1, 1),
)


def merge_panel_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a revision feed of inserts, updates and deletes into the stored panel."""
    base_panel, revisions = read_tables(
        spark, data_dir, "basket_panel", "panel_revisions"
    )
    panel = RevisedPanel(TableStore(spark, output_dir))
    run_concurrently(
        spark, lambda: panel.initialise(base_panel), lambda: panel.merge(revisions)
    )
    return panel.read()


def incremental_index_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored chained indices for revised baskets only; return levels before and after."""
    base_panel, revisions = read_tables(
        spark, data_dir, "basket_panel", "panel_revisions"
    )
    chained = StoredChainedIndex(TableStore(spark, output_dir), base_panel)
    revised = chained.update(revisions).withColumn("revised", lit(True))
    keys = [*BASKET_KEYS, "year"]
    before = chained.index.read(as_of=0).selectExpr(
        *keys, "index_chain AS index_before"
    )
    after = chained.index.read().selectExpr(*keys, "index_chain AS index_after")
    return (
        before.join(after, keys, "full")
        .join(revised, list(BASKET_KEYS), "left")
        .fillna(False)
    )


def append_new_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store chained indices for all but the latest year, then append that year incrementally."""
    store = TableStore(spark, output_dir)
    wide_df = read_table(spark, data_dir, "basket_wide")
    *prior_years, new_year = YEARS
    levels = accepted(
        build_chained_series(summarise_baskets(wide_df, prior_years), prior_years)
    ).drop("link")
    store.replace("chained_by_year", levels, partition_by=["year"])
    add_year(store, "chained_by_year", wide_df, new_year)
    return store.read("chained_by_year").selectExpr(
        *levels.columns, f"year = {new_year} appended"
    )


def index_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed index as of each quarter start, with the change from the prior vintage."""
    panel, revisions = read_tables(spark, data_dir, "basket_panel", "panel_revisions")
    return compute_fixed_index_vintages(panel, revisions, VINTAGE_DATES)
