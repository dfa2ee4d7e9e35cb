"""Incremental updates to stored chained indices: applying revisions and adding new years."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketry.defaults import BASKET_KEYS
from basketry.incremental.change_log import UpsertLog
from basketry.incremental.revised_panel import RevisedPanel
from basketry.operators.panel_index import compute_chained_levels
from basketry.operators.screening import accepted, get_rejections
from basketry.operators.wide_index import extend_chain
from basketry.scale.scratch import materialize
from basketry.sources.store import TableStore, run_concurrently


class StoredChainedIndex:
    """A stored panel and its chained index, kept in sync as revisions are applied."""

    def __init__(self, store: TableStore, panel_df: DataFrame):
        """Open the stored tables, or build them from ``panel_df`` if they do not exist."""
        self.panel = RevisedPanel(store)
        self.index = UpsertLog(
            store,
            "chained_index",
            "basket_id bigint, year bigint, link double, index_chain double, yoy double",
            key=BASKET_KEYS,
        )
        self.panel.initialise(panel_df)
        if self.index.last_version() < 0:
            self.index.upsert(0, accepted(compute_chained_levels(self.panel.cells())))

    def update(self, revisions_df: DataFrame) -> DataFrame:
        """Merge a revision feed, recompute the affected baskets and return their keys.

        Idempotent: rerunning a completed or interrupted update produces the same rows.
        """
        affected_df = self.panel.merge(revisions_df)
        levels_df = accepted(compute_chained_levels(self.panel.cells(affected_df)))
        self.index.upsert(
            self.index.last_version() + 1, levels_df, replacing=affected_df
        )
        return affected_df


def add_year(store: TableStore, name: str, wide_df: DataFrame, year: int) -> None:
    """Add ``year`` to a chained index table that is partitioned by year.

    Reads only the previous year's partition and writes only the partition for ``year``, so a rerun
    overwrites it. Baskets whose new link is rejected are written to ``NAME_refused_YEAR``.
    """
    previous_year_df = store.read(name).filter(col("year") == year - 1)
    extended_df = materialize(extend_chain(previous_year_df, wide_df, year))
    run_concurrently(
        store.spark,
        lambda: store.replace_partition(name, accepted(extended_df), "year", year),
        lambda: store.replace(f"{name}_refused_{year}", get_rejections(extended_df)),
    )
