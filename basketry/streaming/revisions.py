"""Streaming job that updates a fixed-base index from panel revisions."""

from pyspark.sql import DataFrame

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.incremental.change_log import UpsertLog
from basketry.incremental.revised_panel import RevisedPanel
from basketry.operators.panel_index import compute_fixed_levels
from basketry.operators.screening import accepted
from basketry.sources.store import TableStore
from basketry.streaming.job import StreamJob


class RevisedIndex(StreamJob):
    """Incrementally update ``panel`` and ``fixed_index``, recomputing only the revised baskets.

    Index version 0 is computed from the initial panel, and batch n writes version n + 1.
    """

    def __init__(self, store: TableStore, panel: DataFrame, base: int = BASE_YEAR):
        super().__init__(store)
        self.base = base
        self.panel = RevisedPanel(store)
        self.index = UpsertLog(
            store,
            "fixed_index",
            "basket_id bigint, year bigint, n_rows bigint, n_revised bigint, index_fixed double",
            key=BASKET_KEYS,
        )
        if self.index.last_version() < 0:
            self.panel.initialise(panel)
            self.index.upsert(0, self._levels())

    def _levels(self, baskets: DataFrame | None = None) -> DataFrame:
        cells = self.panel.cells(baskets)
        return accepted(
            compute_fixed_levels(cells, self.base, counts=["n_rows", "n_revised"])
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        revised_baskets = self.panel.merge(batch, batch_id)
        self.index.upsert(
            batch_id + 1, self._levels(revised_baskets), replacing=revised_baskets
        )
