"""A stored long-format panel that supports incremental revisions."""

from pyspark.sql import DataFrame

from basketry.defaults import BASKET_KEYS
from basketry.incremental.change_log import AppendLog, AffectedGroups
from basketry.operators.revisions import (
    apply_revisions,
    build_revised_cells,
    winning_revisions,
)
from basketry.sources.store import TableStore
from basketry.sources.tables import SCHEMAS

_LATEST_REVISIONS_SCHEMA = (
    "basket_id bigint, item string, year bigint, revised_at timestamp_ntz, revision_id bigint, "
    "is_delete boolean, category string, price double, weight double"
)


class RevisedPanel:
    """The original panel plus a log of the latest revisions from each merged feed.

    A merge writes only the feed, regardless of panel size. Deletes are kept as timestamped
    tombstones, so a late-arriving older revision cannot undo them. Merges are idempotent, and a
    feed can be split into batches and merged in any order with the same result.
    """

    def __init__(self, store: TableStore, name: str = "panel"):
        self._original = AppendLog(
            store, f"{name}/original", SCHEMAS["basket_panel"], "basket_id"
        )
        self._revisions = AppendLog(
            store,
            f"{name}/revisions",
            _LATEST_REVISIONS_SCHEMA,
            "basket_id",
            shrink=winning_revisions,
        )

    def initialise(self, panel_df: DataFrame) -> None:
        """Write the original panel, unless one is already stored."""
        self._original.load(panel_df)

    def merge(self, revisions_df: DataFrame, version: int | None = None) -> DataFrame:
        """Atomically merge a revision feed and return the keys of the affected baskets."""
        if version is None:
            version = self._revisions.last_version() + 1
        committed_df = self._revisions.append(version, winning_revisions(revisions_df))
        return committed_df.select(*BASKET_KEYS).distinct()

    def read(self) -> DataFrame:
        """Return the panel with all revisions applied."""
        return apply_revisions(self._original.read(), self._revisions.read())

    def cells(self, baskets_df: DataFrame | None = None) -> DataFrame:
        """Return the revised cells for index computation, optionally filtered to ``baskets_df``."""
        affected_groups = (
            None if baskets_df is None else AffectedGroups(baskets_df, "basket_id")
        )
        input_dfs = (
            log.read(touched=affected_groups)
            for log in (self._original, self._revisions)
        )
        return build_revised_cells(*input_dfs)
