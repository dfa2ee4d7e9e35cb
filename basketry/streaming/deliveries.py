"""Incrementally refresh delivery results from a stream of lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from basketry.defaults import BASE_YEAR, DELIVERY_KEYS, LEVEL_COLUMNS, YEARS
from basketry.incremental.change_log import AppendLog, AffectedGroups, UpsertLog
from basketry.operators.delivery_index import compare_deliveries, summarise_deliveries
from basketry.operators.screening import first_matching_reason
from basketry.operators.wide_index import build_combined_series
from basketry.scale.scratch import materialize
from basketry.sources.deliveries import (
    OFFICIAL_LAYOUT,
    basket_layout,
    parse_lines,
    select_parsed_rows,
    summarise_files,
)
from basketry.sources.store import TableStore
from basketry.streaming.job import StreamJob


class DeliveryRefresh(StreamJob):
    """Maintains ``status`` and ``comparison``, recomputing only deliveries with new lines.

    Each line is validated and parsed once, on arrival. A delivery is ``waiting`` until both files
    have at least one line, then ``published`` or ``refused``. Later lines can change either status.
    """

    def __init__(
        self, store: TableStore, years: Sequence[int] = YEARS, base: int = BASE_YEAR
    ):
        super().__init__(store)
        self.years, self.base = years, base
        self.layouts = (basket_layout(years), OFFICIAL_LAYOUT)
        levels_ddl = ", ".join(f"{level} double" for level in LEVEL_COLUMNS)
        cells_ddl = ", ".join(
            " ".join(field) for layout in self.layouts for field in layout.columns
        )
        self.lines = AppendLog(
            store,
            "lines",
            "delivery_id bigint, file_kind string, line_no bigint, "
            f"reason string, data_of string, {cells_ddl}",
            group="delivery_id",
        )
        self.comparison = UpsertLog(
            store,
            "comparison",
            f"delivery_id bigint, year bigint, {levels_ddl}, diff_fixed double, diff_chain double",
            key=DELIVERY_KEYS,
        )
        self.status = UpsertLog(
            store,
            "status",
            f"delivery_id bigint, status string, n_lines bigint, {levels_ddl}, refusal string",
            key=DELIVERY_KEYS,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df, *self.layouts)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_deliveries = AffectedGroups(
            self.lines.append(batch_id, batch_df), "delivery_id"
        )
        lines = self.lines.read(touched=affected_deliveries)
        basket_df, official_df = (
            select_parsed_rows(lines, layout) for layout in self.layouts
        )
        summary_df = materialize(
            summarise_deliveries(
                summarise_files(lines), basket_df, official_df, self.years, self.base
            )
        )
        levels_df = build_combined_series(
            summary_df, self.years, self.base, DELIVERY_KEYS
        )
        comparison_df = self.comparison.upsert(
            batch_id,
            compare_deliveries(summary_df, official_df, levels_df),
            replacing=summary_df,
        )
        status = first_matching_reason(
            waiting="basket_fault LIKE 'missing%' OR official_fault LIKE 'missing%'",
            refused="refusal IS NOT NULL",
            published="true",
        )
        final_year_df = comparison_df.filter(f"year = {self.years[-1]}")
        self.status.upsert(
            batch_id,
            summary_df.withColumn("status", status).join(
                final_year_df, list(DELIVERY_KEYS), "left"
            ),
        )
