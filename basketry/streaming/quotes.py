"""Streaming jobs for price quotes, which may be duplicated, late or out of order."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from basketry import files
from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.functions.years import all_positive, alias_exprs
from basketry.incremental.change_log import AppendLog, AffectedGroups, UpsertLog
from basketry.operators.quotes import (
    BASKET_ITEM_KEYS,
    IS_VALID_QUOTE,
    observed_month,
    with_month_start,
)
from basketry.operators.screening import first_matching_reason
from basketry.scale.ordered import with_previous
from basketry.scale.scratch import cached, materialize
from basketry.scale.skew import (
    DEFAULT_HOT_ROWS,
    HOT_ROWS_SETTING,
    hint_hash_join_if_small,
    salted_join,
)
from basketry.sources.store import TableStore
from basketry.sources.tables import SCHEMAS
from basketry.streaming.job import StatefulStreamJob, StreamJob

LATE_AFTER_HOURS = 48
JUMP_FACTOR = 2


class QuoteIngest(StatefulStreamJob):
    """Deduplicates quotes, writing valid ones to ``quotes`` and the rest to ``quarantine``."""

    def __init__(self, store: TableStore):
        super().__init__(store)
        schema = SCHEMAS["price_quotes"]
        self.quotes = AppendLog(store, "quotes", schema)
        self.quarantine = AppendLog(store, "quarantine", f"{schema}, status string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = first_matching_reason(
            no_item="item IS NULL",
            bad_price="(price > 0) IS NOT TRUE",
            bad_quantity="(quantity > 0) IS NOT TRUE",
            accepted="true",
        )
        return stream_df.dropDuplicates(["quote_id"]).withColumn("status", status)

    def last_batch_read(self) -> int:
        return self.quarantine.last_version()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.quotes.append(batch_id, batch_df.filter("status = 'accepted'"))
            self.quarantine.append(batch_id, batch_df.filter("status <> 'accepted'"))

    def counts(self) -> DataFrame:
        """Count total and late-arriving quotes by basket, observation month and status."""
        accepted_df = self.quotes.read().withColumn("status", lit("accepted"))
        is_late = f"received_at > observed_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
        return (
            accepted_df.unionByName(self.quarantine.read())
            .groupBy(*BASKET_KEYS, observed_month(), "status")
            .agg(*alias_exprs(n_quotes="count(*)", n_late=f"count_if({is_late})"))
            .transform(with_month_start)
        )


class MonthlyPrices(StatefulStreamJob):
    """Maintains ``monthly_prices``. Late-arriving quotes update their observation month."""

    output_mode = "update"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.prices = UpsertLog(
            store,
            "monthly_prices",
            "basket_id bigint, item string, month_start date, n_quotes bigint, "
            "spending double, unit_price double, last_price double",
            key=[*BASKET_ITEM_KEYS, "month_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        agg_exprs = alias_exprs(
            n_quotes="count(*)",
            spending="sum(price * quantity)",
            unit_price="sum(price * quantity) / sum(quantity)",
            last_price="max_by(price, struct(observed_at, quote_id))",
        )
        return (
            stream_df.filter(IS_VALID_QUOTE)
            .select(*BASKET_ITEM_KEYS, "quote_id", "observed_at", "price", "quantity")
            .dropDuplicates(["quote_id"])
            .groupBy(*BASKET_ITEM_KEYS, observed_month())
            .agg(*agg_exprs)
            .transform(with_month_start)
        )

    def last_batch_read(self) -> int:
        return self.prices.last_version()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.upsert(batch_id, batch_df)


class LiveIndex(StreamJob):
    """Maintains ``live_index``, a base-weighted index of latest prices relative to base prices.

    Each batch appends its latest quote per item and re-aggregates only the affected baskets.
    """

    def __init__(self, store: TableStore, wide_df: DataFrame, base: int = BASE_YEAR):
        super().__init__(store)
        self.base_items = AppendLog(
            store,
            "base_items",
            "basket_id bigint, item string, n_rows bigint, weight double, quantity double",
            group="basket_id",
        )
        self.newest_quotes = AppendLog(
            store,
            "newest_quotes",
            "basket_id bigint, item string, observed_at timestamp_ntz, quote_id bigint, "
            "price double",
            group="basket_id",
            shrink=self._newest,
        )
        self.index = UpsertLog(
            store,
            "live_index",
            "basket_id bigint, n_items bigint, index_live double, covered_share double, "
            "as_of timestamp_ntz",
            key=BASKET_KEYS,
        )
        weight_col = f"weight_{base}"
        price_col = f"price_{base}"
        agg_exprs = alias_exprs(
            n_rows="count(*)",
            weight=f"sum({weight_col})",
            quantity=f"sum({weight_col} / {price_col})",
        )
        base_df = wide_df.filter(
            f"item IS NOT NULL AND {all_positive(weight_col, price_col)}"
        )
        self.base_items.load(base_df.groupBy(*BASKET_ITEM_KEYS).agg(*agg_exprs))

    @staticmethod
    def _newest(quotes_df: DataFrame) -> DataFrame:
        agg_exprs = alias_exprs(newest="max(struct(observed_at, quote_id, price))")
        return (
            quotes_df.groupBy(*BASKET_ITEM_KEYS)
            .agg(*agg_exprs)
            .select(*BASKET_ITEM_KEYS, "newest.*")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("item IS NOT NULL AND price > 0")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes_df = self.newest_quotes.append(batch_id, self._newest(batch_df))
        affected_baskets = AffectedGroups(new_quotes_df, "basket_id")
        items_df, quotes_df = (
            log.read(touched=affected_baskets)
            for log in (self.base_items, self.newest_quotes)
        )
        quoted_weight = "sum(if(price IS NULL, NULL, weight))"
        levels_df = (
            items_df.join(self._newest(quotes_df), list(BASKET_ITEM_KEYS), "left")
            .groupBy(*BASKET_KEYS)
            .agg(
                *alias_exprs(
                    n_items="sum(if(price IS NULL, 0, n_rows))",
                    index_live=f"sum(quantity * price) / {quoted_weight}",
                    covered_share=f"{quoted_weight} / sum(weight)",
                    as_of="max(observed_at)",
                )
            )
        )
        self.index.upsert(batch_id, levels_df.filter("n_items > 0"))


class PriceJumps(StatefulStreamJob):
    """Maintains ``alerts`` for quotes that at least double or halve the outlet's previous price.

    A new quote only affects its own alert status and that of the next quote, so each batch writes
    just those changes. Re-evaluating the next quote may retract an existing alert.
    """

    SERIES = (*BASKET_ITEM_KEYS, "outlet_id")

    def __init__(self, store: TableStore):
        super().__init__(store)
        quote_ddl = (
            "quote_id bigint, basket_id bigint, item string, outlet_id bigint, "
            "observed_at timestamp_ntz, price double"
        )
        alert_ddl = f"{quote_ddl}, previous_quote_id bigint, previous_price double"
        self.history = AppendLog(
            store, "quote_history", f"{quote_ddl}, batch_id bigint", "basket_id"
        )
        self.alerts = UpsertLog(store, "alerts", alert_ddl, key=["quote_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("item IS NOT NULL AND outlet_id IS NOT NULL AND price > 0")
            .select("quote_id", *self.SERIES, "observed_at", "price")
            .dropDuplicates(["quote_id"])
        )

    def last_batch_read(self) -> int:
        return self.history.last_version()

    def _starts(self, new_quotes_df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize the earliest new observation time per series as ``since``.

        Returns that DataFrame and the maximum number of new quotes in any series.
        """
        observation = Observation()
        starts_df = materialize(
            new_quotes_df.groupBy(*self.SERIES)
            .agg(*alias_exprs(since="min(observed_at)", n_quotes="count(*)"))
            .observe(observation, F.max("n_quotes").alias("most"))
            .drop("n_quotes")
        )
        return starts_df, observation.get["most"] or 0

    def _raise_length_bound(self, batch_id: int, max_new_quotes: int) -> float:
        """Add ``max_new_quotes`` to the stored upper bound on series length and return the result.

        The bound only affects plan selection and may be an overestimate: a retried batch is counted
        twice, and the bound is infinite if the control file from earlier batches is missing.
        """
        spark = self.store.spark
        bound_path = self.store.path("series_length_bound.txt")
        previous_bound = (
            float(files.read_control_file(spark, bound_path) or "inf")
            if batch_id
            else 0
        )
        files.write_control_file(
            spark, bound_path, str(previous_bound + max_new_quotes)
        )
        return previous_bound + max_new_quotes

    def _surroundings(
        self, starts_df: DataFrame, history_df: DataFrame, sizing_df: DataFrame
    ) -> DataFrame:
        """Return each series' historical quotes from ``since`` onward, plus the preceding quote."""
        # Quotes before `since` share a null key, so map-side aggregation keeps only the latest.
        group_key = expr("if(observed_at < since, NULL, quote_id)")
        return (
            salted_join(
                history_df,
                hint_hash_join_if_small(starts_df),
                self.SERIES,
                sized_by=sizing_df,
            )
            .groupBy(*self.SERIES, group_key)
            .agg(
                *alias_exprs(
                    quote="max(struct(observed_at, quote_id, price, batch_id))"
                )
            )
            .select(*self.SERIES, "quote.*")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes_df = self.history.append(
            batch_id, batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
        )
        starts_df, max_new_quotes = self._starts(new_quotes_df)
        affected_baskets = AffectedGroups(starts_df, "basket_id") if batch_id else None
        history_df = self.history.read(as_of=batch_id - 1, touched=affected_baskets)
        # Skew detection costs an extra history scan, so skip it until a series could be a hot key.
        skew_threshold = int(
            self.store.spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))
        )
        may_be_skewed = (
            self._raise_length_bound(batch_id, max_new_quotes) >= skew_threshold
        )
        sizing_df = (
            new_quotes_df.unionByName(history_df)
            if may_be_skewed
            else new_quotes_df.limit(0)
        )
        context_df = self._surroundings(starts_df, history_df, sizing_df)
        lagged_df = with_previous(
            new_quotes_df.filter("basket_id IS NOT NULL").unionByName(context_df),
            self.SERIES,
            order=["observed_at", "quote_id"],
            columns=["quote_id", "price", "batch_id"],
            sized_by=sizing_df,
        )
        is_spike = f"price >= {JUMP_FACTOR} * previous_price"
        is_drop = f"{JUMP_FACTOR} * price <= previous_price"
        alert_updates_df = (
            lagged_df.filter(f"{batch_id} IN (batch_id, previous_batch_id)")
            .withColumn("jumps", expr(f"{is_spike} OR {is_drop}"))
            .filter(f"jumps OR batch_id < {batch_id}")
        )
        self.alerts.upsert(batch_id, alert_updates_df, remove_if="NOT jumps")
