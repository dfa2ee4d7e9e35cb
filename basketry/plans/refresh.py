"""Full refresh pipeline: ingest delivered CSVs, overwrite five tables, export three CSV results."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from basketry import files
from basketry.defaults import BASE_YEAR, DELIVERY_KEYS, YEARS
from basketry.functions.years import validate_years, alias_exprs
from basketry.operators.cleaning import apply_lossless_price_cleaning
from basketry.operators.delivery_index import compare_deliveries, summarise_deliveries
from basketry.operators.screening import accepted, get_rejections
from basketry.operators.wide_index import build_chained_series, build_fixed_series
from basketry.scale.skew import salted_join, rebalance_small_scan
from basketry.sources import deliveries
from basketry.sources.csv_files import export_csv, read_export
from basketry.sources.store import TableStore, derive_namespace, run_concurrently
from basketry.sources.tables import get_table_path

__all__ = ["full_refresh", "cleaned_refresh", "refresh_restart"]

STEPS = ("inputs", "screening", "fixed", "chained", "comparison", "exports")
RESULT_TABLES = ("fixed", "chained", "comparison")
TABLES = ("basket", "official", *RESULT_TABLES, "refused")


class RefreshStoppedError(RuntimeError):
    """Raised when a refresh stops after the step named by ``stop_after``."""


@dataclass(frozen=True)
class RefreshSettings:
    """Input and output configuration for a refresh.

    See ``read_deliveries`` for ``input_format``. With ``clean_prices``, currency symbols and
    thousands separators are stripped first; a file is rejected if a price still fails to parse.
    """

    input_location: str
    namespace: str
    output_dir: str
    years: Sequence[int] = YEARS
    base_year: int = BASE_YEAR
    input_format: str = "lines"
    clean_prices: bool = False
    overwrite: bool = False


class RefreshPipeline:
    """Resumable pipeline that refreshes all deliveries at an input location.

    Tables are written to ``OUTPUT/tables`` and registered in the namespace; CSV results are
    written to ``OUTPUT/exports``. Invalid deliveries are recorded in ``refused`` and do not
    block the others.

    Each step reads only what earlier steps persisted and fully overwrites its output. Completed
    steps are checkpointed with a fingerprint of the settings and input files, so an interrupted
    run resumes if nothing has changed and never mixes results from different inputs.
    """

    def __init__(self, spark: SparkSession, settings: RefreshSettings):
        validate_years(settings.years, settings.base_year)
        self.spark, self.settings = spark, settings
        self.lines = rebalance_small_scan(
            deliveries.read_deliveries(
                spark, settings.input_location, settings.input_format
            )
        )
        if settings.clean_prices:
            self.lines = apply_lossless_price_cleaning(self.lines, settings.years)
        self.tables = TableStore(
            spark, f"{settings.output_dir}/tables", settings.namespace
        )
        self.exports = TableStore(spark, f"{settings.output_dir}/exports")
        self._work = TableStore(spark, f"{settings.output_dir}/work")

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the pending steps in order and return their names.

        The first failure aborts the run. ``stop_after`` names a step after which to raise
        :class:`RefreshStoppedError`, to inspect intermediate results or test recovery.
        """
        if stop_after not in (None, *STEPS):
            raise ValueError(f"stop_after must be one of {STEPS}")
        checkpoint_path = self._work.path("progress.txt")
        fingerprint = self._fingerprint()
        saved_fingerprint, *completed_steps = files.read_control_file(
            self.spark, checkpoint_path
        ).split("\n")
        if saved_fingerprint != fingerprint or completed_steps == list(STEPS):
            self._check_overwrite()
            completed_steps = []
            files.write_control_file(self.spark, checkpoint_path, fingerprint)
        step_handlers = {
            "inputs": self._write_inputs,
            "screening": self._write_screening,
            "fixed": self._write_fixed,
            "chained": self._write_chained,
            "comparison": self._write_comparison,
            "exports": self._write_exports,
        }
        pending_steps = list(STEPS[len(completed_steps) :])
        for step in pending_steps:
            step_handlers[step]()
            completed_steps.append(step)
            files.write_control_file(
                self.spark, checkpoint_path, "\n".join([fingerprint, *completed_steps])
            )
            if step == stop_after:
                raise RefreshStoppedError(f"refresh stopped after step {step!r}")
        # Re-register the tables, since an in-memory catalog loses them when a run crashes.
        for name in TABLES:
            self.tables.register(name)
        return pending_steps

    def exported(self, name: str) -> DataFrame:
        """Read one of the three result tables back from its CSV export."""
        return read_export(
            self.spark, self.exports.path(name), self.tables.read(name).schema
        )

    def _fingerprint(self) -> str:
        input_fingerprint = files.fingerprint(self.spark, self.settings.input_location)
        settings = replace(
            self.settings, years=tuple(self.settings.years), overwrite=False
        )
        return hashlib.sha256(repr((settings, input_fingerprint)).encode()).hexdigest()

    def _check_overwrite(self) -> None:
        if self.settings.overwrite:
            return
        existing = [f"table {name}" for name in TABLES if self.tables.exists(name)]
        existing += [
            f"export {name}" for name in RESULT_TABLES if self.exports.exists(name)
        ]
        if existing:
            raise FileExistsError(f"set overwrite to replace {', '.join(existing)}")

    def _write_inputs(self) -> None:
        layouts = (
            deliveries.basket_layout(self.settings.years),
            deliveries.OFFICIAL_LAYOUT,
        )
        parsed = self._work.replace(
            "lines", deliveries.parse_lines(self.lines, *layouts)
        )
        file_summary = self._work.replace("files", deliveries.summarise_files(parsed))

        def select_accepted_rows(layout: deliveries.Layout) -> DataFrame:
            rejected_keys = file_summary.filter(
                f"{layout.kind}_fault IS NOT NULL"
            ).select(*DELIVERY_KEYS)
            return salted_join(
                deliveries.select_parsed_rows(parsed, layout),
                rejected_keys,
                DELIVERY_KEYS,
                "anti",
            )

        self.tables.replace_all(
            **{layout.kind: select_accepted_rows(layout) for layout in layouts}
        )

    def _write_screening(self) -> None:
        summary = summarise_deliveries(
            self._work.read("files"),
            self.tables.read("basket"),
            self.tables.read("official"),
            self.settings.years,
            self.settings.base_year,
        )
        self._work.replace("summary", summary)

    def _write_fixed(self) -> None:
        summary = self._work.read("summary")
        levels = build_fixed_series(summary, self.settings.years, DELIVERY_KEYS)
        self.tables.replace_all(
            fixed=accepted(levels), refused=get_rejections(summary, DELIVERY_KEYS)
        )

    def _write_chained(self) -> None:
        summary = self._work.read("summary")
        levels = build_chained_series(
            summary, self.settings.years, self.settings.base_year, DELIVERY_KEYS
        )
        self.tables.replace("chained", accepted(levels).drop("link"))

    def _write_comparison(self) -> None:
        series = (self.tables.read(name) for name in ("official", "fixed", "chained"))
        self.tables.replace(
            "comparison", compare_deliveries(self._work.read("summary"), *series)
        )

    def _write_exports(self) -> None:
        def export_table(name: str) -> None:
            export_csv(
                self.tables.read(name),
                self.exports.path(name),
                [*DELIVERY_KEYS, "year"],
            )

        run_concurrently(
            self.spark, *(partial(export_table, name) for name in RESULT_TABLES)
        )


def build_stored_lines_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RefreshSettings:
    """Build settings for ``delivery_lines``, with a namespace derived from the output directory."""
    location = TableStore(spark, output_dir).location
    lines_path = get_table_path(data_dir, "delivery_lines")
    return RefreshSettings(
        lines_path, derive_namespace(location), location, overwrite=True
    )


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all deliveries and return the exported comparison with the official series."""
    pipeline = RefreshPipeline(
        spark, build_stored_lines_settings(spark, data_dir, output_dir)
    )
    pipeline.run()
    return pipeline.exported("comparison")


def cleaned_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh with price cleaning enabled, so deliveries are not rejected for currency symbols."""
    settings = build_stored_lines_settings(spark, data_dir, output_dir)
    pipeline = RefreshPipeline(spark, replace(settings, clean_prices=True))
    pipeline.run()
    return pipeline.exported("comparison")


def summarise_published_tables(tables: TableStore, year: int) -> DataFrame:
    """Return each published delivery's row counts in the five tables and metrics for ``year``."""

    def value_for_year_sql(column: str) -> str:
        return f"max(if(year = {year}, {column}, NULL))"

    row_count_sql = "count(*)"
    aggs_by_table = {
        "basket": {"basket_rows": row_count_sql},
        "official": {"official_rows": row_count_sql},
        "fixed": {
            "fixed_rows": row_count_sql,
            "index_fixed": value_for_year_sql("index_fixed"),
            "yoy_fixed": value_for_year_sql("yoy"),
        },
        "chained": {
            "chain_rows": row_count_sql,
            "index_chain": value_for_year_sql("index_chain"),
            "yoy_chain": value_for_year_sql("yoy"),
        },
        "comparison": {"comparison_rows": row_count_sql},
    }
    *other_stats, comparison_stats = (
        tables.read(name).groupBy(*DELIVERY_KEYS).agg(*alias_exprs(**aggs))
        for name, aggs in aggs_by_table.items()
    )
    count_columns = [
        "basket_rows",
        "official_rows",
        "fixed_rows",
        "chain_rows",
        "comparison_rows",
    ]
    return (
        reduce(
            lambda left, right: left.join(right, list(DELIVERY_KEYS), "left"),
            other_stats,
            comparison_stats,
        )
        .fillna(0, count_columns)
        .select(
            *DELIVERY_KEYS,
            *count_columns,
            "index_fixed",
            "yoy_fixed",
            "index_chain",
            "yoy_chain",
        )
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop a refresh after the ``fixed`` step, resume it and summarise its tables."""
    settings = build_stored_lines_settings(spark, data_dir, output_dir)
    try:
        RefreshPipeline(spark, settings).run(stop_after="fixed")
    except RefreshStoppedError as exc:
        logging.getLogger(__name__).warning("%s; starting it again", exc)
    restarted = RefreshPipeline(spark, settings)
    restarted.run()
    return summarise_published_tables(restarted.tables, settings.years[-1])
