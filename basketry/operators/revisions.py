"""Apply a revision feed (upserts and deletes) to a long panel.

The latest revision per key is applied, with ties broken by the higher id. It is selected with a
max aggregate, so the result is unaffected by ordering, batching or replay of the feed.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketry.defaults import BASE_YEAR, BASKET_KEYS
from basketry.functions.years import alias_exprs, stack
from basketry.operators.panel_index import compute_fixed_levels
from basketry.scale.skew import repartition_by_group, get_partition_keys, salted_join

PANEL_KEYS = (*BASKET_KEYS, "item", "year")


def winning_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key. Deletes remain as tombstones to supersede older ones."""
    latest_expr = (
        "max(struct(revised_at, revision_id, is_delete, category, price, weight))"
    )
    return (
        revisions.groupBy(*PANEL_KEYS)
        .agg(*alias_exprs(winner=latest_expr))
        .select(*PANEL_KEYS, "winner.*")
    )


def apply_revisions(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the panel. ``revision_id`` is null on unrevised rows."""
    columns = [*PANEL_KEYS, "category", "price", "weight"]
    revised_keys = revisions.select(*PANEL_KEYS).distinct()
    unrevised = salted_join(panel.select(*columns), revised_keys, PANEL_KEYS, "anti")
    upserts = (
        winning_revisions(revisions)
        .filter("NOT is_delete")
        .select(*columns, "revision_id")
    )
    return unrevised.unionByName(upserts, allowMissingColumns=True)


def _cell_keys(df: DataFrame) -> list[str]:
    return [*get_partition_keys(df, *BASKET_KEYS, "item"), "year"]


def _with_latest_revisions(
    panel: DataFrame, revisions: DataFrame, **known: str
) -> DataFrame:
    """Aggregate the panel per key and add the latest revision matching each ``known`` condition.

    The panel and the feed share a single shuffle, which the index computation needs anyway.
    """
    latest_expr = "max(struct(revised_at, revision_id, is_delete, price, weight))"
    panel_filter = "FILTER (WHERE revision_id IS NULL)"
    combined = panel.unionByName(revisions, allowMissingColumns=True)
    partitioned = repartition_by_group(combined, BASKET_KEYS, member="item")
    return partitioned.groupBy(*_cell_keys(partitioned)).agg(
        *alias_exprs(
            n_rows=f"count(*) {panel_filter}",
            price=f"max(price) {panel_filter}",
            weight=f"sum(weight) {panel_filter}",
            **{
                name: f"{latest_expr} FILTER (WHERE {condition})"
                for name, condition in known.items()
            },
        )
    )


def _revised_cell_exprs(revision_column: str) -> dict[str, str]:
    return {
        "n_rows": f"if({revision_column} IS NULL, n_rows, if({revision_column}.is_delete, 0, 1))",
        "n_revised": f"if({revision_column} IS NULL, 0L, 1L)",
        "price": f"if({revision_column} IS NULL, price, {revision_column}.price)",
        "weight": f"if({revision_column} IS NULL, weight, {revision_column}.weight)",
    }


def build_revised_cells(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the revised item-year rows that the index operators expect, with ``n_revised``."""
    item_years = _with_latest_revisions(
        panel, revisions, winner="revision_id IS NOT NULL"
    )
    return item_years.select(
        *_cell_keys(item_years), *alias_exprs(**_revised_cell_exprs("winner"))
    ).filter("n_rows > 0")


def compute_fixed_index_vintages(
    panel: DataFrame,
    revisions: DataFrame,
    dates: Sequence[datetime.date],
    base: int = BASE_YEAR,
) -> DataFrame:
    """Compute the fixed-base index as of each date and its change from the previous vintage.

    Each vintage uses the revisions received before its date. Rows are exploded by date only after
    the shuffle, so extra dates do not increase the amount of panel data shuffled.
    """
    dates = sorted(dates)
    as_of_conditions = {
        f"known_{i}": f"received_at < TIMESTAMP_NTZ '{date}'"
        for i, date in enumerate(dates)
    }
    stacked_vintages = stack(
        {
            "vintage": str(i),
            "as_of": f"DATE '{date}'",
            **_revised_cell_exprs(f"known_{i}"),
        }
        for i, date in enumerate(dates)
    )
    item_years = _with_latest_revisions(panel, revisions, **as_of_conditions)
    snapshots = item_years.select(*_cell_keys(item_years), stacked_vintages).filter(
        "n_rows > 0"
    )
    levels = compute_fixed_levels(
        snapshots, base, [*BASKET_KEYS, "vintage", "as_of"]
    ).filter("refusal IS NULL")
    prior_vintage_window = (
        Window.partitionBy(*BASKET_KEYS, "year").orderBy("vintage").rangeBetween(-1, -1)
    )
    level_change = col("index_fixed") - F.max("index_fixed").over(prior_vintage_window)
    return levels.select(
        "as_of", *BASKET_KEYS, "year", "index_fixed", level_change.alias("level_change")
    )
