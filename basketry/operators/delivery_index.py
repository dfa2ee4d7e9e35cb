"""Validate loaded deliveries for release and compare accepted ones with their official series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from basketry.defaults import DELIVERY_KEYS
from basketry.functions.years import alias_exprs
from basketry.operators.comparison import check_base_level, level_gaps
from basketry.operators.screening import first_matching_reason, get_rejections
from basketry.operators.series import align_series
from basketry.operators.wide_index import summarise_baskets
from basketry.scale.skew import salted_join


def summarise_deliveries(
    files: DataFrame,
    basket: DataFrame,
    official: DataFrame,
    years: Sequence[int],
    base: int,
) -> DataFrame:
    """Summarise each delivery's basket, with ``n_lines`` and any rejection reason in ``refusal``.

    Validation is all-or-nothing: an error in either file, or the rejection of either index,
    rejects both indices. A basket file with no data rows is not an error.
    """
    year_error = first_matching_reason(
        null_official_year="year IS NULL", repeated_official_year="count > 1"
    )
    official_years = (
        official.groupBy(*DELIVERY_KEYS, "year")
        .count()
        .withColumn("refusal", year_error)
    )
    rejection_reason = coalesce(
        "basket_fault", "official_fault", "reason", "fixed_refusal", "chain_refusal"
    )
    return (
        files.join(
            summarise_baskets(basket, years, base, DELIVERY_KEYS),
            list(DELIVERY_KEYS),
            "left",
        )
        .join(
            get_rejections(official_years, DELIVERY_KEYS), list(DELIVERY_KEYS), "left"
        )
        .withColumns(
            {
                column: rejection_reason
                for column in ("refusal", "fixed_refusal", "chain_refusal")
            }
        )
        .drop("reason")
    )


def compare_deliveries(
    summary: DataFrame, official: DataFrame, *indices: DataFrame
) -> DataFrame:
    """Align accepted deliveries' ``indices`` with their official series and add the level gaps."""
    rejected_keys = summary.filter("refusal IS NOT NULL").select(*DELIVERY_KEYS)
    valid_official = salted_join(official, rejected_keys, DELIVERY_KEYS, "anti")
    return level_gaps(align_series(*indices, valid_official, by=DELIVERY_KEYS))


def run_release_checks(
    basket: DataFrame,
    comparison: DataFrame,
    rejections: DataFrame,
    years: Sequence[int],
    base: int,
) -> DataFrame:
    """Return each delivery's ``status`` (released, held or refused), check results and ``reasons``.

    ``weights_ok`` requires a positive weight in every year and no negative weights. ``base_ok``
    requires all three levels to be 1 in the base year. ``n_missing_prices`` is informational only.
    """
    weight_checks = (
        f"min(weight_{year}) >= 0 AND max(weight_{year}) > 0" for year in years
    )
    basket_metrics = alias_exprs(
        weights_ok=" AND ".join(weight_checks),
        n_missing_prices=" + ".join(
            f"count_if(price_{year} IS NULL)" for year in years
        ),
    )
    base_checks = check_base_level(comparison, base, DELIVERY_KEYS).groupBy(
        *DELIVERY_KEYS
    )
    failure_reasons = "array(if(weights_ok, NULL, 'bad_weights'), if(base_ok, NULL, 'base_level_not_one'))"
    check_results = (
        base_checks.agg(*alias_exprs(base_ok="bool_and(ok)"))
        .join(
            basket.groupBy(*DELIVERY_KEYS).agg(*basket_metrics),
            list(DELIVERY_KEYS),
            "left",
        )
        .fillna({"weights_ok": False, "n_missing_prices": 0})
        .selectExpr(
            *DELIVERY_KEYS,
            "if(weights_ok AND base_ok, 'released', 'held') AS status",
            "weights_ok",
            "base_ok",
            "n_missing_prices",
            f"array_compact({failure_reasons}) AS reasons",
        )
    )
    rejected_results = rejections.selectExpr(
        *DELIVERY_KEYS, "'refused' AS status", "array(reason) AS reasons"
    )
    return check_results.unionByName(rejected_results, allowMissingColumns=True)
