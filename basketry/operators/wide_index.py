"""Fixed-base and chained Laspeyres indices for wide-format baskets.

All weight shares in a basket have the same denominator, so an index level is the sum of weighted
relatives divided by the sum of weights. Both come from one aggregation with a map-side combine:
row-level prices and weights are never shuffled, and a large basket costs no more per row than a
small one. Only item names are shuffled, to detect duplicates.

Terms with a missing price are skipped but their weight stays in the denominator, which lowers the
level. :func:`basketry.operators.formulas.compute_matched_indices` excludes that weight instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from basketry.defaults import BASE_YEAR, BASKET_KEYS, YEARS
from basketry.functions.years import (
    validate_years,
    alias_exprs,
    build_year_columns,
    stack,
    stack_years,
)
from basketry.operators.screening import first_matching_reason

_NULL_DOUBLE = "double(NULL)"


def laspeyres(year: int, weight_year: int) -> str:
    """Build the SQL aggregate for the Laspeyres index of ``year`` relative to ``weight_year``."""
    term = f"weight_{weight_year} * try_divide(price_{year}, price_{weight_year})"
    return f"try_divide(sum(if(item IS NULL, NULL, {term})), sum(weight_{weight_year}))"


def _any_item_expr(condition: str) -> str:
    return f"count_if(item IS NOT NULL AND ({condition})) > 0"


def append_duplicate_markers(
    wide: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Append a marker row per duplicated item, so one aggregation can also detect duplicates.

    Marker rows are null except for ``by`` and ``extra_rows``, the item's row count minus one.
    """
    markers = (
        wide.filter("item IS NOT NULL")
        .groupBy(*by, "item")
        .count()
        .filter("count > 1")
        .selectExpr(*by, "count - 1 AS extra_rows")
    )
    return wide.unionByName(markers, allowMissingColumns=True)


def summarise_baskets(
    wide: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Aggregate each basket to one row with the inputs for the fixed-base and chained indices.

    The columns are ``n_items``, ``fixed_YYYY`` for every year, ``link_YYYY`` for years after the
    base, and each index's rejection reason in ``fixed_refusal`` and ``chain_refusal``.
    """
    validate_years(years, base)
    link_years = [year for year in years if year > base]
    zero_prior_conditions = [
        f"price_{year - 1} = 0 AND price_{year} IS NOT NULL" for year in link_years
    ]
    nonpositive_link_conditions = [f"link_{year} <= 0" for year in link_years]
    aggregated = (
        append_duplicate_markers(wide, by)
        .groupBy(*by)
        .agg(
            *alias_exprs(
                n_items="count(item)",
                repeated="count(extra_rows) > 0",
                zero_base=_any_item_expr(f"price_{base} = 0"),
                zero_prior=_any_item_expr(
                    " OR ".join(zero_prior_conditions) or "false"
                ),
            ),
            *build_year_columns(
                years, lambda year: {f"fixed_{year}": laspeyres(year, base)}
            ),
            *build_year_columns(
                link_years, lambda year: {f"link_{year}": laspeyres(year, year - 1)}
            ),
        )
    )
    return aggregated.withColumns(
        {
            "fixed_refusal": first_matching_reason(
                repeated_item="repeated", zero_base_price="zero_base"
            ),
            "chain_refusal": first_matching_reason(
                repeated_item="repeated",
                zero_prior_price="zero_prior",
                nonpositive_link=" OR ".join(nonpositive_link_conditions) or "false",
            ),
        }
    ).drop("repeated", "zero_base", "zero_prior")


def _fixed_index_exprs(
    year: int, first_year: int, growth_column: str = "yoy"
) -> dict[str, str]:
    growth = (
        f"try_divide(fixed_{year}, fixed_{year - 1}) - 1"
        if year > first_year
        else _NULL_DOUBLE
    )
    return {"index_fixed": f"fixed_{year}", growth_column: growth}


def _chained_index_exprs(
    year: int, base: int, growth_column: str = "yoy"
) -> dict[str, str]:
    if year <= base:
        level = "1D" if year == base else _NULL_DOUBLE
        return {"link": level, "index_chain": level, growth_column: _NULL_DOUBLE}
    link_exprs = [
        f"coalesce(link_{link_year}, 1D)" for link_year in range(base + 1, year + 1)
    ]
    level = " * ".join(link_exprs)
    growth = f"{link_exprs[-1]} - 1"
    return {"link": f"link_{year}", "index_chain": level, growth_column: growth}


def build_fixed_series(
    summary: DataFrame, years: Sequence[int] = YEARS, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Return screened ``year, index_fixed, yoy`` for summarised baskets with at least one item."""
    return summary.filter("n_items > 0").select(
        *by,
        stack_years(years, lambda year: _fixed_index_exprs(year, years[0])),
        col("fixed_refusal").alias("refusal"),
    )


def build_chained_series(
    summary: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Return screened ``year, link, index_chain, yoy`` for summarised baskets from ``base`` on.

    A null link carries the level forward. A basket with no items gets only a base-year row.
    """
    stacked_years = stack_years(
        range(base, years[-1] + 1), lambda year: _chained_index_exprs(year, base)
    )
    return (
        summary.select(
            *by, "n_items", stacked_years, col("chain_refusal").alias("refusal")
        )
        .filter(f"n_items > 0 OR year = {base}")
        .drop("n_items")
    )


def build_combined_series(
    summary: DataFrame,
    years: Sequence[int] = YEARS,
    base: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Return fixed-base and chained levels and growth rates for baskets both indices accept."""

    def build_index_exprs(year: int) -> dict[str, str]:
        return _fixed_index_exprs(year, years[0], "yoy_fixed") | _chained_index_exprs(
            year, base, "yoy_chain"
        )

    return (
        summary.filter("fixed_refusal IS NULL AND chain_refusal IS NULL")
        .select(*by, "n_items", stack_years(years, build_index_exprs))
        .filter(f"n_items > 0 OR year = {base}")
        .drop("n_items", "link")
    )


def compute_indices_by_base_year(
    wide: DataFrame,
    years: Sequence[int] = YEARS,
    reference_year: int = BASE_YEAR,
    by: Sequence[str] = BASKET_KEYS,
) -> DataFrame:
    """Compute the fixed-base index for every base year, also rebased to 1 in ``reference_year``.

    Baskets with duplicate items are dropped. A zero price drops only the base year it occurs in.
    """
    validate_years(years, reference_year)

    def build_agg_exprs(base: int) -> dict[str, str]:
        level_exprs = {f"level_{base}_{year}": laspeyres(year, base) for year in years}
        return {f"zero_{base}": _any_item_expr(f"price_{base} = 0"), **level_exprs}

    stacked_levels = stack(
        {
            "base_year": f"{base}L",
            "year": f"{year}L",
            "index_fixed": f"level_{base}_{year}",
            "anchor_level": f"level_{base}_{reference_year}",
            "zero_price": f"zero_{base}",
        }
        for base in years
        for year in years
    )
    return (
        append_duplicate_markers(wide, by)
        .groupBy(*by)
        .agg(
            *alias_exprs(n_items="count(item)", n_repeated="count(extra_rows)"),
            *build_year_columns(years, build_agg_exprs),
        )
        .filter("n_items > 0 AND n_repeated = 0")
        .select(*by, stacked_levels)
        .filter("NOT zero_price")
        .withColumn("rebased_index", try_divide("index_fixed", "anchor_level"))
        .drop("anchor_level", "zero_price")
    )


def extend_chain(
    prior_levels: DataFrame, wide: DataFrame, year: int, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Extend the prior year's levels by one link, returning screened ``year, index_chain, yoy``.

    Only the columns for those two years are read from ``wide``. The duplicate item check is
    skipped, since a basket with a published level has already passed it.
    """
    has_zero_prior = _any_item_expr(
        f"price_{year - 1} = 0 AND price_{year} IS NOT NULL"
    )
    links = wide.groupBy(*by).agg(
        *alias_exprs(link=laspeyres(year, year - 1), zero_prior=has_zero_prior)
    )
    rejection_reason = first_matching_reason(
        zero_prior_price="zero_prior", nonpositive_link="link <= 0"
    )
    return (
        prior_levels.select(*by, "index_chain")
        .join(links, list(by))
        .select(
            *by,
            *alias_exprs(
                year=f"{year}L",
                index_chain="index_chain * coalesce(link, 1D)",
                yoy="coalesce(link, 1D) - 1",
            ),
            rejection_reason.alias("refusal"),
        )
    )
