"""Aggregate price quotes and order lines into unit values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, when

from basketry.defaults import BASE_YEAR, BASKET_KEYS, SERIES
from basketry.functions.months import to_month_index, month_start
from basketry.functions.numbers import growth_rate, is_finite
from basketry.functions.years import alias_exprs
from basketry.operators.official import (
    MONTHS_PER_YEAR,
    join_series_to_baskets,
    get_monthly_levels,
    get_yearly_levels,
)
from basketry.operators.series import chain_product, rebase
from basketry.scale.skew import repartition_by_group, get_partition_keys

IS_VALID_QUOTE = "item IS NOT NULL AND price > 0 AND quantity > 0"
BASKET_ITEM_KEYS = (*BASKET_KEYS, "item")


def observed_year() -> Column:
    """Return the ``year`` in which a quote was observed."""
    return expr("bigint(year(observed_at)) AS year")


def observed_month() -> Column:
    """Return the ``month`` in which a quote was observed, as a sequential month index."""
    return to_month_index("observed_at").alias("month")


def with_month_start(rows: DataFrame) -> DataFrame:
    """Replace the ``month`` index with ``month_start``, the first day of that month."""
    return rows.withColumn("month", month_start("month")).withColumnRenamed(
        "month", "month_start"
    )


def aggregate_sales(quotes: DataFrame, period: Column) -> DataFrame:
    """Compute ``spending, quantity, unit_price`` per basket, item and period from valid quotes.

    Quotes are deduplicated first. Duplicates match in every column, so unless an item is a hot
    key, one shuffle covers deduplication, aggregation and downstream per-item windows.
    """
    quote_columns = ["quote_id", "price", "quantity"]
    valid_quotes = quotes.filter(IS_VALID_QUOTE).select(
        *BASKET_ITEM_KEYS, period, *quote_columns
    )
    deduplicated = repartition_by_group(
        valid_quotes, BASKET_KEYS, member="item"
    ).distinct()
    return (
        deduplicated.groupBy(*deduplicated.drop(*quote_columns).columns)
        .agg(*alias_exprs(spending="sum(price * quantity)", quantity="sum(quantity)"))
        .withColumn("unit_price", expr("spending / quantity"))
    )


def build_yearly_panel(quotes: DataFrame) -> DataFrame:
    """Build a long panel with yearly unit values as prices and spending as weights."""
    return aggregate_sales(quotes, observed_year()).selectExpr(
        *BASKET_ITEM_KEYS, "year", "unit_price AS price", "spending AS weight"
    )


def monthly_tornqvist(quotes: DataFrame) -> DataFrame:
    """Compute the chained monthly Tornqvist index as ``month, n_matched, link, index_level``.

    An item is matched if its previous observed month equals the basket's. Terms are aggregated by
    the item's previous month before the basket's months are known, which avoids a join.
    """
    sales = aggregate_sales(quotes, observed_month())
    item_window = Window.partitionBy(
        *get_partition_keys(sales, *BASKET_ITEM_KEYS)
    ).orderBy("month")
    lag_columns = {
        f"prev_{c}": lag(c).over(item_window)
        for c in ("month", "spending", "unit_price")
    }
    log_relative = "ln(unit_price / prev_unit_price)"
    log_link = " + ".join(
        f"sum({w} * {log_relative}) / sum({w})" for w in ("prev_spending", "spending")
    )
    candidate_links = (
        sales.withColumns(lag_columns)
        .groupBy(*BASKET_KEYS, "month", "prev_month")
        .agg(*alias_exprs(n_items="count(*)", link=f"exp(({log_link}) / 2)"))
    )
    prior_months_window = (
        Window.partitionBy(*BASKET_KEYS)
        .orderBy("month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    links = (
        candidate_links.withColumn(
            "matched", col("prev_month") == F.max("month").over(prior_months_window)
        )
        .groupBy(*BASKET_KEYS, "month")
        .agg(
            *alias_exprs(
                n_matched="sum(if(matched, n_items, 0))",
                link="max(if(matched, link, NULL))",
            )
        )
    )
    return chain_product(links, order="month", name="index_level")


def _twelve_month_growth(level_column: str, by: Sequence[str]) -> Column:
    year_ago_window = (
        Window.partitionBy(*by)
        .orderBy("month")
        .rangeBetween(-MONTHS_PER_YEAR, -MONTHS_PER_YEAR)
    )
    return growth_rate(level_column, F.max(level_column).over(year_ago_window))


def compute_rolling_validation(
    index: DataFrame, baskets: DataFrame, official: DataFrame
) -> DataFrame:
    """Compare year-over-year growth with the official rate and add rolling 12-month gap metrics."""
    official_growth = get_monthly_levels(official).select(
        *SERIES,
        "month",
        _twelve_month_growth("official_index", SERIES).alias("yoy_official"),
    )
    rolling_window = (
        Window.partitionBy(*BASKET_KEYS)
        .orderBy("month")
        .rangeBetween(1 - MONTHS_PER_YEAR, 0)
    )
    return (
        index.select(
            *BASKET_KEYS,
            "month",
            _twelve_month_growth("index_level", BASKET_KEYS).alias("yoy"),
        )
        .join(
            join_series_to_baskets(official_growth.dropna(), baskets),
            [*BASKET_KEYS, "month"],
            "left",
        )
        .withColumn("yoy_gap", expr("yoy - yoy_official"))
        .withColumns(
            {
                "n_months": count("yoy_gap").over(rolling_window),
                "mean_gap": avg("yoy_gap").over(rolling_window),
                "max_abs_gap": F.max(F.abs("yoy_gap")).over(rolling_window),
            }
        )
    )


def real_spending(
    quotes: DataFrame,
    chained_index: DataFrame,
    baskets: DataFrame,
    official: DataFrame,
    base: int = BASE_YEAR,
) -> DataFrame:
    """Deflate yearly spending to base-year prices using both the chained and official indices."""
    positive_levels = get_yearly_levels(official.filter("official_index > 0"))
    deflators = rebase(positive_levels, "official_index", base, SERIES)
    keys = [*BASKET_KEYS, "year"]
    return (
        aggregate_sales(quotes, observed_year())
        .groupBy(*keys)
        .agg(F.sum("spending").alias("spending"))
        .join(chained_index.select(*keys, "index_chain"), keys, "left")
        .join(join_series_to_baskets(deflators, baskets), keys, "left")
        .selectExpr(
            *keys,
            "spending",
            "spending / index_chain AS real_chain",
            "spending / rebased_index AS real_official",
        )
    )


def build_shipment_panel(order_lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Build one long panel of unit values from order lines, with items keyed by brand and type."""
    quantity = col("l_quantity")
    extended_price = col("l_extendedprice")
    part_totals = (
        order_lines.filter(
            "l_shipdate IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0"
        )
        .filter(is_finite(quantity) & is_finite(extended_price))
        .groupBy(*alias_exprs(p_partkey="l_partkey", year="bigint(year(l_shipdate))"))
        .agg(F.sum(extended_price).alias("spending"), F.sum(quantity).alias("quantity"))
    )
    return (
        part_totals.join(parts, "p_partkey")
        .groupBy("p_brand", "p_type", "year")
        .agg(
            *alias_exprs(price="sum(spending) / sum(quantity)", weight="sum(spending)")
        )
        .selectExpr("struct(p_brand, p_type) AS item", "year", "price", "weight")
    )


def compute_order_value_index(orders: DataFrame, base: int) -> DataFrame:
    """Compute ``official_index`` as the yearly mean order value relative to the base year."""
    total_price = col("o_totalprice")
    yearly_means = (
        orders.filter("o_orderdate IS NOT NULL")
        .groupBy(*alias_exprs(year="bigint(year(o_orderdate))"))
        .agg(avg(when(is_finite(total_price), total_price)).alias("mean_value"))
    )
    return rebase(yearly_means, "mean_value", base, by=()).selectExpr(
        "year", "rebased_index AS official_index"
    )
