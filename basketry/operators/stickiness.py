"""Price stickiness metrics: frequency and size of price changes, and price spell duration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from basketry.functions.years import alias_exprs
from basketry.operators.official import MONTHS_PER_YEAR
from basketry.operators.quotes import BASKET_ITEM_KEYS, observed_month

PRICE_SERIES_KEYS = (*BASKET_ITEM_KEYS, "outlet_id")


def build_monthly_price_pairs(quotes: DataFrame) -> DataFrame:
    """Pair each month's last ``price`` per item and outlet with the prior month's (``earlier``).

    On a price change, ``spell`` is the number of months since the previous change, provided no
    month in between is missing. Quotes are aggregated to one per month first, so window
    partitions are bounded by the number of months.
    """
    series_window = Window.partitionBy(*PRICE_SERIES_KEYS).orderBy("month")
    prior_months_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    month = col("month")
    price_changed = col("price") != col("earlier")
    prev_price = when(
        lag(month).over(series_window) == month - 1, lag("price").over(series_window)
    )
    last_change_month = F.max(when(price_changed, month)).over(prior_months_window)
    last_gap_month = F.max(when(col("earlier").isNull(), month)).over(
        prior_months_window
    )
    return (
        quotes.filter("item IS NOT NULL AND outlet_id IS NOT NULL AND price > 0")
        .groupBy(*PRICE_SERIES_KEYS, observed_month())
        .agg(*alias_exprs(price="max_by(price, struct(observed_at, quote_id))"))
        .withColumn("earlier", prev_price)
        .withColumn(
            "spell",
            when(
                price_changed & (last_change_month > last_gap_month),
                month - last_change_month,
            ),
        )
        .filter("earlier IS NOT NULL")
    )


def price_stickiness(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute price change counts, rate and size, and spell duration, per category and year.

    Pairs are pre-aggregated per item before the catalog join to avoid skew from high-volume items.
    """
    count_exprs = {
        "n_pairs": "count(*)",
        "n_changes": "count_if(price <> earlier)",
        "n_rises": "count_if(price > earlier)",
        "n_spells": "count(spell)",
    }
    magnitude_exprs = alias_exprs(
        moved="sum(abs(ln(price / earlier)))", months="sum(spell)", longest="max(spell)"
    )
    metric_exprs = alias_exprs(
        **{name: f"sum({name})" for name in count_exprs},
        change_rate="sum(n_changes) / sum(n_pairs)",
        mean_abs_change="try_divide(sum(moved), sum(n_changes))",
        mean_months="try_divide(sum(months), sum(n_spells))",
        max_months="max(longest)",
    )
    return (
        build_monthly_price_pairs(quotes)
        .groupBy("item", *alias_exprs(year=f"month div {MONTHS_PER_YEAR}"))
        .agg(*alias_exprs(**count_exprs), *magnitude_exprs)
        .join(catalog.select("item", "category"), "item", "left")
        .groupBy("category", "year")
        .agg(*metric_exprs)
    )
