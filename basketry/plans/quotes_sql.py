"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.quotes`."""

from basketry.plans.common_sql import VALID_QUOTES, shares
from basketry.plans.indices_sql import CHAINED_INDEX
from basketry.plans.official_sql import OFFICIAL_MONTHLY, OFFICIAL_YEARLY


def _fixed_and_chained_sql(base_year: int) -> str:
    return f"""
    SELECT basket_id, year, n_items, index_fixed,
        product(coalesce(link, 1)) OVER (PARTITION BY basket_id ORDER BY year) AS index_chain
    FROM (
        SELECT t.basket_id, t.year, count(*) AS n_items,
            sum(b.share * t.price / b.price) AS index_fixed,
            sum(p.share * t.price / p.price) FILTER (t.year > {base_year}) AS link
        FROM panel t
        LEFT JOIN {shares("panel")} b
            ON b.basket_id = t.basket_id AND b.item = t.item AND b.year = {base_year}
        LEFT JOIN {shares("panel")} p
            ON p.basket_id = t.basket_id AND p.item = t.item AND p.year = t.year - 1
        GROUP BY ALL)"""


INDEX_FROM_QUOTES = f"""
WITH panel AS (
    SELECT basket_id, item, year(observed_at) AS year, sum(q.price * quantity) AS weight,
        weight / sum(quantity) AS price
    FROM {VALID_QUOTES} q WHERE year >= 2020 GROUP BY 1, 2, 3)
{_fixed_and_chained_sql(2020)}
"""

MONTHLY_UNIT_VALUES = f"""
SELECT basket_id, item, date_trunc('month', observed_at)::DATE AS month_start, count(*) AS n_quotes,
    sum(price * quantity) AS spending, spending / sum(quantity) AS unit_price,
    last(price ORDER BY observed_at, quote_id) AS last_price
FROM {VALID_QUOTES} GROUP BY 1, 2, 3
"""


def tornqvist_links_sql(month_pairs: str) -> str:
    """Build SQL for ``n_matched, link`` per ``(earlier, month_start)`` pair with matched items."""
    return f"""(
    WITH cells AS MATERIALIZED ({MONTHLY_UNIT_VALUES}),
    matched AS (
        SELECT m.*, b.unit_price / a.unit_price AS relative,
            (a.spending / sum(a.spending) OVER pair + b.spending / sum(b.spending) OVER pair) / 2
                AS share
        FROM {month_pairs} m
        JOIN cells a ON a.basket_id = m.basket_id AND a.month_start = m.earlier
        JOIN cells b
            ON b.basket_id = m.basket_id AND b.month_start = m.month_start AND b.item = a.item
        WINDOW pair AS (PARTITION BY m.basket_id, m.earlier, m.month_start))
    SELECT basket_id, earlier, month_start, count(*) AS n_matched,
        product(pow(relative, share)) AS link
    FROM matched GROUP BY ALL)"""


BASKET_MONTHS = f"(SELECT DISTINCT basket_id, month_start FROM ({MONTHLY_UNIT_VALUES}))"

MONTHLY_TORNQVIST = f"""
WITH months AS (
    SELECT *, lag(month_start) OVER (PARTITION BY basket_id ORDER BY month_start) AS earlier
    FROM {BASKET_MONTHS})
SELECT basket_id, month_start, coalesce(n_matched, 0) AS n_matched, link,
    product(coalesce(link, 1)) OVER (PARTITION BY basket_id ORDER BY month_start) AS index_level
FROM months LEFT JOIN {tornqvist_links_sql("months")} USING (basket_id, month_start)
"""

MONTHLY_VALIDATION_WINDOWS = f"""
WITH levels AS MATERIALIZED ({MONTHLY_TORNQVIST}),
gaps AS (
    SELECT t.basket_id, t.month_start, t.index_level / e.index_level - 1 AS yoy,
        o.official_index / oe.official_index - 1 AS yoy_official, yoy - yoy_official AS yoy_gap
    FROM levels t
    LEFT JOIN levels e
        ON e.basket_id = t.basket_id AND e.month_start = t.month_start - INTERVAL 12 MONTH
    LEFT JOIN baskets b ON b.basket_id = t.basket_id
    LEFT JOIN {OFFICIAL_MONTHLY} o ON o.series_id = b.series_id AND o.month_start = t.month_start
    LEFT JOIN {OFFICIAL_MONTHLY} oe
        ON oe.series_id = b.series_id AND oe.month_start = t.month_start - INTERVAL 12 MONTH)
SELECT *, count(yoy_gap) OVER past AS n_months, avg(yoy_gap) OVER past AS mean_gap,
    max(abs(yoy_gap)) OVER past AS max_abs_gap
FROM gaps
WINDOW past AS (PARTITION BY basket_id ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
"""

REAL_SPENDING = f"""
WITH spent AS (
    SELECT basket_id, year(observed_at) AS year, sum(price * quantity) AS spending
    FROM {VALID_QUOTES} GROUP BY ALL),
official AS (
    SELECT basket_id, year, official_index FROM baskets JOIN {OFFICIAL_YEARLY} USING (series_id)
    WHERE official_index > 0)
SELECT basket_id, year, spending, spending / index_chain AS real_chain,
    spending * (base_level / official_index) AS real_official
FROM spent
LEFT JOIN ({CHAINED_INDEX}) USING (basket_id, year)
LEFT JOIN official USING (basket_id, year)
LEFT JOIN (SELECT basket_id, official_index AS base_level FROM official WHERE year = 2020)
    USING (basket_id)
"""

SHIPMENT_PRICE_INDEX = f"""
WITH panel AS (
    SELECT 0 AS basket_id, to_json([p_brand, p_type])::VARCHAR AS item, year(l_shipdate) AS year,
        sum(l_extendedprice) AS weight, weight / sum(l_quantity) AS price
    FROM lineitem JOIN part ON p_partkey = l_partkey
    WHERE l_shipdate IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
        AND isfinite(l_extendedprice) AND l_extendedprice > 0
    GROUP BY 1, 2, 3),
order_values AS (
    SELECT year(o_orderdate) AS year, avg(o_totalprice) FILTER (isfinite(o_totalprice)) AS mean
    FROM orders WHERE o_orderdate IS NOT NULL GROUP BY ALL)
SELECT year, index_fixed, if(year >= 1995, index_chain, NULL) AS index_chain,
    mean / (SELECT nullif(mean, 0) FROM order_values WHERE year = 1995) AS official_index
FROM ({_fixed_and_chained_sql(1995)}) FULL JOIN order_values USING (year)
"""

PRICE_STICKINESS = """
WITH monthly AS MATERIALIZED (
    SELECT basket_id, item, outlet_id, year(observed_at) AS year, price,
        year(observed_at) * 12 + month(observed_at) AS m
    FROM price_quotes WHERE item IS NOT NULL AND outlet_id IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY basket_id, item, outlet_id, m ORDER BY observed_at DESC, quote_id DESC) = 1),
pairs AS (
    SELECT *, m - row_number() OVER (PARTITION BY basket_id, item, outlet_id ORDER BY m) AS run
    FROM monthly JOIN (SELECT basket_id, item, outlet_id, m + 1 AS m, price AS earlier FROM monthly)
        USING (basket_id, item, outlet_id, m)),
spells AS (
    SELECT *, price <> earlier AS changed, if(price <> earlier, m - lag(m) OVER (
        PARTITION BY basket_id, item, outlet_id, run, price <> earlier ORDER BY m), NULL) AS spell
    FROM pairs)
SELECT category, year, count(*) AS n_pairs, count(*) FILTER (changed) AS n_changes,
    count(*) FILTER (price > earlier) AS n_rises, count(spell) AS n_spells,
    avg(changed::INTEGER) AS change_rate,
    avg(abs(ln(price / earlier))) FILTER (changed) AS mean_abs_change,
    avg(spell) AS mean_months, max(spell) AS max_months
FROM spells LEFT JOIN item_catalog USING (item) GROUP BY ALL
"""
