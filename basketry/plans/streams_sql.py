"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.streams`, run over the full feed."""

from basketry.plans.common_sql import fixed
from basketry.plans.quotes_sql import MONTHLY_UNIT_VALUES
from basketry.plans.refresh_sql import FULL_REFRESH
from basketry.plans.updates_sql import MERGE_PANEL_REVISIONS

STREAM_DELIVERY_REFRESH = f"""
WITH refreshed AS MATERIALIZED ({FULL_REFRESH}),
arrived AS (
    SELECT delivery_id, count(*) AS n_lines,
        count(DISTINCT file_kind) FILTER (file_kind IN ('basket', 'official')) AS n_files
    FROM delivery_lines GROUP BY ALL)
SELECT delivery_id,
    CASE WHEN n_files < 2 THEN 'waiting'
         WHEN delivery_id IN (SELECT delivery_id FROM refreshed) THEN 'published'
         ELSE 'refused' END AS status,
    n_lines, index_fixed, index_chain, official_index
FROM arrived LEFT JOIN (FROM refreshed WHERE year = 2025) USING (delivery_id)
"""

STREAM_QUOTE_INGEST = """
SELECT basket_id, date_trunc('month', observed_at)::DATE AS month_start,
    CASE WHEN item IS NULL THEN 'no_item' WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
         WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity' ELSE 'accepted' END AS status,
    count(*) AS n_quotes, count(*) FILTER (received_at - observed_at > INTERVAL 48 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM price_quotes) GROUP BY ALL
"""

STREAM_MONTHLY_PRICES = MONTHLY_UNIT_VALUES

STREAM_LIVE_INDEX = """
WITH newest AS (
    SELECT DISTINCT ON (basket_id, item) * FROM price_quotes WHERE price > 0
    ORDER BY observed_at DESC, quote_id DESC)
SELECT basket_id, count(price) AS n_items,
    weighted_avg(price / price_2020, weight_2020) AS index_live,
    sum(weight_2020) FILTER (price IS NOT NULL) / sum(weight_2020) AS covered_share,
    max(observed_at) AS as_of
FROM basket_wide LEFT JOIN newest USING (basket_id, item)
WHERE item IS NOT NULL AND price_2020 > 0 AND weight_2020 > 0
GROUP BY ALL HAVING n_items > 0
"""

STREAM_PRICE_JUMPS = """
SELECT quote_id, basket_id, item, outlet_id, observed_at, price,
    lag(quote_id) OVER own AS previous_quote_id, lag(price) OVER own AS previous_price
FROM (SELECT DISTINCT * FROM price_quotes)
WHERE item IS NOT NULL AND outlet_id IS NOT NULL AND price > 0
WINDOW own AS (PARTITION BY basket_id, item, outlet_id ORDER BY observed_at, quote_id)
QUALIFY price >= 2 * previous_price OR price <= previous_price / 2
"""

STREAM_REVISED_INDEX = f"""
WITH merged AS MATERIALIZED ({MERGE_PANEL_REVISIONS})
SELECT basket_id, year, count(*) AS n_rows, count(revision_id) AS n_revised, index_fixed
FROM merged JOIN {fixed("merged")} USING (basket_id, year) GROUP BY ALL
"""
