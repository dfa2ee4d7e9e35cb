"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.quality`."""

from basketry.plans.common_sql import LONG_BASKETS, chained, fixed, shares

AUDIT_BASKET = f"""
SELECT basket_id, year, count(*) AS n_rows,
    count(*) FILTER (price IS NULL) AS n_missing_price,
    count(*) FILTER (price <= 0) AS n_nonpositive_price,
    count(*) FILTER (weight IS NULL) AS n_missing_weight,
    count(*) FILTER (weight < 0) AS n_negative_weight,
    count(*) FILTER (item IS NULL) AS n_null_item,
    count(item) - count(DISTINCT item) AS n_duplicate_rows,
    sum(share) AS share_sum, sum(share * (price IS NOT NULL)::INT) AS priced_share
FROM {shares(LONG_BASKETS)} GROUP BY ALL
"""

REFUSAL_CAUSES = f"""
WITH cells AS (FROM {LONG_BASKETS} WHERE item IS NOT NULL)
SELECT basket_id, item, 'repeated_item' AS reason, NULL::BIGINT AS year, count(*) AS n_rows
FROM basket_wide WHERE item IS NOT NULL GROUP BY basket_id, item HAVING count(*) > 1
UNION ALL
SELECT basket_id, item, 'zero_base_price', year, count(*)
FROM cells WHERE year = 2020 AND price = 0 GROUP BY ALL
UNION ALL
SELECT basket_id, item, 'zero_prior_price', year - 1, count(*)
FROM cells WHERE prev_price = 0 AND price IS NOT NULL GROUP BY ALL
UNION ALL
SELECT basket_id, item, 'nonpositive_link', year, count(*)
FROM (
    SELECT *, prev_weight / nullif(total, 0) * (price / nullif(prev_price, 0)) AS term
    FROM cells JOIN (
        SELECT basket_id, year, sum(prev_weight) AS total FROM {LONG_BASKETS} GROUP BY ALL
    ) USING (basket_id, year)
    QUALIFY term <= 0 AND sum(term) OVER (PARTITION BY basket_id, year) <= 0)
GROUP BY ALL
"""

YEARLY_RELATIVES = f"""(
    SELECT basket_id, item, category, year, price / prev_price AS relative
    FROM {LONG_BASKETS} WHERE item IS NOT NULL AND price > 0 AND prev_price > 0)"""

PRICE_OUTLIERS = f"""
SELECT *, quantile_cont(relative, 0.25) OVER pool AS q1,
    quantile_cont(relative, 0.75) OVER pool AS q3
FROM {YEARLY_RELATIVES} WINDOW pool AS (PARTITION BY category, year)
QUALIFY q1 - relative > 3 * (q3 - q1) + 1e-9 OR relative - q3 > 3 * (q3 - q1) + 1e-9
"""

_IMPUTED_PRICES = f"""(
WITH changes AS (
    SELECT *, if(price > 0 AND prev_price > 0, ln(price / prev_price), NULL) AS change
    FROM {LONG_BASKETS} WHERE item IS NOT NULL),
moved AS (
    SELECT *,
        exp(avg(change) OVER (PARTITION BY basket_id, category, year)) AS by_category,
        exp(avg(change) OVER (PARTITION BY basket_id, year)) AS by_basket,
        max(year) FILTER (price > 0) OVER (PARTITION BY row_id ORDER BY year) AS last_seen
    FROM changes)
SELECT *,
    product(if(year = last_seen, price, coalesce(by_category, by_basket, 1)))
        OVER (PARTITION BY row_id, last_seen ORDER BY year) AS imputed_price,
    CASE WHEN by_category IS NOT NULL THEN 'category' WHEN by_basket IS NOT NULL THEN 'basket'
         ELSE 'carried' END AS basis,
    year - last_seen AS years_missing
FROM moved)"""

IMPUTE_MISSING_PRICES = f"""
SELECT basket_id, item, year, imputed_price, basis, years_missing
FROM {_IMPUTED_PRICES} WHERE year > last_seen
"""

IMPUTED_INDEX = f"""
WITH completed AS MATERIALIZED (
    SELECT basket_id, item, year, weight, if(year > last_seen, imputed_price, price) AS price
    FROM {_IMPUTED_PRICES}
    UNION ALL BY NAME FROM {LONG_BASKETS} WHERE item IS NULL),
filled AS (FROM {fixed("completed")} JOIN {chained("completed")} USING (basket_id, year)),
raw AS (FROM {fixed(LONG_BASKETS)} JOIN {chained(LONG_BASKETS)} USING (basket_id, year))
SELECT basket_id, year, filled.index_fixed, filled.index_chain,
    raw.index_fixed / nullif(filled.index_fixed, 0) - 1 AS drag_fixed,
    raw.index_chain / filled.index_chain - 1 AS drag_chain
FROM filled LEFT JOIN raw USING (basket_id, year)
WHERE year = 2020 OR basket_id IN (SELECT basket_id FROM basket_wide WHERE item IS NOT NULL)
"""

BASKET_TURNOVER = f"""
WITH items AS (
    SELECT basket_id, item, year, sum(weight) AS weight FROM basket_panel
    WHERE item IS NOT NULL AND weight > 0 GROUP BY ALL),
now AS (SELECT basket_id, item, year, share FROM {shares("items")}),
earlier AS (SELECT basket_id, item, year + 1 AS year, share AS old_share FROM now)
SELECT basket_id, year, count(*) - count(old_share) AS n_entered, count(*) - count(share) AS n_left,
    count(share + old_share) AS n_stayed,
    sum(abs(coalesce(share, 0) - coalesce(old_share, 0))) / 2 AS weight_shift
FROM now FULL JOIN earlier USING (basket_id, item, year)
GROUP BY ALL HAVING count(share) > 0 AND count(old_share) > 0
"""

REPLACEMENT_CHAINS = """
WITH RECURSIVE backwards(item, final_item, n_steps, known) AS (
    (SELECT item, item, 0::BIGINT, true FROM item_catalog WHERE replaced_by IS NULL
     UNION
     SELECT replaced_by, replaced_by, 0, false FROM item_catalog
     WHERE replaced_by NOT IN (SELECT item FROM item_catalog))
    UNION ALL
    SELECT c.item, final_item, n_steps + 1, known
    FROM backwards b JOIN item_catalog c ON c.replaced_by = b.item)
SELECT item, final_item, n_steps,
    CASE WHEN known IS NULL THEN 'loop' WHEN NOT known THEN 'unknown'
         WHEN n_steps = 0 THEN 'current' ELSE 'replaced' END AS status
FROM item_catalog LEFT JOIN backwards USING (item)
"""
