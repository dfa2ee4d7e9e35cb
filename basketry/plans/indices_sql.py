"""DuckDB reference queries for :mod:`basketry.plans.indices`."""

from basketry.plans.common_sql import LONG_BASKETS, chained, fixed, repeats, shares

_HAS_ITEMS = "basket_id IN (SELECT basket_id FROM basket_wide WHERE item IS NOT NULL)"

FIXED_BASE_INDEX = f"FROM {fixed(LONG_BASKETS)} WHERE {_HAS_ITEMS}"

CHAINED_INDEX = f"FROM {chained(LONG_BASKETS)} WHERE year = 2020 OR {_HAS_ITEMS}"

EXPORT_RESULTS_CSV = f"""
SELECT export_name, basket_id, year,
    row_number() OVER (PARTITION BY export_name ORDER BY basket_id, year) AS row_no,
    index_level, yoy
FROM (
    SELECT 'fixed' AS export_name, basket_id, year, index_fixed AS index_level, yoy
    FROM ({FIXED_BASE_INDEX})
    UNION ALL SELECT 'chain', basket_id, year, index_chain, yoy FROM ({CHAINED_INDEX}))
"""

MATCHED_ITEM_INDEX = f"""
WITH flagged AS (
    SELECT *,
        item IS NOT NULL AND price > 0 AND base_price > 0 AND base_weight > 0 AS in_fixed,
        item IS NOT NULL AND price > 0 AND prev_price > 0 AND prev_weight > 0 AS in_link
    FROM {LONG_BASKETS}),
years AS (
    SELECT basket_id, year,
        count(*) FILTER (in_fixed) AS n_fixed, count(*) FILTER (in_link) AS n_link,
        weighted_avg(price / base_price, if(in_fixed, base_weight, NULL)) AS index_fixed,
        weighted_avg(price / prev_price, if(in_link, prev_weight, NULL)) AS link
    FROM flagged GROUP BY ALL)
SELECT * EXCLUDE (link),
    product(coalesce(link, 1)) OVER (PARTITION BY basket_id ORDER BY year) AS index_chain
FROM years
"""

SUBSTITUTION_BIAS = f"""
WITH counted AS (
    SELECT basket_id, year, price / prev_price AS r,
        prev_weight / sum(prev_weight) OVER (PARTITION BY basket_id, year) AS old_share,
        weight / sum(weight) OVER (PARTITION BY basket_id, year) AS new_share
    FROM {LONG_BASKETS}
    WHERE item IS NOT NULL AND price > 0 AND prev_price > 0 AND weight > 0 AND prev_weight > 0),
links AS (
    SELECT basket_id, year, sum(old_share * r) AS l, 1 / sum(new_share / r) AS p,
        product(pow(r, (old_share + new_share) / 2)) AS t
    FROM counted GROUP BY ALL)
SELECT basket_id, year,
    product(coalesce(l, 1)) OVER so_far AS laspeyres,
    product(coalesce(p, 1)) OVER so_far AS paasche,
    product(coalesce(sqrt(l * p), 1)) OVER so_far AS fisher,
    product(coalesce(t, 1)) OVER so_far AS tornqvist,
    laspeyres - fisher AS bias
FROM (SELECT DISTINCT basket_id, year FROM {LONG_BASKETS}) LEFT JOIN links USING (basket_id, year)
WINDOW so_far AS (PARTITION BY basket_id ORDER BY year)
"""

BASE_YEAR_SENSITIVITY = f"""
WITH source AS MATERIALIZED (FROM {shares(LONG_BASKETS)}),
levels AS (
    SELECT basket_id, b.year AS base_year, t.year, sum(b.share * (t.price / b.price)) AS index_fixed
    FROM source b JOIN source t USING (basket_id, item)
    WHERE basket_id NOT IN ({repeats("source")})
    GROUP BY ALL HAVING count(*) FILTER (b.price = 0) = 0)
SELECT *, index_fixed / nullif(
    max(index_fixed) FILTER (year = 2020) OVER (PARTITION BY basket_id, base_year), 0
) AS rebased_index
FROM levels
"""

TRIMMED_MEAN_INFLATION = f"""
WITH counted AS (
    SELECT basket_id, year, row_id, price / prev_price - 1 AS change,
        prev_weight / sum(prev_weight) OVER (PARTITION BY basket_id, year) AS share
    FROM {LONG_BASKETS}
    WHERE item IS NOT NULL AND price > 0 AND prev_price > 0 AND prev_weight > 0),
laid_out AS (
    SELECT *, sum(share) OVER (PARTITION BY basket_id, year ORDER BY change, row_id) AS reach,
        greatest(0, least(reach, 0.92) - greatest(reach - share, 0.08)) AS inside
    FROM counted)
SELECT basket_id, year, count(*) AS n_items,
    min(change) FILTER (reach >= 0.499999999) AS median_change,
    sum(change * inside) / 0.84 AS trimmed_change
FROM laid_out GROUP BY ALL
"""
