"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.refresh`."""

from basketry.defaults import YEARS
from basketry.plans.common_sql import chained, fixed, fixed_refused, unpivot_sql
from basketry.plans.loading_sql import (
    VALIDATED_LINES,
    CLEAN_PRICES,
    DELIVERY_REJECTS,
    LOAD_BASKET_CSV,
    LOAD_OFFICIAL_CSV,
)
from basketry.plans.validation_sql import GAPS

REFRESHED_TABLES = f"""
WITH basket AS MATERIALIZED ({LOAD_BASKET_CSV}),
official AS MATERIALIZED ({LOAD_OFFICIAL_CSV}),
panel AS MATERIALIZED (FROM {unpivot_sql("basket", "delivery_id")}),
with_items AS (SELECT delivery_id FROM basket WHERE item IS NOT NULL),
fixed AS (FROM {fixed("panel", "delivery_id")} WHERE delivery_id IN (FROM with_items)),
chained AS (
    FROM {chained("panel", "delivery_id", groups="delivery_lines")}
    WHERE year = 2020 OR delivery_id IN (FROM with_items)),
published AS (
    SELECT delivery_id FROM chained
    EXCEPT FROM {fixed_refused("panel", "delivery_id")}
    EXCEPT SELECT delivery_id FROM ({DELIVERY_REJECTS})
    EXCEPT SELECT delivery_id FROM official GROUP BY ALL HAVING count(DISTINCT year) < count(*)),
comparison AS (
    SELECT delivery_id, year, index_fixed, index_chain, official_index, {GAPS}
    FROM fixed FULL JOIN chained USING (delivery_id, year)
    FULL JOIN official USING (delivery_id, year)
    WHERE delivery_id IN (FROM published))
"""

FULL_REFRESH = f"{REFRESHED_TABLES} FROM comparison"

CLEANED_REFRESH = f"""
WITH rewritten AS MATERIALIZED (
    SELECT delivery_id, file_kind, line_no,
        cells[1:2] || [{", ".join(f"price_{year}::VARCHAR" for year in YEARS)}] || cells[9:] AS new,
        array_to_string([concat('"', replace(c, '"', '""'), '"') FOR c IN new], ',') AS new_text
    FROM {VALIDATED_LINES} JOIN ({CLEAN_PRICES}) USING (delivery_id, line_no)
    WHERE file_kind = 'basket' AND n_unreadable = 0),
repaired AS MATERIALIZED (
    SELECT delivery_id, file_kind, line_no, coalesce(new_text, line_text) AS line_text
    FROM delivery_lines LEFT JOIN rewritten USING (delivery_id, file_kind, line_no))
FROM (WITH delivery_lines AS (FROM repaired) FROM ({FULL_REFRESH}))
"""

REFRESH_RESTART = f"""{REFRESHED_TABLES}
SELECT p.delivery_id,
    (SELECT count(*) FROM basket WHERE delivery_id = p.delivery_id) AS basket_rows,
    (SELECT count(*) FROM official WHERE delivery_id = p.delivery_id) AS official_rows,
    (SELECT count(*) FROM fixed WHERE delivery_id = p.delivery_id) AS fixed_rows,
    (SELECT count(*) FROM chained WHERE delivery_id = p.delivery_id) AS chain_rows,
    (SELECT count(*) FROM comparison WHERE delivery_id = p.delivery_id) AS comparison_rows,
    f.index_fixed, f.yoy AS yoy_fixed, c.index_chain, c.yoy AS yoy_chain
FROM published p
LEFT JOIN fixed f ON f.delivery_id = p.delivery_id AND f.year = 2025
LEFT JOIN chained c ON c.delivery_id = p.delivery_id AND c.year = 2025
"""
