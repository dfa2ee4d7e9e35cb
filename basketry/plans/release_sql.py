"""DuckDB SQL equivalent of the job in :mod:`basketry.plans.release`."""

from basketry.plans.refresh_sql import REFRESHED_TABLES

RELEASE_CHECKED_RESULTS = f"""{REFRESHED_TABLES},
checked AS (
    SELECT delivery_id,
        (SELECT count(*) FILTER (weight < 0) = 0 AND count(DISTINCT year) FILTER (weight > 0) = 6
         FROM panel WHERE delivery_id = p.delivery_id) AS weights_ok,
        EXISTS (FROM comparison WHERE delivery_id = p.delivery_id AND year = 2020
                AND abs(index_fixed - 1) <= 1e-9 AND abs(index_chain - 1) <= 1e-9
                AND abs(official_index - 1) <= 1e-9) AS base_ok,
        (SELECT count(*) FROM panel WHERE delivery_id = p.delivery_id AND price IS NULL)
            AS n_missing_prices,
        (SELECT count(*) FROM fixed WHERE delivery_id = p.delivery_id)
            + (SELECT count(*) FROM chained WHERE delivery_id = p.delivery_id)
            + (SELECT count(*) FROM comparison WHERE delivery_id = p.delivery_id) AS n_rows
    FROM published p)
SELECT delivery_id,
    CASE WHEN n_rows IS NULL THEN 'refused' WHEN weights_ok AND base_ok THEN 'released'
         ELSE 'held' END AS status,
    weights_ok, base_ok, n_missing_prices, if(status = 'released', n_rows, 0) AS site_rows
FROM (SELECT DISTINCT delivery_id FROM delivery_lines) LEFT JOIN checked USING (delivery_id)
"""
