"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.updates`."""

from basketry.plans.common_sql import LONG_BASKETS, chained, fixed
from basketry.plans.indices_sql import CHAINED_INDEX

_DATES = ("2026-01-01", "2026-04-01", "2026-07-01", "2026-10-01", "2027-01-01")


def _merged(revision_filter: str) -> str:
    return f"""
    WITH winners AS (
        FROM panel_revisions WHERE {revision_filter}
        QUALIFY row_number() OVER (
            PARTITION BY basket_id, item, year ORDER BY revised_at DESC, revision_id DESC) = 1)
    SELECT basket_id, item, year, category, price, weight, revision_id
    FROM winners WHERE NOT is_delete
    UNION ALL BY NAME FROM basket_panel ANTI JOIN winners USING (basket_id, item, year)"""


MERGE_PANEL_REVISIONS = _merged("true")

INCREMENTAL_INDEX_UPDATE = f"""
SELECT basket_id, year, b.index_chain AS index_before, a.index_chain AS index_after,
    basket_id IN (SELECT basket_id FROM panel_revisions) AS revised
FROM {chained("basket_panel")} b
FULL JOIN {chained(f"({MERGE_PANEL_REVISIONS})")} a USING (basket_id, year)
"""

APPEND_NEW_YEAR = f"""
SELECT basket_id, year, index_chain, yoy, false AS appended
FROM {chained(f"(FROM {LONG_BASKETS} WHERE year < 2025)")}
WHERE year = 2020 OR basket_id IN (SELECT basket_id FROM basket_wide WHERE item IS NOT NULL)
UNION ALL
SELECT basket_id, year, index_chain, yoy, true FROM ({CHAINED_INDEX}) WHERE year = 2025
"""

_KNOWN_PANELS = " UNION ALL ".join(
    f"SELECT DATE '{date}' AS as_of, * FROM ({_merged(f'received_at < DATE {date!r}')})"
    for date in _DATES
)

INDEX_VINTAGES = f"""
WITH vintages AS MATERIALIZED (FROM {fixed(f"({_KNOWN_PANELS})", "as_of, basket_id")})
SELECT v.as_of, v.basket_id, v.year, v.index_fixed, v.index_fixed - p.index_fixed AS level_change
FROM vintages v LEFT JOIN vintages p
    ON p.basket_id = v.basket_id AND p.year = v.year AND p.as_of = v.as_of - INTERVAL 3 MONTH
"""
