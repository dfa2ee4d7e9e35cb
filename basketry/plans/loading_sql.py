"""DuckDB reference queries for :mod:`basketry.plans.loading`."""

from basketry.defaults import YEARS
from basketry.functions.years import measure_columns

_CELL_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or null if invalid."""
    pattern = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
    return f"""if(regexp_full_match({expr}, '{pattern}') AND isfinite(try_cast({expr} AS DOUBLE)),
        try_cast({expr} AS DOUBLE), NULL)"""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 64-bit integer, or null if invalid."""
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+ *'), try_cast({expr} AS BIGINT), NULL)"


VALIDATED_LINES = rf"""(
WITH data_lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS body FROM delivery_lines
    WHERE file_kind IN ('basket', 'official') AND line_no <> 1 AND body <> ''),
split AS (
    SELECT *,
        [nullif(if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c), '')
         FOR c IN regexp_extract_all(body || ',', '{_CELL_PATTERN},', 1)] AS cells,
        regexp_full_match(body, '{_CELL_PATTERN}(,{_CELL_PATTERN})*')
            AND len(cells) = if(file_kind = 'basket', 14, 3) AS well_shaped
    FROM data_lines)
SELECT *,
    if(well_shaped, list_position([
        c IS NOT NULL AND CASE WHEN file_kind = 'basket' AND i <= 2 THEN false
                               WHEN file_kind = 'official' AND i = 1 THEN {parse_integer_sql("c")} IS NULL
                               ELSE {parse_decimal_sql("c")} IS NULL END
        FOR c, i IN cells], true), NULL)::BIGINT AS cell_no,
    CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN cell_no > 0 THEN 'not_a_number' END AS reason
FROM split)"""

_ACCEPTED_LINES = f"""(FROM {VALIDATED_LINES}
    QUALIFY count(reason) OVER (PARTITION BY delivery_id, file_kind) = 0)"""

_MEASURES = ", ".join(
    f"{parse_decimal_sql(f'cells[{position}]')} AS {name}"
    for position, name in enumerate(measure_columns(YEARS), start=3)
)

LOAD_BASKET_CSV = f"""
SELECT delivery_id, line_no, cells[1] AS item, cells[2] AS category, {_MEASURES}
FROM {_ACCEPTED_LINES} WHERE file_kind = 'basket'
"""

LOAD_OFFICIAL_CSV = f"""
SELECT delivery_id, line_no, {parse_integer_sql("cells[1]")} AS year,
    {parse_decimal_sql("cells[2]")} AS official_index, {parse_decimal_sql("cells[3]")} AS yoy
FROM {_ACCEPTED_LINES} WHERE file_kind = 'official'
"""

DELIVERY_REJECTS = f"""
SELECT delivery_id, file_kind, line_no, reason, cell_no, line_text
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
UNION ALL
SELECT *, 0, 'missing_file', NULL, NULL FROM (
    SELECT delivery_id, unnest(['basket', 'official']) FROM delivery_lines
    EXCEPT SELECT delivery_id, file_kind FROM delivery_lines)
"""

CLEAN_PRICES = rf"""
WITH cleaned AS (
    SELECT *, [regexp_replace(c, '[\p{{Sc}},[:space:]]', '', 'g') FOR c IN cells[3:8]] AS bare,
        [{parse_decimal_sql("c")} FOR c IN bare] AS prices
    FROM {VALIDATED_LINES} WHERE file_kind = 'basket' AND well_shaped)
SELECT delivery_id, line_no, cells[1] AS item,
    {", ".join(f"prices[{position}] AS price_{year}" for position, year in enumerate(YEARS, start=1))},
    list_count(cells[3:8]) - list_count(prices) AS n_unreadable
FROM cleaned
"""
