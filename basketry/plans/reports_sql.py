"""DuckDB SQL equivalents of the jobs in :mod:`basketry.plans.reports`."""

from basketry.defaults import LEVEL_COLUMNS
from basketry.plans.common_sql import growth_sql
from basketry.plans.loading_sql import parse_decimal_sql, parse_integer_sql

_PADDING = "' ' || chr(9) || chr(13)"


def _cell_by_header_sql(name: str) -> str:
    return f"cells[list_max([i FOR c, i IN header IF c = '{name}'])] AS {name}"


def _format_number_sql(value: str, decimals: int, unit: str = "") -> str:
    digits = f"round(abs({value})::VARCHAR::DECIMAL(38, 20), {decimals})::VARCHAR"
    return f"coalesce(if({value} < 0, '-', '') || {digits} || '{unit}', '—')"


def format_level_sql(value: str) -> str:
    """Build SQL that formats an index level to three decimal places."""
    return _format_number_sql(f"({value})", 3)


def format_rate_sql(value: str) -> str:
    """Build SQL that formats a growth rate as a percentage with one decimal place."""
    return _format_number_sql(f"({value} * 100)", 1, "%")


REPORT_CELLS = f"""(
WITH split AS (
    SELECT *, [trim(c, {_PADDING}) FOR c IN string_split(line_text, ',')] AS cells
    FROM report_lines WHERE trim(line_text, {_PADDING}) <> ''),
bound AS (
    SELECT *, first_value(cells) OVER file AS header FROM split
    WINDOW file AS (PARTITION BY report_id, edition ORDER BY line_no)
    QUALIFY row_number() OVER file > 1)
SELECT report_id, edition, line_no, {", ".join(map(_cell_by_header_sql, ["year", *LEVEL_COLUMNS]))} FROM bound)"""

READ_RESULT_CSV = f"""
SELECT report_id, edition, line_no, {parse_integer_sql("year")} AS year,
    {", ".join(f"{parse_decimal_sql(level)} AS {level}" for level in LEVEL_COLUMNS)}
FROM {REPORT_CELLS}
"""

_LATEST_EDITION_ROWS = f"""(FROM ({READ_RESULT_CSV}) SEMI JOIN (
    SELECT report_id, max(edition) AS edition FROM report_lines GROUP BY ALL
) USING (report_id, edition))"""

UNPIVOTED_LEVELS = f"unnest({list(LEVEL_COLUMNS)}) AS series, unnest([{', '.join(LEVEL_COLUMNS)}]) AS index_level"

REPORT_SUMMARY = f"""
SELECT report_id, coalesce(year::VARCHAR, '—') AS last_year,
    {format_level_sql("index_fixed - official_index")} AS diff_fixed,
    {format_level_sql("index_chain - official_index")} AS diff_chain,
    {format_rate_sql(growth_sql("index_fixed", "report_id", "line_no"))} AS yoy_fixed,
    {format_rate_sql(growth_sql("index_chain", "report_id", "line_no"))} AS yoy_chain,
    {format_rate_sql(growth_sql("official_index", "report_id", "line_no"))} AS yoy_official
FROM {_LATEST_EDITION_ROWS} QUALIFY line_no = max(line_no) OVER (PARTITION BY report_id)
"""

REPORT_CHART_SERIES = f"""
SELECT report_id, line_no, series, year, index_level,
    {growth_sql("index_level", "report_id, series", "line_no")} AS yoy,
    max(index_level) OVER (PARTITION BY report_id) AS peak_level
FROM (SELECT *, {UNPIVOTED_LEVELS} FROM {_LATEST_EDITION_ROWS}) QUALIFY index_level IS NOT NULL
"""

REPORT_EDITION_CHANGES = f"""
WITH levels AS (
    SELECT report_id, edition, year, {UNPIVOTED_LEVELS}
    FROM (FROM ({READ_RESULT_CSV}) WHERE year IS NOT NULL
          QUALIFY line_no = max(line_no) OVER (PARTITION BY report_id, edition, year))),
pairs AS (
    SELECT *, lag(edition) OVER (PARTITION BY report_id ORDER BY edition) AS previous_edition
    FROM (SELECT DISTINCT report_id, edition FROM report_lines)
    QUALIFY previous_edition IS NOT NULL),
newer AS (
    SELECT * RENAME (index_level AS new_level) FROM pairs JOIN levels USING (report_id, edition)),
older AS (
    SELECT p.*, year, series, index_level AS old_level
    FROM pairs p JOIN levels l ON l.report_id = p.report_id AND l.edition = p.previous_edition)
SELECT report_id, edition, year, series, previous_edition, old_level, new_level,
    CASE WHEN old_level IS NULL THEN 'added' WHEN new_level IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind
FROM newer FULL JOIN older USING (report_id, edition, previous_edition, year, series)
WHERE (old_level IS NULL) <> (new_level IS NULL) OR abs(old_level - new_level) > 1e-9
"""
