"""Strict parsing of a single CSV line.

``from_csv`` silently repairs malformed quoting. A delivered file with malformed quoting must be
rejected instead, so lines are split with a regex that matches only well-formed cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# A quoted cell with doubled inner quotes, or an unquoted cell that does not start with a quote.
# Possessive quantifiers keep matching linear-time on long cells.
CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
VALID_LINE_PATTERN = rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a well-formed cell and unescape its inner quotes."""
    unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def split_cells(line: Column, keep_quotes: bool = False) -> Column:
    """Split a line into an array of cells, or return null if its quoting is malformed."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(f"({CELL_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN),
        raw_cells if keep_quotes else transform(raw_cells, unquote),
    )
