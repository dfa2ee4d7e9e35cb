"""Calendar months as consecutive integers, so that window frames can be defined in months."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_month_index(date_col: str) -> Column:
    """Convert a date or timestamp column to months since year 0, with no time zone conversion."""
    return expr(f"year({date_col}) * 12L + month({date_col}) - 1")


def month_start(index_col: str) -> Column:
    """Return the first day of the month for an index produced by :func:`to_month_index`."""
    return expr(f"make_date(int({index_col} div 12), int({index_col} % 12) + 1, 1)")
