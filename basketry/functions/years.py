"""Expressions for the wide format, where each year has its own price and weight column.

These are written as SQL strings because jobs repeat them for every year, and passing Spark one
string to parse is far cheaper than building the same expression tree through Column API calls.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

YearExprBuilder = Callable[[int], Mapping[str, str]]


def validate_years(years: Sequence[int], base_year: int) -> None:
    """Raise unless ``years`` are consecutive, ascending and include ``base_year``."""
    if base_year not in years:
        raise ValueError(f"base year {base_year} is not among the years {list(years)}")
    if list(years) != list(range(years[0], years[-1] + 1)):
        raise ValueError(f"years must be consecutive and ascending, got {list(years)}")


def measure_columns(years: Sequence[int]) -> list[str]:
    """Return the numeric column names of a wide basket: all prices, then all weights."""
    return [f"{measure}_{year}" for measure in ("price", "weight") for year in years]


def alias_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def build_year_columns(
    years: Iterable[int], build_exprs: YearExprBuilder
) -> list[Column]:
    """Return the columns defined by ``build_exprs(year)`` for every year, in wide format."""
    return [column for year in years for column in alias_exprs(**build_exprs(year))]


def stack(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into the given rows of SQL expressions."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
    )
    return expr("inline(array({}))".format(", ".join(f"struct({s})" for s in structs)))


def stack_years(years: Iterable[int], build_exprs: YearExprBuilder) -> Column:
    """Unpivot to one row per year, with ``year`` and the columns from ``build_exprs(year)``."""
    return stack({"year": f"{year}L", **build_exprs(year)} for year in years)


def all_positive(*columns: str) -> str:
    """Return a SQL predicate that checks every column is greater than zero."""
    return "({})".format(" AND ".join(f"{column} > 0" for column in columns))


def positive_price_relative(year: int) -> str:
    """Return SQL for the year-over-year price ratio, null unless both prices are positive."""
    current_col = f"price_{year}"
    previous_col = f"price_{year - 1}"
    return f"if({all_positive(current_col, previous_col)}, {current_col} / {previous_col}, NULL)"
