"""Strict numeric parsing and null-safe rates.

Spark's built-in cast also accepts ``NaN``, ``Infinity``, ``1.5d`` and hexadecimal floats, none of
which is a valid price, so strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    regexp_replace,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
# Unicode currency symbols, thousands separators and ASCII whitespace.
PRICE_FORMATTING_PATTERN = r"[\p{Sc},\s]"


def is_finite(value: Column) -> Column:
    """Return false for NaN and both infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and space padding; null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse digits with optional sign and space padding as a 64-bit integer; null if invalid."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strip_price_formatting(text: Column) -> Column:
    """Strip formatting, e.g. ``$1,200.50`` to ``1200.50``. Assumes a ``.`` decimal separator."""
    return regexp_replace(text, PRICE_FORMATTING_PATTERN, "")


def growth_rate(level: Column | str, previous_level: Column | str) -> Column:
    """Return growth as a fraction, or null if either level is null or the previous one is zero."""
    return try_divide(level, previous_level) - 1


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), stable across reruns and task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
