"""Number formatting for reports. Nothing else in the library rounds a published value."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, when

# Display formats: levels and gaps, growth rates, and the placeholder for a missing value.
LEVEL_FORMAT = "%.3f"
RATE_FORMAT = "%.1f%%"
MISSING = "—"


def _format_or_missing(pattern: str, value: Column) -> Column:
    # Adding zero normalises -0.0 to 0.0.
    return when(value.isNull(), MISSING).otherwise(format_string(pattern, value + 0.0))


def format_level(level: Column) -> Column:
    """Format a level to three decimal places, rounding half away from zero, e.g. ``0.040``."""
    return _format_or_missing(LEVEL_FORMAT, level)


def format_rate(rate: Column) -> Column:
    """Format a fraction as a percentage with one decimal place, e.g. ``2.5%``."""
    return _format_or_missing(RATE_FORMAT, rate * 100)


def format_year(year: Column) -> Column:
    """Format a year as a string, using the missing-value placeholder for null."""
    return coalesce(year.cast("string"), lit(MISSING))
