"""Reject invalid baskets individually without failing the whole job.

An operator that can reject its input returns a *screened* DataFrame: its result with an extra
``refusal`` column, which is null on accepted rows and holds the reason on rejected ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketry.defaults import BASKET_KEYS


def first_matching_reason(**conditions: str) -> Column:
    """Return the name of the first SQL condition that is true, or null if none is."""
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return expr(f"CASE {branches} END")


def accepted(screened: DataFrame) -> DataFrame:
    """Return the accepted rows without the ``refusal`` column."""
    return screened.filter("refusal IS NULL").drop("refusal")


def get_rejections(screened: DataFrame, by: Sequence[str] = BASKET_KEYS) -> DataFrame:
    """Return one row per rejected group, with its ``reason``."""
    rejected = screened.filter("refusal IS NOT NULL")
    return rejected.groupBy(*by).agg(F.min("refusal").alias("reason"))
