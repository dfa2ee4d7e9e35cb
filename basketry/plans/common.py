"""Helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from basketry.defaults import BASKET_KEYS
from basketry.operators.screening import accepted, get_rejections
from basketry.scale.scratch import materialize
from basketry.sources.store import TableStore


def publish_with_rejections(
    store: TableStore, name: str, validated: DataFrame, by: Sequence[str] = BASKET_KEYS
) -> DataFrame:
    """Overwrite ``NAME`` and ``NAME_refused`` from one materialized result and return ``NAME``."""
    materialized = materialize(validated)
    tables = {
        name: accepted(materialized),
        f"{name}_refused": get_rejections(materialized, by),
    }
    return store.replace_all(**tables)[0]
