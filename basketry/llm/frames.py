"""DataFrame and column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8, struct

from basketry.scale.skew import repartition_by_group


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct built by :func:`pack_row`, adding or replacing the given ``columns``."""
    row = col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def doc_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitise_text() -> Column:
    """Make ``text`` safe for kernels to decode: null becomes empty and invalid UTF-8 U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the highest ``order_col`` for each ``key``, dropping null keys.

    With a hot key, each task deduplicates locally first, so its duplicates are not all shuffled
    to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(desc(order_col)))
    partitioned_df = repartition_by_group(df.filter(col(key).isNotNull()), [key])
    return (
        partitioned_df.withColumn("place", row_number).filter("place = 1").drop("place")
    )
