"""Remove boilerplate lines repeated across a host's pages, using only Spark built-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    pmod,
    sequence,
    size,
    split,
    sqrt,
    transform,
    xxhash64,
)

from basketry.llm.frames import unpack_row, pack_row
from basketry.scale.scratch import materialize
from basketry.scale.skew import salted_join

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return ``(host, key)`` for lines on over ``ratio`` of a host's pages, and ``min_pages``+."""
    line_hashes = array_distinct(transform(split("text", "\n"), _hash_line))
    repeated_lines = (
        pages.select("host", explode_outer(line_hashes).alias("key"))
        .filter(col("key") != _hash_line(lit("")))
        .groupBy("host", "key")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    host_totals = materialize(pages.groupBy("host").agg(count("*").alias("host_pages")))
    line_stats = salted_join(
        repeated_lines, host_totals, ["host"], null_safe=True, sized_by=pages
    )
    return line_stats.filter(col("n_pages") / col("host_pages") > ratio).select(
        "host", "key"
    )


def _bucket_keys(keys: Column) -> Column:
    """Split n keys into about sqrt(n) hash buckets, since Spark searches arrays linearly."""
    n_buckets = ceil(sqrt(size(keys)))
    return transform(
        sequence(lit(0), n_buckets - 1),
        lambda bucket_id: F.filter(keys, lambda key: pmod(key, n_buckets) == bucket_id),
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of their host's pages.

    ``host`` is any expression, such as ``try_parse_url(url, 'HOST')``. A line must also appear on
    at least ``min_pages`` pages, so small sites do not lose all their content. Lines are trimmed
    and compared by 64-bit hash; blank lines are kept. Adds ``n_lines`` and ``n_dropped``.

    Only hashes are shuffled for counting. Regardless of page count, a host's boilerplate list is
    bounded by ``1 / ratio`` times its mean lines per page. The lists are broadcast if small enough,
    which avoids shuffling the texts; otherwise the join is salted for large hosts.

    All rows and columns are preserved, but output columns overwrite inputs of the same name. A null
    text stays null, has zero lines, and counts as a page. Null hosts form one group, duplicate rows
    count as separate pages, and a page containing only boilerplate becomes an empty string.
    """
    boilerplate = _find_boilerplate_lines(
        pages.select(host.alias("host"), "text"), ratio, min_pages
    )
    by_host = boilerplate.groupBy("host").agg(collect_list("key").alias("keys"))
    host_buckets = materialize(
        by_host.select("host", _bucket_keys(col("keys")).alias("shelves"))
    )
    keyed_pages = pages.select(
        pack_row(), host.alias("host"), xxhash64("text").alias("salt")
    )
    buckets = col("shelves")
    text = col("row.text")

    def is_content(line: Column) -> Column:
        line_hash = _hash_line(line)
        bucket = get(buckets, pmod(line_hash, array_size(buckets)).cast("int"))
        return buckets.isNull() | ~array_contains(bucket, line_hash)

    def count_lines(column: str) -> Column:
        return coalesce(array_size(column), lit(0)).cast("bigint")

    cleaned = (
        salted_join(keyed_pages, host_buckets, ["host"], "left", null_safe=True)
        .withColumn("lines", split(text, "\n"))
        .withColumn("kept", F.filter("lines", is_content))
    )
    return unpack_row(
        cleaned,
        text=array_join("kept", "\n"),
        n_lines=count_lines("lines"),
        n_dropped=count_lines("lines") - count_lines("kept"),
    )
