"""Write CSV exports, and read text and CSV files with row numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from basketry import files
from basketry.functions.years import alias_exprs
from basketry.scale.skew import (
    count_files,
    estimate_max_splits,
    coalesce_small_files,
    get_shuffle_partitions,
)

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use Hadoop's local file system without checksums. Disabling the cache scopes it to one write.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# The offsets for this many input splits take up tens of megabytes.
_MAX_BROADCAST_SPLITS = 1_000_000
# File open overhead is negligible up to this many files.
_FILE_COUNT_THRESHOLD = 100
# Matches files that fit in a single row and have an uncompressed file extension.
_IS_SMALL_UNCOMPRESSED_FILE = f"(_metadata.file_size <= {1 << 20} AND _metadata.file_name RLIKE '(?i)[.](csv|txt)$')"


def export_csv(df: DataFrame, location: str, order_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV directory, writing numbers at full precision and nulls as empty fields.

    With ``order_by``, rows are globally sorted across files in file name order. The sort uses range
    partitioning, so large exports are written in parallel. It scans ``df`` twice, so pass a
    materialized table.
    """
    files.check_safe_to_overwrite(df.sparkSession, location)
    output_df = df.orderBy(*order_by) if order_by else df
    output_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(location)


def export_csv_per_group(
    df: DataFrame,
    location: str,
    partition_col: str,
    sort_col: str,
    output_cols: Sequence[str],
    projection: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write ``output_cols`` like :func:`export_csv`, partitioned into ``COLUMN=VALUE`` directories.

    Large groups are split into several files, each with a header, sorted by ``sort_col``. Sampling
    the range boundaries means ``df`` is scanned twice. Compute expensive columns in ``projection``,
    a row-wise transform that runs once, after the sort, and must retain ``partition_col``.

    For small groups, file creation dominates the write cost, so Hadoop's hidden ``.crc`` checksum
    files are disabled on mounted file systems.
    """
    files.check_safe_to_overwrite(df.sparkSession, location)
    ranged_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), partition_col, sort_col
    )
    sorted_df = projection(ranged_df.sortWithinPartitions(partition_col, sort_col))
    writer = sorted_df.select(partition_col, *output_cols).write.partitionBy(
        partition_col
    )
    if files.qualify_path(df.sparkSession, location).startswith("file:"):
        writer = writer.options(**_NO_CHECKSUM_FILES)
    writer.options(**CSV_OPTIONS, partitionOverwriteMode="static").csv(
        location, mode="overwrite"
    )


def _with_row_numbers(
    scan_df: DataFrame, output_col: str, restart_per_file: bool
) -> DataFrame:
    """Add ``file_path`` and a 1-based row number to a file scan.

    Each task assigns increasing IDs as it reads. A first pass finds each split's ID range and
    derives the offset that converts those IDs to row numbers. The rows are shuffled only if there
    are too many splits to broadcast the offsets.
    """
    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start AS _start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS _split",
        "monotonically_increasing_id() AS _count",
    )
    # Coalesce after assigning IDs so that they do not depend on how partitions are merged.
    coalesced_df = coalesce_small_files(indexed_df)
    partition_key = (
        "file_path" if restart_per_file else regexp_replace("file_path", "/[^/]*$", "")
    )
    running_window = Window.partitionBy(partition_key).orderBy("file_path", "_start")
    offsets_df = (
        coalesced_df.groupBy("file_path", "_start", "_split")
        .agg(
            *alias_exprs(_first="min(_count)", _last="max(_count)", _n_rows="count(*)")
        )
        .withColumn("_shift", F.sum("_n_rows").over(running_window) - col("_last"))
        .select("_split", "_first", "_last", "_shift")
    )
    if estimate_max_splits(scan_df) <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    row_number = when(
        expr("_count BETWEEN _first AND _last"), expr("_count + _shift")
    ).otherwise(
        raise_error(
            concat("file_path", lit(" changed or was split anew while being read"))
        )
    )
    joined_df = coalesced_df.join(offsets_df, "_split", "left")
    return joined_df.select(*scan_df.columns, "file_path", row_number.alias(output_col))


def _read_lines_from_splits(scan_df: DataFrame) -> DataFrame:
    return _with_row_numbers(scan_df, "line_no", restart_per_file=True).selectExpr(
        "file_path", "line_no", "value AS line_text"
    )


def _read_lines_from_whole_files(scan_df: DataFrame) -> DataFrame:
    """Split files into lines, ignoring a BOM and trailing newline as Spark's text reader does."""
    text = regexp_replace(col("content").cast("string"), r"\A\ufeff", "")
    split_df = scan_df.select("_metadata.file_path", split(text, "\n").alias("pieces"))
    lines = expr(
        "slice(pieces, 1, array_size(pieces) - int(element_at(pieces, -1) = ''))"
    )
    return (
        coalesce_small_files(split_df)
        .select("file_path", posexplode(lines))
        .selectExpr("file_path", "pos + 1L AS line_no", "col AS line_text")
    )


def read_lines(
    spark: SparkSession, location: str, name_pattern: str = "*"
) -> DataFrame:
    """Read a text file, or a directory recursively, as ``file_path, line_no, line_text``.

    Spark's text reader has high per-file overhead, and numbering its lines takes two passes. When
    there are many files, small uncompressed ones are read whole, in one pass and without a shuffle.
    """
    glob_options = {} if name_pattern == "*" else {"pathGlobFilter": name_pattern}
    options = {"recursiveFileLookup": True, **glob_options}
    line_reader = spark.read.options(**options, lineSep="\n")
    binary_df = spark.read.load(location, "binaryFile", **options)
    if count_files(binary_df) <= _FILE_COUNT_THRESHOLD:
        return _read_lines_from_splits(line_reader.text(location))
    lines = _read_lines_from_whole_files(binary_df.filter(_IS_SMALL_UNCOMPRESSED_FILE))
    needs_text_reader = f"NOT {_IS_SMALL_UNCOMPRESSED_FILE}"
    if binary_df.filter(needs_text_reader).isEmpty():
        return lines
    return lines.unionByName(
        _read_lines_from_splits(line_reader.text(location).filter(needs_text_reader))
    )


def read_export(
    spark: SparkSession, location: str, schema: StructType, numbered: bool = False
) -> DataFrame:
    """Read a CSV export and cast it to ``schema``, matching columns by header name.

    ``numbered`` adds ``row_no``, a 1-based row number across all files in file name order.
    """
    raw_df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).csv(location)
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    if numbered:
        return _with_row_numbers(raw_df, "row_no", restart_per_file=False).selectExpr(
            *cast_exprs, "row_no"
        )
    return raw_df.selectExpr(*cast_exprs)
