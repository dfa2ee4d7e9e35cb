"""Hot key detection, and skew-aware joins and shuffles that spread hot groups across tasks.

Most baskets have a few dozen rows, while one may hold a third of a table. Salting every key
would replicate the whole small side of each join, so hot keys are detected first and only those
are salted. Detection affects how work is distributed, never the result.

Detection eagerly runs a small Spark job. When the input is expensive to compute, pass a cheaper
DataFrame with the same hot keys as ``sized_by`` to sample instead.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from basketry.scale.scratch import materialize

HOT_ROWS_SETTING = "spark.basketry.hotGroupRows"
DEFAULT_HOT_ROWS = 100_000

SLICE = "_slice"
_N_SLICES = "_n_slices"
# Input smaller than this times the hot group row threshold (10 MB by default) fits in one task.
_BYTES_PER_ROW = 100
# Expected sample size for the smallest hot group, enough to estimate its size to about 10%.
_PROBES_PER_HOT_GROUP = 100
# Salt buckets are much smaller than a partition, so several can share one without causing skew.
_SLICES_PER_HOT_SIZE = 8
_MOST_LISTED_IDS = 5_000
_MOST_REMEMBERED_PROBES = 256
_LEAST_SPREAD_BYTES = 4 << 20
_FILES_PER_TASK = 2_000
# The size Spark reports for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1

_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple, list[dict]]] = (
    WeakKeyDictionary()
)


def estimate_input_bytes(rows: DataFrame, unknown: int = _UNKNOWN_SIZE) -> int:
    """Return the total size of the source tables of ``rows``, or ``unknown`` without statistics."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    total = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    return total if total < _UNKNOWN_SIZE else unknown


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def count_files(scan: DataFrame) -> int:
    """Return the number of input files in a scan."""
    return len(scan._jdf.inputFiles())


def estimate_max_splits(scan: DataFrame) -> int:
    """Return an upper bound on the number of file splits in a scan."""
    spark = scan.sparkSession
    full_splits = estimate_input_bytes(scan) // _get_max_partition_bytes(spark)
    return count_files(scan) + max(full_splits, spark.sparkContext.defaultParallelism)


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce a scan, without a shuffle, so that each task reads a full split or many files.

    Spark assumes a 4 MB open cost per file, so it creates a task per few dozen files, however tiny.
    """
    spark = scan.sparkSession
    tasks_by_size = estimate_input_bytes(scan) // _get_max_partition_bytes(spark)
    tasks_by_files = count_files(scan) // _FILES_PER_TASK
    return scan.coalesce(
        tasks_by_size + tasks_by_files + 2 * spark.sparkContext.defaultParallelism
    )


def rebalance_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition evenly before expensive per-row work if the scan runs in a single task wave.

    Equal-sized splits can vary widely in row count, and in a single wave the largest sets the
    runtime. Over many waves the load evens out, and tiny input is not worth a shuffle.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    should_rebalance = (
        _LEAST_SPREAD_BYTES
        <= estimate_input_bytes(rows)
        <= n_cores * _get_max_partition_bytes(spark)
    )
    return rows.repartition(2 * n_cores) if should_rebalance else rows


def _fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hint_hash_join_if_small(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a stored table with unique keys to avoid sorting the other side.

    A hash table cannot spill, so each partition of ``lookup`` must be small enough to broadcast.
    """
    spark = lookup.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    use_hash_join = (
        threshold
        < estimate_input_bytes(lookup)
        <= threshold * get_shuffle_partitions(spark)
    )
    return lookup.hint("shuffle_hash") if use_hash_join else lookup


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with a broadcast hint, or None if no group is too large for one task.

    A group is hot if it would fill half a shuffle partition by itself and has at least
    ``spark.basketry.hotGroupRows`` rows. There can be at most two such groups per partition,
    which bounds the result regardless of input size. Sizes are estimated from a small sample of
    the key columns; input that fits in one task is not sampled. Recent results are cached per
    session to avoid resampling the same keys of the same input.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    n_bytes = estimate_input_bytes(rows)
    if n_bytes < min_rows * _BYTES_PER_ROW:
        return None
    key_rows = rows.select(*keys)
    max_groups = 2 * get_shuffle_partitions(spark)
    cache_key = (
        key_rows.semanticHash(),
        key_rows.schema.json(),
        n_bytes,
        min_rows,
        max_groups,
    )
    session_cache = _hot_key_cache.setdefault(spark, {})
    hot_keys = session_cache.get(cache_key)
    if hot_keys is None:
        if len(session_cache) >= _MOST_REMEMBERED_PROBES:
            session_cache.clear()
        hot_keys = session_cache[cache_key] = _probe(key_rows, min_rows, max_groups)
    if not hot_keys:
        return None
    schema = to_arrow_schema(key_rows.schema).append(pa.field(_N_SLICES, pa.int32()))
    return broadcast(spark.createDataFrame(pa.Table.from_pylist(hot_keys, schema)))


def _probe(key_rows: DataFrame, least_rows: int, most_groups: int) -> list[dict]:
    """Sample ``key_rows`` and return each hot key with its number of salt buckets."""
    fraction = min(1.0, _PROBES_PER_HOT_GROUP / least_rows)
    keys = key_rows.columns
    sizes = (
        key_rows.sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg((count("*") / fraction).alias("n_rows"), grouping_id().alias("is_total"))
        .where(col("n_rows") >= least_rows)
        .orderBy(desc("is_total"), desc("n_rows"))
        .take(1 + most_groups)
    )
    if not sizes:
        return []
    total, *groups = sizes
    threshold = max(least_rows, total.n_rows / most_groups)
    return [
        {
            **group.asDict(),
            _N_SLICES: math.ceil(_SLICES_PER_HOT_SIZE * group.n_rows / threshold),
        }
        for group in groups
        if group.n_rows >= threshold
    ]


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into a ``(regular, hot)`` pair of DataFrames."""
    return null_safe_join(rows, hot_keys, keys, "anti"), null_safe_join(
        rows, hot_keys, keys, "semi"
    )


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_hash: Column
) -> DataFrame:
    salt = coalesce(pmod(salt_hash, col(_N_SLICES)), lit(0)).cast("int")
    return (
        null_safe_join(rows, hot_keys, keys, "left")
        .withColumn(SLICE, salt)
        .drop(_N_SLICES)
    )


def with_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a salt column: 0 for regular keys and a hash bucket for hot keys.

    The hash includes the input partition ID, so even identical rows can get different salts.
    Unlike a random number, it is stable across task retries. Doubles are excluded to keep it
    stable, as a recomputed sum may differ in its last digit.
    """
    hash_cols = (
        name for name, dtype in rows.dtypes if dtype in ("string", "bigint", "int")
    )
    return _add_salt(rows, hot_keys, keys, xxhash64(spark_partition_id(), *hash_cols))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` with few rows per key.

    ``how`` is inner, left, semi or anti. A lookup within Spark's broadcast threshold is
    broadcast, which makes skew harmless. A larger one is shuffled, with the rows of hot keys
    salted and their lookup rows replicated to every salt bucket.
    """
    join = null_safe_join if null_safe else DataFrame.join
    if _fits_broadcast(lookup):
        return join(rows, broadcast(lookup), list(on), how)
    hot_keys = find_hot_keys(rows if sized_by is None else sized_by, on)
    if hot_keys is None:
        return join(rows, lookup, list(on), how)
    all_salts = F.expr(f"explode(sequence(0, coalesce({_N_SLICES}, 1) - 1))")
    replicated_df = (
        null_safe_join(lookup, hot_keys, on, "left")
        .withColumn(SLICE, all_salts)
        .drop(_N_SLICES)
    )
    return join(with_salt(rows, hot_keys, on), replicated_df, [*on, SLICE], how).drop(
        SLICE
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row using a window, or a join if any key is hot."""
    if find_hot_keys(rows if sized_by is None else sized_by, keys) is None:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    agg_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(rows, agg_df, keys, null_safe=True, sized_by=sized_by)


def make_group_filter(groups: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters to rows whose integer ``key`` occurs in ``groups``.

    A small set of IDs becomes a predicate that is pushed down to Parquet scans. A larger set is
    materialized and semi-joined, so it is computed once and its actual size can allow a broadcast.
    """
    ids = groups.select(key).distinct()
    id_rows = ids.take(_MOST_LISTED_IDS + 1)
    if len(id_rows) > _MOST_LISTED_IDS:
        materialized_ids = materialize(ids)
        return lambda rows: salted_join(rows, materialized_ids, [key], "semi")
    predicate = f"{key} IN ({', '.join(f'{row[key]:d}L' for row in id_rows) or 'NULL'})"
    return lambda rows: rows.where(predicate)


def repartition_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    member: str | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Repartition once so that later steps per group, or per ``member`` of one, need no shuffle.

    Regular groups stay in one partition, so they are fully aggregated before the next shuffle.
    Hot groups are salted by member, and later steps must then group by :func:`get_partition_keys`.
    If a single member is also hot, the rows are not repartitioned, and each later aggregation
    reduces them on the map side before shuffling on its own, finer-grained keys.
    """
    if not keys:
        return rows
    sizing_df = rows if sized_by is None else sized_by
    hot_keys = find_hot_keys(sizing_df, keys)
    if hot_keys is None:
        return rows.repartition(*keys)
    if member is None or find_hot_keys(sizing_df, [*keys, member]) is not None:
        return rows
    return _add_salt(rows, hot_keys, keys, xxhash64(member)).repartition(*keys, SLICE)


def get_partition_keys(rows: DataFrame, *keys: str) -> list[str]:
    """Return ``keys``, plus the salt column if :func:`repartition_by_group` added one.

    ``keys`` must include the member column. The salt is derived from it, so the grouping is
    unchanged; including it tells Spark that each member's rows are already co-located.
    """
    return [*keys, SLICE] if SLICE in rows.columns else list(keys)
