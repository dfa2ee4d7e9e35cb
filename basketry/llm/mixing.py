"""Interleave sources to target weights with Pfair scheduling, using only Spark built-ins.

For a source with weight ``w``, block ``k`` (zero-based) is released at slot ``floor(k / w)`` and
must be scheduled before slot ``ceil((k + 1) / w)``. Each slot goes to the released block with the
earliest deadline. After any ``t`` slots, each source is less than one block from ``w * t``.

Weights are integer shares. Their sum is the period, which may be as long as the corpus. The
schedule is periodic, so at most one period is computed and later slots are derived arithmetically.

Slots are assigned in parallel. Blocks are ranked by deadline, and since no block waits for one of
lower priority, prefix sums determine which slots go to the higher-priority half. Repeated bisection
resolves the rank of each slot's block, one bit at a time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    getbit,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from basketry.llm.frames import unpack_row, pack_row
from basketry.scale.scratch import materialize
from basketry.scale.skew import null_safe_join, salted_join, get_shuffle_partitions

# Number of low-order rank bits resolved within a single task. Does not affect results.
_TASK_BITS = 12
# Broadcast schedules up to this many slots, since very many documents may join to each row.
_BROADCAST_SLOTS = 1 << 16


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return call_function("div", block.cast("decimal(19)") * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return call_function(
        "div", (block + 1).cast("decimal(19)") * period + share - 1, share
    )


def _normalise_size(size: Column | None) -> Column:
    return greatest(lit(1) if size is None else size, lit(0)).cast("bigint")


def _count_blocks(size: Column, block_size: int) -> Column:
    return greatest(
        call_function("div", size + (block_size - 1), lit(block_size)), lit(1)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(column).over(_preceding_rows(window)), lit(0))


def compute_temperature_shares(
    docs: DataFrame,
    temperature: float = 2.0,
    *,
    size: Column | None = None,
    block_size: int = 1,
) -> DataFrame:
    """Compute weights ``(source, share)`` that downsample large sources and never upsample.

    Sources up to the mean size are kept in full. A source ``r`` times the mean is scaled to
    ``r ** (1 / temperature)`` times the mean. A share is the target number of blocks. Every source
    with at least one document gets a share, including the null source.
    """
    blocks = _count_blocks(F.sum(_normalise_size(size)), block_size).alias("blocks")
    source_sizes = materialize(docs.groupBy("source").agg(blocks))
    mean_blocks = lit(source_sizes.agg(avg("blocks")).first()[0] or 1.0)
    scaled_blocks = ceil(
        mean_blocks * F.pow(col("blocks") / mean_blocks, 1 / temperature)
    )
    return source_sizes.select("source", least("blocks", scaled_blocks).alias("share"))


def _range_partition(rows: DataFrame, n_partitions: int, *order: str) -> DataFrame:
    # Range boundaries are non-deterministic, so materialize the partitions before they are reused.
    partitioned = rows.repartitionByRange(n_partitions, *order)
    return materialize(partitioned.withColumn("piece", spark_partition_id()))


def _rank_blocks(
    shares: DataFrame, period: int, n_slots: int, n_partitions: int
) -> DataFrame:
    """Return ``(source, turn, release, rank)`` for blocks released before slot ``n_slots``."""
    stride = 1 << _TASK_BITS
    turn = col("turn")
    share = col("share")
    last_turn = call_function(
        "div", share.cast("decimal(19)") * n_slots - 1, lit(period)
    )
    blocks = (
        shares.filter("share > 0")
        .withColumn("last", last_turn)
        .withColumn("first", expr(f"explode(sequence(0L, last, {stride}L))"))
        .repartition(n_partitions, "source", "first")
        .withColumn(
            "turn", expr(f"explode(sequence(first, least(first + {stride - 1}, last)))")
        )
        .select(
            "source",
            "turn",
            _release_slot(turn, share, period).alias("release"),
            _deadline_slot(turn, share, period).alias("deadline"),
        )
    )
    partitioned = _range_partition(blocks, n_partitions, "deadline", "source")
    offset = _exclusive_prefix_sum("count", Window.orderBy("piece")).alias("start")
    offsets = partitioned.groupBy("piece").count().select("piece", offset)
    local_rank = (
        row_number().over(Window.partitionBy("piece").orderBy("deadline", "source")) - 1
    )
    ranked = partitioned.join(broadcast(offsets), "piece").withColumn(
        "rank", col("start") + local_rank
    )
    return materialize(ranked.select("source", "turn", "release", "rank"))


def _add_backlog(events: DataFrame) -> DataFrame:
    """Add each ``band``'s pending high-priority block count at the start of each time partition."""
    window = Window.partitionBy("band").orderBy("piece")
    min_balance = F.min(col("before") + col("lowest")).over(_preceding_rows(window))
    backlogs = (
        events.groupBy("band", "piece")
        .agg(F.sum("step").alias("step"), F.min("balance").alias("lowest"))
        .withColumn("before", _exclusive_prefix_sum("step", window))
        .select(
            "band",
            "piece",
            (col("before") - least(min_balance, lit(0))).alias("backlog"),
        )
    )
    return events.join(backlogs, ["band", "piece"])


def _resolve_rank_bit(events: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in the rank of each slot not used by the higher-priority half of its band.

    A band groups blocks and slots whose ranks match above ``bit``. Each high-priority release
    increments its balance and each slot decrements it. A slot is free if it sets a new minimum.
    """
    rank, is_slot = col("rank"), col("is_slot")
    window = Window.partitionBy("band", "piece").orderBy("time", "is_slot")
    step = when(is_slot, -1).otherwise(1 - getbit(rank, lit(bit)))
    banded = events.withColumns({"band": shiftright(rank, bit + 1), "step": step})
    banded = banded.withColumn(
        "balance", _exclusive_prefix_sum("step", window) + col("step")
    )
    banded = (
        _add_backlog(banded)
        if bit >= _TASK_BITS
        else banded.withColumn("backlog", lit(0))
    )
    min_balance = least(F.min("balance").over(_preceding_rows(window)), -col("backlog"))
    is_free = is_slot & (col("balance") < min_balance)
    updated_rank = rank + shiftleft(is_free.cast("bigint"), bit)
    return banded.select("time", "is_slot", updated_rank.alias("rank"), "piece")


def _build_edf_schedule(shares: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Schedule the first ``n_slots`` earliest-deadline-first, as ``(source, turn, phase)`` rows."""
    if not n_slots:
        return shares.selectExpr("source", "0L AS turn", "0L AS phase").limit(0)
    spark = shares.sparkSession
    n_partitions = min(get_shuffle_partitions(spark), (n_slots >> _TASK_BITS) + 1)
    ranked_blocks = _rank_blocks(shares, period, n_slots, n_partitions)
    n_bits = (ranked_blocks.count() - 1).bit_length()
    slots = spark.range(n_slots).selectExpr(
        "id AS time", "true AS is_slot", "0L AS rank"
    )
    events = slots.union(ranked_blocks.selectExpr("release", "false", "rank"))

    # Range-partition wide bands by time. Once a band fits in one task, partition by band instead.
    if n_bits > _TASK_BITS:
        events = _range_partition(events, n_partitions, "time", "is_slot", "rank")
    for bit in reversed(range(_TASK_BITS, n_bits)):
        events = materialize(_resolve_rank_bit(events, bit))
    events = events.withColumn("piece", shiftright("rank", _TASK_BITS))
    events = events.repartition(n_partitions, "piece")
    for bit in reversed(range(min(n_bits, _TASK_BITS))):
        events = _resolve_rank_bit(events, bit)
    assignments = events.filter("is_slot").join(ranked_blocks, "rank")
    schedule = materialize(assignments.selectExpr("source", "turn", "time AS phase"))
    return broadcast(schedule) if n_slots <= _BROADCAST_SLOTS else schedule


def _assign_slots(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add the ``slot`` of each ``(source, share, block)``, or null if the source has no share."""
    keyed_blocks = blocks.withColumn(
        "turn", coalesce(col("block") % col("share"), "block")
    )
    scheduled = null_safe_join(keyed_blocks, schedule, ["source", "turn"], "left")
    return scheduled.withColumn("slot", expr(f"(block div share) * {period} + phase"))


def interleave_sources(
    docs: DataFrame,
    shares: DataFrame,
    size: Column | None = None,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add each document's target ``weight``, ``block, release, deadline, slot`` and ``selected``.

    ``shares (source, share)`` holds integer weights; unlisted sources are grouped under its null
    source. Each source is randomly ordered by ``seed`` and split into blocks of ``block_size``
    documents, or units of ``size`` if given; a document belongs to the block in which it starts.
    ``selected`` flags the mix: all slots before the first one whose source is exhausted. Later
    slots continue the ordering with the remaining sources.

    Offsets within a source are computed in parallel over hash ranges, regardless of its size.
    Scheduling cost grows with the number of slots up to the last deadline, capped at one period.

    All rows and columns are preserved, but output columns overwrite inputs of the same name. A
    source without a positive share has null times and is not selected, and a source with a share
    but no documents ends the mix at its first slot. Deadline ties are broken by source name.
    Duplicate rows and null ids each get a position, a null size is 0, and the text is not used.
    """
    total_share = nullif(greatest(F.sum("share"), lit(0)).cast("bigint"), lit(0)).alias(
        "share"
    )
    shares = materialize(shares.groupBy("source").agg(total_share))
    period = shares.agg(F.sum("share")).first()[0] or 0

    range_bits = get_shuffle_partitions(docs.sparkSession).bit_length() + 3
    sort_key = xxhash64(lit(seed), "doc_id")
    hashed_docs = salted_join(
        docs.select(
            pack_row(),
            "source",
            _normalise_size(size).alias("size"),
            sort_key.alias("lot"),
        ),
        shares.selectExpr("source", "source AS listed"),
        ["source"],
        "left",
    ).selectExpr(
        "row", "listed AS source", "size", "lot", f"lot >> {64 - range_bits} AS part"
    )
    range_sizes = hashed_docs.groupBy("source", "part").agg(F.sum("size").alias("size"))
    range_sizes = materialize(null_safe_join(range_sizes, shares, ["source"], "left"))

    # Use a struct join key: null-safe keys would stop the window from reusing the join's shuffle.
    join_key = struct("source", "part").alias("key")
    range_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("source").orderBy("part")
    ).alias("start")
    offset = col("start") + _exclusive_prefix_sum(
        "size", Window.partitionBy("key").orderBy("lot")
    )
    blocks = (
        hashed_docs.select("*", join_key)
        .join(range_sizes.select(join_key, "share", range_offset), "key")
        .withColumn("block", call_function("div", offset, lit(block_size)))
        .select("row", "source", "share", "block")
    )

    block, share = col("block"), col("share")
    block_counts = range_sizes.groupBy("source").agg(
        _count_blocks(F.sum("size"), block_size).alias("block")
    )
    source_stats = null_safe_join(shares, block_counts, ["source"], "left")
    n_slots = min(
        source_stats.agg(F.max(_deadline_slot(block, share, period))).first()[0] or 0,
        period,
    )
    schedule = _build_edf_schedule(shares, period, n_slots)
    first_missing_blocks = _assign_slots(
        source_stats.fillna({"block": 0}), schedule, period
    )
    cutoff_slot = first_missing_blocks.agg(F.min("slot")).first()[0]

    return unpack_row(
        _assign_slots(blocks, schedule, period),
        weight=share / period,
        block=block,
        release=_release_slot(block, share, period),
        deadline=_deadline_slot(block, share, period),
        slot=col("slot"),
        selected=coalesce(col("slot") < (cutoff_slot or 0), lit(False)),
    )
