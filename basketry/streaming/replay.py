"""Backfill a streaming job from a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, least, lit

from basketry import files
from basketry.sources.store import TableStore
from basketry.streaming.job import StreamJob

# Arrival order expression for feeds with a `received_at` timestamp.
RECEIVED_AT_SECONDS = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
BATCH_BYTES = 64 << 30


def bind_store_to_inputs(store: TableStore, input_paths: Sequence[str]) -> None:
    """Record the backfill's input fingerprint, raising if the store already has a different one."""
    control_path = store.path("backfill.txt")
    fingerprint = files.fingerprint(store.spark, *input_paths)
    stored_fingerprint = files.read_control_file(store.spark, control_path)
    if stored_fingerprint and stored_fingerprint != fingerprint:
        raise FileExistsError(
            f"{store.location} holds a backfill of other input; use a new folder"
        )
    if not stored_fingerprint:
        files.write_control_file(store.spark, control_path, fingerprint)


def replay(
    job: StreamJob,
    df: DataFrame,
    arrival_expr: str,
    n_runs: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay ``df`` through ``job`` in equal-width ranges of the numeric SQL ``arrival_expr``.

    The ranges are staged as partitions in one pass, then moved to the job's inbox one at a time.
    After each move the job resumes from its checkpoint, processes new files in batches of at most
    ``batch_bytes`` and stops, as in a scheduled run. Nothing is staged or moved twice, so an
    interrupted replay is safe to rerun.
    """
    spark = job.store.spark
    staging_dir = job.store.path("staged")
    inbox_dir = job.store.path("inbox")
    if not files.list_committed_dirs(spark, staging_dir):
        arrival = expr(f"coalesce(double({arrival_expr}), 0)")
        lower, upper = (
            bound or 0.0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
        )
        normalized_arrival = (arrival - lower) / (upper - lower or 1)
        range_id = least(floor(normalized_arrival * n_runs), lit(n_runs - 1))
        df.withColumn("span", range_id).write.parquet(
            staging_dir, mode="overwrite", partitionBy="span"
        )
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )

    def process_available_files() -> None:
        job.start(
            reader.parquet(inbox_dir, recursiveFileLookup=True)
        ).awaitTermination()

    if files.exists(spark, inbox_dir):
        process_available_files()
    for name in sorted(
        files.glob_names(spark, f"{staging_dir}/span=*"), key=lambda n: (len(n), n)
    ):
        files.move(
            spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name.replace('=', '-')}"
        )
        process_available_files()
