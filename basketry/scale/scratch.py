"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from basketry import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("scratch tables")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, falls back to a temporary directory in local mode only.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return context.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_dir(spark)}/basketry/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, truncating their lineage.

    The table lasts until the application or scratch scope ends. Unlike a checkpoint, it supports
    column pruning and reports an accurate size, so Spark broadcasts it when it is small enough.
    """
    spark = rows.sparkSession
    path = files.create_temp_dir(spark, f"{get_shared_dir(spark)}/basketry")
    _scoped_scratch_paths.get([]).append(path)
    rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(condition).alias("n"))
    )
    return materialized_df, observation.get["n"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` created inside the block."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            files.delete_owned_dir(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
