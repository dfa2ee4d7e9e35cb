"""Read and write named result tables under a common location."""

import hashlib
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketry import files
from basketry.scale.scratch import make_unique_path

Result = TypeVar("Result")

NAMESPACE_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def derive_namespace(location: str) -> str:
    """Derive a namespace from a hash of ``location`` to avoid table name collisions."""
    return f"basketry_{hashlib.sha256(location.encode()).hexdigest()[:16]}"


class TableStore:
    """A collection of Parquet tables, each in its own subdirectory of ``location``.

    The location defaults to a new directory in the shared scratch space. If ``namespace`` is
    given, tables are also registered in the session catalog, and the namespace is created if it
    does not exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or make_unique_path(spark, "results")
        )
        self.namespace = namespace
        self._schemas: dict[str, StructType] = {}
        if namespace is not None:
            if not NAMESPACE_PATTERN.fullmatch(namespace):
                raise ValueError(f"{namespace!r} is not a valid namespace")
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :location",
                {"location": self.location},
            )

    def path(self, name: str) -> str:
        """Return the path of a table or export."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in storage or in the catalog."""
        if self.namespace and self.spark.catalog.tableExists(
            f"{self.namespace}.{name}"
        ):
            return True
        return files.exists(self.spark, self.path(name))

    def register(self, name: str) -> None:
        """Register a stored table in the catalog if it is not already registered."""
        qualified_name = f"{self.namespace}.{name}"
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(qualified_name, self.path(name), "parquet")

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame backed by the written files."""
        files.check_safe_to_overwrite(self.spark, self.path(name))
        writer = (
            df.write.format("parquet").mode("overwrite").option("path", self.path(name))
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        if self.namespace:
            writer.saveAsTable(f"{self.namespace}.{name}")
        else:
            writer.save()
        self._schemas[name] = df.schema
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return run_concurrently(self.spark, *writes)

    def replace_partition(
        self, name: str, df: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite one partition of a table, leaving the other partitions untouched."""
        df.drop(column).write.parquet(
            f"{self.path(name)}/{column}={value}", mode="overwrite"
        )
        if self.namespace:
            self.spark.catalog.recoverPartitions(f"{self.namespace}.{name}")
