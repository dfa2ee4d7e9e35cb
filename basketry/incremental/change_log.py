"""Versioned tables on plain Parquet.

Parquet cannot update rows in place, and the cost of a full rewrite per batch grows with table
size. Each change is therefore written once to its own directory, and directories are merged on
read. A directory is visible only once it has a ``_SUCCESS`` marker, and committed versions are
immutable, so an interrupted writer can safely retry its last write.

To keep the cost of a batch proportional to its changes, the newest directories are compacted when
there are too many, and large directories are bucketed so that readers can prune unneeded buckets.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from basketry import files
from basketry.scale.skew import make_group_filter, estimate_input_bytes, salted_join
from basketry.sources.store import TableStore

BUCKET_BYTES_CONF_KEY = "spark.basketry.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20
MAX_LOG_DIRS = 6
_MAX_BUCKET_BITS = 16


class AffectedGroups:
    """The groups affected by a batch, identified by the integer column ``key``."""

    def __init__(self, rows: DataFrame, key: str):
        self._ids = rows.select(key)
        self.keep = make_group_filter(rows, key)

    def buckets(self, n_buckets: int) -> set[int]:
        """Return the bucket ids of the affected groups, given ``n_buckets`` buckets."""
        bucket_ids_df = self._ids.select(pmod(self._ids[0], lit(n_buckets))).distinct()
        return {bucket for (bucket,) in bucket_ids_df.collect()}


class _VersionRange(NamedTuple):
    """The inclusive range of versions stored in one directory."""

    first: int
    last: int

    @property
    def folder(self) -> str:
        return f"version-{self.first}" + (
            f"-{self.last}" if self.last > self.first else ""
        )


class AppendLog:
    """A table in which each version appends rows.

    Rows are bucketed and sorted by the integer column ``group``, so that reading a few groups skips
    most files and pages. ``shrink`` drops superseded rows during compaction.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: str,
        group: str | None = None,
        shrink: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = store.spark
        self.location = store.path(name)
        self.schema = StructType.fromDDL(schema)
        self.group, self._shrink = group, shrink
        self._bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_CONF_KEY, str(DEFAULT_BUCKET_BYTES))
        )
        self._written_here: set[_VersionRange] = set()

    def _stored(self) -> list[_VersionRange]:
        names = files.list_committed_dirs(self.spark, f"{self.location}/version-*")
        return [
            _VersionRange(int(name.split("-")[1]), int(name.split("-")[-1]))
            for name in names
        ]

    def _in_use(self, as_of: int | None = None) -> list[_VersionRange]:
        """Return the fewest ranges that cover every version up to ``as_of``, oldest first."""
        committed, spans = self._stored(), []
        for span in sorted(committed, key=lambda span: (span.first, -span.last)):
            if (as_of is None or span.last <= as_of) and (
                not spans or span.first > spans[-1].last
            ):
                spans.append(span)
        for compacted in committed:
            if as_of is not None and compacted.first <= as_of < compacted.last:
                n_covered = sum(
                    s.last - s.first + 1 for s in spans if s.first >= compacted.first
                )
                if n_covered <= as_of - compacted.first:
                    raise LookupError(
                        f"version {as_of} of {self.location} has been merged away"
                    )
        return spans

    def _paths(self, span: _VersionRange, touched: AffectedGroups | None) -> list[str]:
        version_dir = f"{self.location}/{span.folder}"
        bucket_dirs = (
            files.glob_names(self.spark, f"{version_dir}/bucket_of_*")
            if touched
            else []
        )
        if not bucket_dirs:
            return [version_dir]
        column = bucket_dirs[0].partition("=")[0]
        affected = {
            f"{column}={n}"
            for n in touched.buckets(int(column.removeprefix("bucket_of_")))
        }
        return [
            f"{version_dir}/{bucket}" for bucket in bucket_dirs if bucket in affected
        ]

    def _scan(
        self, spans: Sequence[_VersionRange], touched: AffectedGroups | None = None
    ) -> DataFrame:
        paths = [path for span in spans for path in self._paths(span, touched)]
        if not paths:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*nulls)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return touched.keep(df) if touched else df

    def _write(self, span: _VersionRange, rows: DataFrame, n_bytes: int = 0) -> None:
        # An odd bucket count also distributes ids evenly when their stride is a power of two.
        n_buckets = (
            2 ** min((n_bytes // self._bucket_bytes).bit_length(), _MAX_BUCKET_BITS) - 1
        )
        rows = rows.select(*self.schema.names)
        partition_cols = []
        if self.group and n_buckets > 1:
            partition_cols = [f"bucket_of_{n_buckets}"]
            rows = rows.withColumn(*partition_cols, pmod(self.group, lit(n_buckets)))
            rows = rows.hint("rebalance", *partition_cols)
        if self.group:
            rows = rows.sortWithinPartitions(*partition_cols, self.group)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(
            f"{self.location}/{span.folder}",
            mode="overwrite",
            partitionBy=partition_cols,
        )
        self._written_here.add(span)

    def _merged(
        self, spans: Sequence[_VersionRange], is_whole_table: bool
    ) -> DataFrame:
        return self._shrink(self._scan(spans))

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((span.last for span in self._stored()), default=-1)

    def load(self, rows: DataFrame) -> None:
        """Write the initial load as version 0, unless the table already has a version."""
        if self.last_version() < 0:
            self._write(
                _VersionRange(0, 0), rows, estimate_input_bytes(rows, unknown=0)
            )

    def append(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as ``version`` unless already committed; return that version's rows."""
        spans = self._in_use()
        if not spans or version > spans[-1].last:
            # Compact first so the latest version keeps its own directory in case of a batch retry.
            if len(spans) >= MAX_LOG_DIRS:
                self.compact(whole=False)
            self._write(_VersionRange(version, version), rows)
        return self._scan([_VersionRange(version, version)])

    def read(
        self, as_of: int | None = None, touched: AffectedGroups | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of`` (default latest), filtered to ``touched`` if set."""
        return self._scan(self._in_use(as_of), touched)

    def compact(self, whole: bool = True) -> None:
        """Compact all version directories, or only the most recent ones if ``whole`` is false.

        Partial compaction starts at the oldest directory no larger than all newer ones combined,
        falling back to the last two. This defers rewriting a large directory until as much new data
        has arrived. Superseded directories are kept until the next compaction for in-flight reads.
        """
        spans = self._in_use()
        self._retire(spans)
        if len(spans) < 2:
            return
        sizes = [
            files.size(self.spark, f"{self.location}/{span.folder}") for span in spans
        ]
        candidate_starts = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        start = 0 if whole else next(candidate_starts, len(spans) - 2)
        df = self._merged(spans[start:], is_whole_table=start == 0)
        n_bytes = sum(sizes[start:])
        coalesced_df = df.coalesce(1 + n_bytes // self._bucket_bytes)
        self._write(
            _VersionRange(spans[start].first, spans[-1].last), coalesced_df, n_bytes
        )

    def _retire(self, active_spans: Sequence[_VersionRange]) -> None:
        for span in self._written_here - set(active_spans):
            files.delete_owned_dir(self.spark, f"{self.location}/{span.folder}")
            self._written_here.remove(span)

    def superseded(self) -> list[str]:
        """List directories replaced by compaction. Those from earlier runs are not auto-deleted."""
        spans = set(self._stored()) - set(self._in_use())
        return [f"{self.location}/{span.folder}" for span in sorted(spans)]


class UpsertLog(AppendLog):
    """A table in which each version replaces or deletes all rows for a set of non-null keys."""

    def __init__(self, store: TableStore, name: str, schema: str, key: Sequence[str]):
        super().__init__(store, name, f"{schema}, _version bigint, _live boolean")
        self.key = key

    def upsert(
        self,
        version: int,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        remove_if: str = "false",
    ) -> DataFrame:
        """Upsert ``rows`` by key and return the new rows as stored, excluding tombstones.

        A key is deleted if its row matches the SQL predicate ``remove_if``, or if it is in
        ``replacing`` and has no new rows.
        """
        changes_df = _add_version_columns(
            rows, version, live=f"({remove_if}) IS NOT TRUE"
        )
        if replacing is not None:
            tombstones_df = _add_version_columns(
                replacing.select(*self.key), version, live="false"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return (
            self.append(version, changes_df).filter("_live").drop("_version", "_live")
        )

    def _merged(
        self, spans: Sequence[_VersionRange], is_whole_table: bool
    ) -> DataFrame:
        """Return each key's rows from the latest version that contains the key.

        Only keys changed after the first directory are looked up. If few enough, they are broadcast
        and the base data is read without a shuffle. Tombstones are kept while older rows exist.
        """
        df = self._scan(spans)
        if is_whole_table:
            df = df.filter("_live")
        if len(spans) > 1:
            changes_by_key = self._scan(spans[1:]).groupBy(*self.key)
            latest_versions_df = changes_by_key.agg(F.max("_version").alias("_newest"))
            df = salted_join(df, latest_versions_df, self.key, "left").filter(
                "_version = coalesce(_newest, _version)"
            )
        return df.select(*self.schema.names)

    def read(
        self, as_of: int | None = None, touched: AffectedGroups | None = None
    ) -> DataFrame:
        df = self._merged(self._in_use(as_of), is_whole_table=True).drop(
            "_version", "_live"
        )
        return touched.keep(df) if touched else df


def _add_version_columns(rows: DataFrame, version: int, live: str) -> DataFrame:
    return rows.selectExpr("*", f"{version}L AS _version", f"{live} AS _live")
