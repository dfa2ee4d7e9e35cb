"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.scale.scratch import scratch_scope
from basketry.sources.store import TableStore

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that write a stream to tables with exactly-once semantics.

    Spark retries an interrupted micro-batch with the same batch ID. Jobs version every write with
    that ID and skip versions that are already committed, making retries idempotent. The checkpoint
    is stored alongside the tables so that the two stay consistent.
    """

    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run upstream of ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of :meth:`prepare`'s output."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.store.spark):
            self.apply_batch(batch_df, batch_id)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. The default trigger processes all available data, then stops."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.store.path("checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._handle)
            .start()
        )


class StatefulStreamJob(StreamJob):
    """Base class for jobs whose :meth:`prepare` uses stateful operators, such as deduplication.

    No watermark is set because late data must still be processed. State therefore grows with the
    data, and is stored off-heap in RocksDB unless the session configures another state store.
    """

    @abstractmethod
    def last_batch_read(self) -> int:
        """Return the ID of the last batch whose rows are committed and need not be read again."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch_read():
            # State only advances when a batch is consumed, so write retried batches to a noop sink.
            batch_df.write.format("noop").mode("append").save()
        super()._handle(batch_df, batch_id)

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        # The query copies the session config on start, so the config can be restored immediately.
        conf = self.store.spark.conf
        unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, _STATE_SETTINGS[key])
            return super().start(stream_df, **trigger)
        finally:
            for key in unset_keys:
                conf.unset(key)
