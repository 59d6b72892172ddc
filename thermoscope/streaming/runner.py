"""Start and manage checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermoscope.sources import files
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import (
    TIMESTAMP_PRUNING_CONF,
    session_defaults,
    temporary_intermediates,
)

# Unless the session overrides these, keep state in RocksDB rather than on the executor heap, and
# skip cache compression because micro-batches are cached only briefly.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    **TIMESTAMP_PRUNING_CONF,
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress: the checkpoint location on shared storage. A query restarted with the same
            location resumes where it left off.
        every: a trigger interval such as ``"10 seconds"``, to run until stopped. If omitted, the
            query processes the available data and terminates.
    """

    progress: str
    every: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subfolder, for one query in a multi-query job."""
        return replace(self, progress=f"{self.progress}/{name}")

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch, at least once.

        A batch is replayed after a failure. Intermediate tables are deleted after each batch, so
        they do not accumulate in a long-running stream.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_intermediates(batch.sparkSession):
                handler(batch, batch_id)

        return self._start(
            stream, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def to_parquet(self, stream: DataFrame, location: str) -> StreamingQuery:
        """Start appending every row exactly once to a Parquet folder."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", location)
        )

    def frozen(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of ``df``, taken on the first start and saved with the checkpoint."""
        snapshot = VersionedFolder(df.sparkSession, f"{self.progress}/{name}")
        return snapshot.read(df.schema) if snapshot.latest() else snapshot.write(df)

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint has recorded offsets for any batch."""
        return bool(files.list_folder(spark, f"{self.progress}/offsets"))

    def identity(self, spark: SparkSession) -> str:
        """Return a unique stream ID that is stable for the lifetime of the checkpoint."""
        id_store = VersionedFolder(spark, f"{self.progress}/identity")
        if id_store.latest() is None:
            with id_store.new() as folder:
                files.make_folder(spark, folder)
        return id_store.latest().rpartition("/")[2]

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # A query copies the session config at startup, so the session can be restored afterwards.
        with session_defaults(stream.sparkSession, _STREAM_DEFAULTS):
            return (
                writer.option("checkpointLocation", self.progress)
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each query to terminate in turn, and stop them all if one raises."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
