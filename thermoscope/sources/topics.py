"""Message topics backed by Kafka, or by a Parquet folder when no broker is available."""

import time
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.sources import files
from thermoscope.sources.inputs import stream_parquet
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import TIMESTAMP_PRUNING_CONF, session_defaults

DEFAULT_TOPIC = "temperature-data"
END_OFFSETS_SCHEMA = "topic STRING, partition_id BIGINT, last_offset BIGINT"

# Limits the micro-batch size when consuming a Kafka backlog.
_BATCH_MESSAGES_PER_CORE = 5_000_000
# ``monotonically_increasing_id`` stores the row number within a task in its lowest 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1
# Each row group is read and parsed by one task, so small ones spread a file across all cores.
_ROW_GROUP_BYTES = 1 << 20


class Topic(Protocol):
    """A message log whose rows conform to ``schemas.MESSAGE_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def subscribe(self) -> DataFrame:
        """Read the messages as a stream."""

    def send(self, records: DataFrame, send_id: str | None = None) -> None:
        """Append one message per row of ``message_key`` and ``payload``.

        ``send_id`` is an idempotency key: implementations that support it ignore duplicate sends.
        """


class FolderTopic:
    """A topic stored in a Parquet folder, which other topics may share.

    Subscribers start at the earliest message. ``options`` are passed to Spark's file stream source,
    for example ``maxBytesPerTrigger``. Only one job at a time may write to the folder, and after
    the first send, all writes must go through this class.

    Each append is fully staged in the hidden ``_appends`` folder and then published. After a crash,
    a partially staged append is ignored, and a fully staged one is published by the next append.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str = DEFAULT_TOPIC,
        **options: str,
    ):
        self.spark = spark
        self.location = location
        self.name = name
        self.options = options
        self._appends = VersionedFolder(spark, f"{location}/_appends")
        self._send_ids = f"{location}/_send_ids"

    def create(self) -> None:
        """Create the topic's folder if it does not exist."""
        files.make_folder(self.spark, self.location)

    def read(self) -> DataFrame:
        return self._own(self._messages_at(self.location))

    def subscribe(self) -> DataFrame:
        return self._own(
            stream_parquet(
                self.spark, self.location, schemas.MESSAGE_SCHEMA, **self.options
            )
        )

    def send(self, records: DataFrame, send_id: str | None = None) -> None:
        """Append without a shuffle: each Spark partition maps to the topic partition with its ID.

        End offsets are saved with each send, so its cost does not depend on the size of the log.
        """

        def write_batch(folder: str) -> None:
            previous_offsets = self._end_offsets()
            _write_messages(self._placed_after(previous_offsets, records), folder)
            batch_offsets = end_offsets(self._messages_at(folder))
            all_offsets = previous_offsets.union(batch_offsets).withColumnRenamed(
                "last_offset", "log_offset"
            )
            end_offsets(all_offsets).write.parquet(f"{folder}/end_offsets")

        self._append_once(write_batch, send_id)

    def mirror(self, messages: DataFrame, send_id: str | None = None) -> None:
        """Append messages from another log, preserving their offsets and ingest times.

        Subscribers receive them in the order of the DataFrame's partitions.
        """
        self._append_once(lambda folder: _write_messages(messages, folder), send_id)

    def _append_once(
        self, write_batch: Callable[[str], None], send_id: str | None
    ) -> None:
        self._reveal(self._appends.latest())
        if send_id is not None and files.exists(
            self.spark, f"{self._send_ids}/{send_id}.id"
        ):
            return
        with self._appends.new() as staging_dir:
            write_batch(staging_dir)
            if send_id is not None:
                files.touch(self.spark, f"{staging_dir}/{send_id}.id")
        self._reveal(staging_dir)

    def _reveal(self, staging_dir: str | None) -> None:
        """Publish a fully staged append's remaining files with increasing modification times."""
        names = (
            sorted(files.list_folder(self.spark, staging_dir)) if staging_dir else []
        )
        for mtime_ms, name in enumerate(names, start=time.time_ns() // 1_000_000):
            if name.endswith(".parquet"):
                files.set_modification_time(
                    self.spark, f"{staging_dir}/{name}", mtime_ms
                )
                files.move(
                    self.spark, f"{staging_dir}/{name}", f"{self.location}/{name}"
                )
            elif name.endswith(".id"):
                files.touch(self.spark, f"{self._send_ids}/{name}")

    def _end_offsets(self) -> DataFrame:
        """Return the end offsets saved by the last append, or scan the log if it saved none."""
        latest = self._appends.latest()
        if latest and files.exists(self.spark, f"{latest}/end_offsets"):
            return self.spark.read.schema(END_OFFSETS_SCHEMA).parquet(
                f"{latest}/end_offsets"
            )
        self.create()
        return end_offsets(self._messages_at(self.location))

    def _placed_after(self, offsets: DataFrame, records: DataFrame) -> DataFrame:
        last_offsets = SkewAwareLookup(
            offsets.filter(F.col("topic") == self.name), ["partition_id"]
        )
        numbered_records = records.select(
            "message_key",
            "payload",
            F.spark_partition_id().cast("long").alias("partition_id"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_TASK_MASK)
            .alias("row_no"),
        )
        return last_offsets.join(numbered_records, "left").select(
            F.lit(self.name).alias("topic"),
            "partition_id",
            (F.coalesce(F.col("last_offset") + 1, F.lit(0)) + F.col("row_no")).alias(
                "log_offset"
            ),
            F.current_timestamp().alias("ingest_ts"),
            "message_key",
            "payload",
        )

    def _messages_at(self, location: str) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(location)

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("topic") == self.name).select(
            *schemas.MESSAGE_COLUMNS
        )


class KafkaTopic:
    """A topic on a Kafka broker. The session needs the ``spark-sql-kafka-0-10`` package.

    New subscribers start at the latest offsets. Reads are split into offset ranges to use all
    cores, even with few or skewed partitions. ``options`` are passed to Spark's Kafka connector,
    for example ``startingOffsets``, ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = DEFAULT_TOPIC,
        **options: str,
    ):
        self.spark = spark
        self.name = name
        n_cores = spark.sparkContext.defaultParallelism
        self.options = {
            "kafka.bootstrap.servers": servers,
            "minPartitions": str(n_cores),
            "maxOffsetsPerTrigger": str(n_cores * _BATCH_MESSAGES_PER_CORE),
            **options,
        }

    def read(self) -> DataFrame:
        options = {
            **self.options,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return _normalize_kafka_records(
            self.spark.read.load(format=self.connector, **options)
        )

    def subscribe(self) -> DataFrame:
        options = {**self.options, "subscribe": self.name}
        return _normalize_kafka_records(
            self.spark.readStream.load(format=self.connector, **options)
        )

    def send(self, records: DataFrame, send_id: str | None = None) -> None:
        """Send at least once. The connector is not transactional, so retries may add duplicates."""
        records = records.select(
            F.col("message_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.save(
            format=self.connector, mode="append", topic=self.name, **self.options
        )


def _write_messages(messages: DataFrame, folder: str) -> None:
    with session_defaults(messages.sparkSession, TIMESTAMP_PRUNING_CONF):
        messages.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)


def _normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Conform the Kafka connector's rows to ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset per ``topic`` and ``partition_id`` as ``last_offset``."""
    return messages.groupBy("topic", "partition_id").agg(
        F.max("log_offset").alias("last_offset")
    )
