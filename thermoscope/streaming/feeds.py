"""Streams that move data without scoring it: publishing, subscribing and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope import schemas
from thermoscope.functions.clock import event_date, utc_date
from thermoscope.operators.messages import encode_readings, get_valid_readings
from thermoscope.operators.skew import ensure_parallelism
from thermoscope.sources.inputs import stream_parquet
from thermoscope.sources.tables import KeyedTable, ParquetTable
from thermoscope.sources.topics import FolderTopic, Topic
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached

_LOG_POSITION_KEY = ["topic", *schemas.MESSAGE_KEY]
_UNLIMITED_BYTES = str(1 << 62)


def publish(
    readings: DataFrame, topic: Topic, run: StreamRun | None = None
) -> StreamingQuery | None:
    """Publish one JSON message per reading. Streaming input requires ``run``.

    Streaming delivery is exactly-once to a folder, even after a crash, and at-least-once to a broker.
    """
    records = encode_readings(readings)
    if not readings.isStreaming:
        return topic.send(records)
    if run is None:
        raise ValueError("Publishing a stream needs a StreamRun to save its progress.")
    producer_id = run.identity(readings.sparkSession)
    return run.for_each_batch(
        records, lambda batch, batch_id: topic.send(batch, f"{producer_id}-{batch_id}")
    )


def start_ordering(
    source: FolderTopic, target: FolderTopic, run: StreamRun
) -> StreamingQuery:
    """Copy new messages from ``source`` to ``target`` in ingest order, regardless of file layout.

    Subscribers to ``target`` then receive an exported log in the same order as a live one.
    """
    producer_id = run.identity(source.spark)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partitioned = batch.repartitionByRange(*schemas.MESSAGE_ORDER)
        target.mirror(
            partitioned.sortWithinPartitions("ingest_ts"), f"{producer_id}-{batch_id}"
        )

    target.create()
    unthrottled = FolderTopic(
        source.spark, source.location, source.name, maxBytesPerTrigger=_UNLIMITED_BYTES
    )
    return run.for_each_batch(unthrottled.subscribe(), process_batch)


def log_archive(spark: SparkSession, location: str) -> ParquetTable:
    """Return the archive of raw messages from all topics, partitioned by UTC ingest date.

    Point a ``FolderTopic`` at the same location to replay them.
    """
    schema = f"{schemas.MESSAGE_SCHEMA}, arrival_date DATE"
    return ParquetTable(spark, location, schema, partition_by=["arrival_date"])


def start_log_archiving(
    spark: SparkSession, log_location: str, archive_location: str, run: StreamRun
) -> StreamingQuery:
    """Copy every message in a log folder to an archive, byte for byte and exactly once.

    Each batch is deduplicated against the archive, scanning only the batch's ingest time range.
    Retries, lost checkpoints and overlapping exports therefore create no duplicates.
    """
    archive = log_archive(spark, archive_location)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            batch.withColumn("arrival_date", utc_date("ingest_ts"))
        ) as messages:
            ingest_us = F.unix_micros("ingest_ts")
            min_us, max_us, dates = messages.agg(
                F.min(ingest_us), F.max(ingest_us), F.collect_set("arrival_date")
            ).first()
            bounds = (
                F.timestamp_micros(F.lit(micros).cast("long"))
                for micros in (min_us, max_us)
            )
            scan_filter = F.col("arrival_date").isin(dates) & F.col(
                "ingest_ts"
            ).between(*bounds)
            existing_keys = (
                archive.scan().filter(scan_filter).select(*_LOG_POSITION_KEY)
            )
            deduplicated = messages.dropDuplicates(_LOG_POSITION_KEY)
            archive.append(deduplicated.join(existing_keys, _LOG_POSITION_KEY, "anti"))

    archive.ensure()
    return run.for_each_batch(
        stream_parquet(spark, log_location, schemas.MESSAGE_SCHEMA), process_batch
    )


def build_log_manifest(archive: ParquetTable) -> DataFrame:
    """Compute counts, offset ranges, payload sizes and checksums per topic, partition and date."""
    return (
        archive.read()
        .groupBy("topic", "partition_id", "arrival_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.count_if(F.col("payload").isNull()).alias("n_null_payloads"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
            F.sum(F.zeroifnull(F.crc32("payload"))).alias("payload_checksum"),
        )
    )


def get_archive_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of all valid readings and redeliveries, partitioned by UTC event date."""
    delivery_schema = "ingest_ts TIMESTAMP, partition_id BIGINT, log_offset BIGINT"
    schema = f"{schemas.READING_SCHEMA}, {delivery_schema}, event_date DATE"
    key = [*schemas.RESULT_KEY, *schemas.MESSAGE_KEY]
    return KeyedTable(spark, location, schema, key, partition_by=["event_date"])


def start_archiving(
    messages: DataFrame, archive: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Archive valid readings by event date. There is no watermark, so late rows are never dropped."""

    def process_batch(batch: DataFrame, _: int) -> None:
        readings = get_valid_readings(ensure_parallelism(batch, schemas.MESSAGE_KEY))
        archive.append(readings.withColumn("event_date", event_date()))

    archive.ensure()
    return run.for_each_batch(messages, process_batch)


def compute_daily_lateness(archive: KeyedTable) -> DataFrame:
    """Compute the reading count, late count and maximum delay for each event date.

    A reading is late if it was first ingested after its event date.
    """
    delay_days = F.greatest(
        F.datediff(utc_date("first_arrival"), "event_date"), F.lit(0)
    )
    return (
        archive.scan()
        .groupBy("event_date", *schemas.RESULT_KEY)
        .agg(F.min("ingest_ts").alias("first_arrival"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(delay_days > 0).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
