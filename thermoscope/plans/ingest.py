"""Jobs that publish readings to the message log, consume them, and check the log's data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S
from thermoscope.functions.payload import payload_text
from thermoscope.operators import log_quality
from thermoscope.operators.messages import parse_messages
from thermoscope.operators.skew import ensure_parallelism
from thermoscope.plans.context import EXPORT_TIME_S, get_retained_topic, stored_results
from thermoscope.schemas import MESSAGE_KEY
from thermoscope.sources.inputs import read_table, stream_table
from thermoscope.sources.topics import FolderTopic
from thermoscope.streaming.feeds import (
    log_archive,
    build_log_manifest,
    publish,
    start_log_archiving,
)
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import subscribe
from thermoscope.workflows.maintenance import split_messages
from thermoscope.workspace import new_work_folder

_FIELDS = ("sensor_id", "temperature", "epoch_s")


def publish_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish every raw reading as a JSON message, and return the topic's decoded messages.

    Rows are not validated or deduplicated. Each becomes a message with an offset and an ingestion
    time in the topic at ``folder``, and its values round-trip exactly.
    """
    topic = FolderTopic(spark, folder or new_work_folder(spark, "topic"))
    publish(read_table(spark, data_dir, "sensor_readings"), topic)
    payload_col = payload_text().alias("payload_text")
    return parse_messages(topic.read()).select("topic", payload_col, *_FIELDS)


def stream_publish_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish raw readings as their files arrive, and return the readings in the topic.

    Each reading is published exactly once, even if the stream crashes and restarts.
    """
    folder = folder or new_work_folder(spark, "publisher")
    topic = FolderTopic(spark, f"{folder}/topic")
    topic.create()
    readings = stream_table(spark, data_dir, "sensor_readings")
    publish(readings, topic, StreamRun(f"{folder}/progress")).awaitTermination()
    return parse_messages(topic.read()).select(*_FIELDS)


def read_message_stream(
    spark: SparkSession,
    data_dir: str,
    start_s: float = EXPORT_TIME_S - DAY_S,
    folder: str | None = None,
) -> DataFrame:
    """Return the raw messages that a consumer receives if it subscribes at ``start_s``.

    Each partition's backlog is skipped, up to the highest offset ingested before ``start_s``. This
    applies only to the first run: a rerun with the same ``folder`` resumes from the checkpoint and
    also receives the messages that arrived while the consumer was down.
    """
    folder = folder or new_work_folder(spark, "subscription")
    run = StreamRun(f"{folder}/progress")
    messages = subscribe(get_retained_topic(spark, data_dir), run, start_s).drop(
        "topic"
    )
    run.to_parquet(messages, f"{folder}/received").awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{folder}/received")


def archive_message_log(
    spark: SparkSession,
    data_dir: str,
    first_run_s: float = EXPORT_TIME_S - 3 * DAY_S,
    overlap_s: float = 2 * DAY_S,
    folder: str | None = None,
) -> DataFrame:
    """Archive the log of all topics in two overlapping runs, and return the archive's manifest.

    The first run reads messages ingested before ``first_run_s``. The second simulates retention
    expiry: it sees only the last ``overlap_s`` of those, plus all later messages. Each message is
    archived once, byte for byte, in ``archive`` under ``folder``, where the scoring stream can
    replay it. The manifest has counts, offsets, bytes and a checksum per topic, partition and UTC
    ingestion date.
    """
    folder = folder or new_work_folder(spark, "log_archive")
    messages = read_table(spark, data_dir, "sensor_messages")
    broker = FolderTopic(spark, f"{folder}/log")
    ingest_ts = F.col("ingest_ts")
    archive_path = f"{folder}/archive"
    run = StreamRun(f"{folder}/progress")
    for is_retained in (
        ingest_ts < F.timestamp_seconds(F.lit(first_run_s)),
        ingest_ts >= F.timestamp_seconds(F.lit(first_run_s - overlap_s)),
    ):
        broker.mirror(messages.filter(is_retained))
        start_log_archiving(
            spark, broker.location, archive_path, run
        ).awaitTermination()
    return build_log_manifest(log_archive(spark, archive_path))


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three fields of every message permissively, with null for unparseable values.

    No message is dropped. A missing or mistyped value, such as a quoted number, nulls only that
    field; all three are null unless the payload is a single JSON object. Names are case-sensitive.
    """
    return parse_messages(get_retained_topic(spark, data_dir).read()).select(
        *MESSAGE_KEY, *_FIELDS
    )


def split_invalid_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write valid readings, quarantine invalid messages, and return each message's outcome.

    The outcome is the first matching reason among ``malformed``, ``missing_sensor`` and
    ``bad_timestamp``, otherwise ``accepted``. The quarantine keeps each rejected message's raw
    payload and log position.
    """
    folder = folder or new_work_folder(spark, "split")
    accepted, rejected = split_messages(
        get_retained_topic(spark, data_dir).read(),
        f"{folder}/readings",
        f"{folder}/quarantine",
    )
    return accepted.select(
        *MESSAGE_KEY, F.lit("accepted").alias("outcome")
    ).unionByName(
        rejected.select(*MESSAGE_KEY, F.col("reject_reason").alias("outcome"))
    )


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, unscorable, duplicate and late messages per ingestion hour.

    A valid message is unscorable without a finite temperature, a duplicate if its sensor and
    timestamp were already ingested, and late if delayed by more than ten minutes. These three
    categories may overlap.
    """
    return log_quality.compute_hourly_quality(
        get_retained_topic(spark, data_dir).read()
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing payload fields and JSON types with the expected schema.

    Parsing silently ignores unknown fields and nulls mistyped ones, which hides firmware changes.
    Returns one row per top-level field and type, with its count and first and last ingestion times.
    """
    return log_quality.profile_payload_fields(
        ensure_parallelism(get_retained_topic(spark, data_dir).read(), MESSAGE_KEY)
    )


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faulty sensor clocks by comparing event times with the broker's ingestion times.

    Timestamps from fast or reset clocks pass validation and put results on the wrong dates without
    being quarantined. Returns one row per faulty sensor, with a count for each fault type.
    """
    return log_quality.find_clock_faults(get_retained_topic(spark, data_dir).read())


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each partition of the retained log, which a replay cannot recover.

    Returns one row per range of missing offsets between two existing offsets, across all topics.
    """
    return log_quality.find_offset_gaps(read_table(spark, data_dir, "sensor_messages"))


def reconcile_log_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logged temperatures against the stored results, per sensor.

    Each reading's latest valid message is counted as missing, different or equal. Non-finite
    temperatures compare as null. Results without a message are ignored, as log messages expire.
    """
    messages = get_retained_topic(spark, data_dir).read()
    return log_quality.reconcile(messages, stored_results(spark, data_dir))
