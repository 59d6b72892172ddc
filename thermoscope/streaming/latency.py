"""Measure ingest-to-write latency by matching the message stream to the write stream.

A stream-stream join would pair every message for a reading with every write of it, and would delay
emitting the latest unmatched messages. Instead, both streams are appended to one journal, and each
message is matched to the next write of its reading.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.functions.clock import MICROS_PER_SECOND, to_epoch_seconds, utc_date
from thermoscope.operators.messages import has_valid_key, get_valid_readings
from thermoscope.operators.ordered import Series, following
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.schemas import RESULT_KEY
from thermoscope.sources.tables import LiveTable, ParquetTable
from thermoscope.streaming.reach import ScanBounds
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached

_EVENT_SCHEMA = (
    "sensor_id STRING, epoch_s DOUBLE, at_us BIGINT, write_id BIGINT, partition_id BIGINT, "
    "log_offset BIGINT, at_s DOUBLE, at_date DATE"
)
# Messages have a null write_id, so they sort before writes with the same timestamp.
_EVENT_ORDER = ("at_us", "write_id", "partition_id", "log_offset")


def latencies_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of valid messages with their write ID and latency (null if unmatched)."""
    schema = (
        "partition_id BIGINT, log_offset BIGINT, sensor_id STRING, write_id BIGINT, "
        "latency_us BIGINT"
    )
    return LiveTable(spark, location, schema, ["partition_id", "log_offset"])


def start_latencies(
    messages: DataFrame,
    writes: DataFrame,
    latencies: LiveTable,
    journal_location: str,
    run: StreamRun,
    deadline_s: int = 600,
) -> StreamingQuery:
    """Match each message to the first write of its reading within ``deadline_s`` of ingestion.

    Either stream may run ahead: a message is emitted immediately and updated when its write arrives.
    The journal is partitioned by date. For each date, a batch scans only its own time range padded
    by the deadline, so a stream that lags by weeks does not force a scan of the weeks in between.
    """
    spark = latencies.spark
    journal = ParquetTable(
        spark, journal_location, _EVENT_SCHEMA, partition_by=["at_date"]
    )
    margin_s = deadline_s + 1
    padded_bounds = {
        "from_s": F.col("at_s") - margin_s,
        "to_s": F.col("at_s") + margin_s,
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            with ExitStack() as caches:
                events = batch.withColumn("is_old", F.lit(False))
                if batch_id > 0:
                    scan_filter = ScanBounds(batch.withColumns(padded_bounds)).covers(
                        "at_s", "at_date"
                    )
                    batch_keys = SkewAwareLookup(
                        batch.select(*RESULT_KEY).distinct(), RESULT_KEY
                    )
                    prior_events = batch_keys.join(
                        journal.scan().filter(scan_filter), "semi"
                    )
                    caches.enter_context(cached(prior_events))
                    events = events.unionByName(
                        prior_events.withColumn("is_old", F.lit(True))
                    )
                latencies.revise(
                    batch_id,
                    _match_messages_to_writes(events, deadline_s * MICROS_PER_SECOND),
                )
            journal.append(batch)

    message_events = get_valid_readings(messages).select(
        *RESULT_KEY, *_event_time_columns("ingest_ts"), "partition_id", "log_offset"
    )
    write_events = writes.filter(has_valid_key()).select(
        *RESULT_KEY, *_event_time_columns("written_at"), "write_id"
    )
    journal.ensure()
    latencies.ensure()
    return run.for_each_batch(
        message_events.unionByName(write_events, allowMissingColumns=True),
        process_batch,
    )


def _event_time_columns(time_col: str) -> list[Column]:
    """Return the timestamp in microseconds for matching, and in seconds and as a date for pruning."""
    micros = F.unix_micros(time_col).alias("at_us")
    return [
        micros,
        to_epoch_seconds(time_col).alias("at_s"),
        utc_date(time_col).alias("at_date"),
    ]


def _match_messages_to_writes(events: DataFrame, deadline_us: int) -> DataFrame:
    """Return latency rows for new messages and for old messages matched to a new write.

    Other messages keep their existing result, and their write may not even be in ``events``.
    Events may be duplicated. Among duplicate writes, a new one sorts first and is selected.
    Duplicate messages all get the same result, which the table deduplicates.
    """
    is_write = F.col("write_id").isNotNull()
    next_write = F.col("next_write")
    latency_us = next_write.at_us - F.col("at_us")
    within_deadline = latency_us <= deadline_us
    return (
        Series(events, RESULT_KEY, _EVENT_ORDER)
        .thinned()
        .accumulate(
            next_write=following(
                F.when(is_write, F.struct("at_us", "write_id", "is_old"))
            )
        )
        .filter(~is_write & (~F.col("is_old") | (within_deadline & ~next_write.is_old)))
        .withColumns(
            {
                "write_id": F.when(within_deadline, next_write.write_id),
                "latency_us": F.when(within_deadline, latency_us),
            }
        )
    )
