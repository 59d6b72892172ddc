"""Live per-sensor tables: latest results and gap-based reporting sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope import schemas
from thermoscope.functions.clock import (
    DAY_S,
    bucket_index,
    to_epoch_seconds,
    event_date,
)
from thermoscope.functions.temperature import finite_or_null
from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.operators.messages import has_valid_key
from thermoscope.operators.spans import merge_close_spans
from thermoscope.sources.tables import LiveTable
from thermoscope.streaming.reach import ScanBounds
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached


def newest_results_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of each sensor's latest result and its write ID."""
    return LiveTable(
        spark, location, f"{schemas.RESULT_SCHEMA}, write_id BIGINT", ["sensor_id"]
    )


def start_latest_results(
    writes: DataFrame,
    latest_results: LiveTable,
    run: StreamRun,
    max_clock_skew_s: float = 600,
) -> StreamingQuery:
    """Track each sensor's latest result in the write log. Late or duplicate writes cannot revert it.

    Readings timestamped more than ``max_clock_skew_s`` after their write are ignored, since a
    future timestamp would otherwise mask newer readings. The state holds one row per sensor.
    """
    is_valid = has_valid_key() & (
        F.col("epoch_s") - to_epoch_seconds("written_at") <= max_clock_skew_s
    )
    updates = get_latest_per_key(
        writes.filter(is_valid), ["sensor_id"], ["epoch_s", *schemas.WRITE_ORDER]
    )
    latest_results.ensure()
    return run.for_each_batch(
        updates,
        lambda batch, batch_id: latest_results.revise(batch_id, batch),
        mode="update",
    )


def sessions_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of sensor sessions, including open ones."""
    schema = (
        "sensor_id STRING, start_epoch_s DOUBLE, end_epoch_s DOUBLE, n_rows BIGINT, "
        "max_temperature DOUBLE"
    )
    partition_cols = {
        "end_date": event_date("end_epoch_s"),
        "start_date": event_date("start_epoch_s"),
    }
    return LiveTable(
        spark, location, schema, ["sensor_id", "start_epoch_s"], **partition_cols
    )


def start_sessions(
    readings: DataFrame, sessions: LiveTable, run: StreamRun, max_gap_s: float = 300
) -> StreamingQuery:
    """Sessionize each sensor's readings, splitting on gaps longer than ``max_gap_s``.

    Spark's session windows would drop late rows and not emit open sessions, so the table itself
    holds the state: each batch retracts the sessions it may affect and upserts the merged ones.
    Only sessions that overlap the batch's dates are scanned.
    """
    aggregations = {"n_rows": F.sum, "max_temperature": F.max}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Readings in a bucket of width max_gap_s always share a session, so pre-aggregating leaves
        # one span per bucket to merge, however many rows a sensor sends.
        bucket_spans = batch.groupBy(
            "sensor_id", bucket_index(max_gap_s).alias("bucket")
        ).agg(
            F.min("epoch_s").alias("start_epoch_s"),
            F.max("epoch_s").alias("end_epoch_s"),
            F.count("*").alias("n_rows"),
            F.max(finite_or_null()).alias("max_temperature"),
        )
        with cached(bucket_spans.drop("bucket")) as spans:
            candidates = _find_candidate_sessions(spans, sessions, batch_id, max_gap_s)
            merged = merge_close_spans(
                spans.unionByName(candidates), aggregations, max_gap_s
            )
            sessions.revise(batch_id, merged, withdrawn=candidates)

    sessions.ensure()
    return run.for_each_batch(readings.filter(has_valid_key()), process_batch)


def _find_candidate_sessions(
    spans: DataFrame, sessions: LiveTable, batch_id: int, max_gap_s: float
) -> DataFrame:
    """Return a superset of the sessions from earlier batches that could merge with ``spans``."""
    if batch_id == 0:
        return spans.limit(0)
    start = F.col("start_epoch_s")
    end = F.col("end_epoch_s")
    margin_s = max_gap_s + 1
    padded_ranges = spans.groupBy(
        "sensor_id", bucket_index(DAY_S, "start_epoch_s").alias("day")
    ).agg(
        (F.min(start) - margin_s).alias("from_s"), (F.max(end) + margin_s).alias("to_s")
    )
    scan_filter = ScanBounds(padded_ranges).overlaps(
        "start_epoch_s", "end_epoch_s", "start_date", "end_date"
    )
    writes = sessions.scan_before(batch_id).filter(scan_filter)
    # Sessions only grow, so if one version of a session overlaps a range, all later versions do too.
    join_condition = F.expr(
        "sensor_id = touched AND start_epoch_s <= to_s AND end_epoch_s >= from_s"
    )
    affected_ranges = padded_ranges.withColumnRenamed("sensor_id", "touched")
    return sessions.resolve(writes.join(affected_ranges, join_condition, "semi"))
