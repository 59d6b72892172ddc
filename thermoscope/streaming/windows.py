"""Streaming window aggregations over raw messages."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.functions.clock import MINUTE_S, bucket_start, to_epoch_seconds
from thermoscope.functions.temperature import result_summary_aggs
from thermoscope.model.detector import Detector
from thermoscope.operators.messages import get_valid_readings
from thermoscope.operators.skew import SkewAwareLookup, ensure_parallelism
from thermoscope.schemas import MESSAGE_KEY
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.tables import LiveTable
from thermoscope.sources.topics import Topic
from thermoscope.streaming.reach import ScanBounds
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached

# Maximum expected lag between partitions of a live topic.
LIVE_OUT_OF_ORDER_S = 600

_SENSOR_WINDOW_KEY = ["sensor_id", "window_start"]
_FLEET_COUNTS = ("n_messages", "n_readings", "n_sensors")
_MAX_RECOUNT_SPANS = 64


def statistics_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of reading statistics per sensor and window."""
    schema = (
        "sensor_id STRING, window_start TIMESTAMP, n_readings BIGINT, n_anomalies BIGINT, "
        "mean_temperature DOUBLE, max_temperature DOUBLE"
    )
    return LiveTable(spark, location, schema, _SENSOR_WINDOW_KEY)


def start_statistics(
    messages: DataFrame,
    detector: Detector,
    results: ResultsTable,
    statistics: LiveTable,
    run: StreamRun,
    window_s: int = MINUTE_S,
) -> StreamingQuery:
    """Start a query that maintains per-sensor window statistics, handling corrections and late data.

    A correction can lower a maximum, which an incremental aggregate cannot handle. Readings are
    therefore stored in ``results``, and each batch recomputes its affected windows from the new and
    stored readings. For each date, the scan is limited to the batch's times and sensors.
    """
    window_start = bucket_start(window_s).alias("window_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            detector.label(
                get_valid_readings(ensure_parallelism(batch_df, MESSAGE_KEY))
            )
        ) as readings:
            writes = results.as_stored(readings).select("*", window_start)
            if not results.is_new():
                affected_keys = writes.select(*_SENSOR_WINDOW_KEY).distinct()
                start_s = to_epoch_seconds("window_start")
                scan_bounds = ScanBounds(
                    writes.withColumns({"from_s": start_s, "to_s": start_s + window_s})
                )
                stored = (
                    results.scan()
                    .filter(scan_bounds.covers())
                    .select("*", window_start)
                )
                writes = writes.unionByName(
                    SkewAwareLookup(affected_keys, _SENSOR_WINDOW_KEY).join(
                        stored, "semi"
                    )
                )
            windows = results.resolve(writes).groupBy(*_SENSOR_WINDOW_KEY)
            statistics.revise(batch_id, windows.agg(*result_summary_aggs()))
            results.append(readings)

    results.ensure()
    statistics.ensure()
    return run.for_each_batch(messages, process_batch)


def timely_counts_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of fleet-wide on-time message, distinct reading and distinct sensor counts per window."""
    count_fields = ", ".join(f"{name} BIGINT" for name in _FLEET_COUNTS)
    return LiveTable(
        spark, location, f"window_start TIMESTAMP, {count_fields}", ["window_start"]
    )


def start_timely_counts(
    topic: Topic,
    counts: LiveTable,
    untimely_location: str,
    run: StreamRun,
    window_s: int = 600,
    tolerance_s: int = 600,
    disorder_s: int = LIVE_OUT_OF_ORDER_S,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count timely readings in watermarked windows and write the rest to ``untimely_location``.

    A reading is timely if its event time is within ``tolerance_s`` of its ingestion time. Only
    timely readings advance the watermark, so clock skew cannot close a window early. A window's
    state is evicted once no more timely messages can arrive for it, assuming messages are at most
    ``disorder_s`` out of ingestion order. If one does arrive later, its window is recounted from the
    topic's log, so no message is dropped. Counts are written starting with a window's first batch,
    so the output includes open windows.

    Returns:
        The counting query and the query that writes untimely readings.
    """
    is_timely = F.abs(to_epoch_seconds("ingest_ts") - F.col("epoch_s")) <= tolerance_s

    def get_timely_readings(messages: DataFrame) -> DataFrame:
        readings = get_valid_readings(messages).filter(is_timely)
        return readings.withColumn("window_start", bucket_start(window_s))

    def recount_windows(closed_windows: DataFrame) -> DataFrame:
        arrival_filter = _build_arrival_filter(
            closed_windows, tolerance_s + 1, window_s + tolerance_s + 1
        )
        readings = get_timely_readings(topic.read().filter(arrival_filter))
        return _compute_fleet_counts(
            SkewAwareLookup(closed_windows, ["window_start"]).join(readings, "semi")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_counter = batch_df.groupBy("window_start").pivot(
            "counter", ["n_offered", *_FLEET_COUNTS]
        )
        with cached(by_counter.sum("gain").fillna(0)) as increments:
            previous_counts = counts.scan_before(batch_id).join(
                increments, "window_start", "semi"
            )
            totals = _merge_fleet_counts(
                increments.drop("n_offered"), counts.resolve(previous_counts), F.sum
            )
            closed_windows = increments.filter("n_offered > n_messages").select(
                "window_start"
            )
            if not closed_windows.isEmpty():
                # Take the max so counts never decrease, even if part of the window has expired from the log.
                totals = _merge_fleet_counts(
                    totals, recount_windows(closed_windows), F.max
                )
            counts.revise(batch_id, totals)

    messages = topic.subscribe()
    timely = get_timely_readings(messages)
    counter_increments = _compute_counter_increments(
        timely, final_after_s=window_s + 2 * tolerance_s + disorder_s
    )
    # These rows bypass the stateful aggregation, revealing windows where it dropped late messages.
    input_counts = timely.select("window_start", F.lit("n_offered"), F.lit(1))
    untimely = get_valid_readings(messages).filter(~is_timely)
    counts.ensure()
    return (
        run.part("counts").for_each_batch(
            counter_increments.union(input_counts), process_batch, mode="update"
        ),
        run.part("untimely").to_parquet(untimely, untimely_location),
    )


def _build_arrival_filter(windows: DataFrame, before_s: int, after_s: int) -> Column:
    """Build a filter with a bounded number of ``ingest_ts`` ranges covering the time around each ``window_start``."""
    # Collects one value per window, so the size is bounded by log retention, not message volume.
    starts = sorted(
        start for (start,) in windows.select(F.unix_seconds("window_start")).collect()
    )
    chunk_size = len(starts) // _MAX_RECOUNT_SPANS + 1
    range_filters = []
    for chunk in (
        starts[i : i + chunk_size] for i in range(0, len(starts), chunk_size)
    ):
        bounds = (
            F.timestamp_seconds(F.lit(s))
            for s in (chunk[0] - before_s, chunk[-1] + after_s)
        )
        range_filters.append(F.col("ingest_ts").between(*bounds))
    return reduce(operator.or_, range_filters)


def _compute_fleet_counts(readings: DataFrame) -> DataFrame:
    messages_per_reading = readings.groupBy(
        "window_start", "sensor_id", "epoch_s"
    ).count()
    return messages_per_reading.groupBy("window_start").agg(
        F.sum("count").alias("n_messages"),
        F.count("*").alias("n_readings"),
        F.count_distinct("sensor_id").alias("n_sensors"),
    )


def _merge_fleet_counts(left: DataFrame, right: DataFrame, agg_func) -> DataFrame:
    windows = left.unionByName(right).groupBy("window_start")
    return windows.agg(*(agg_func(name).alias(name) for name in _FLEET_COUNTS))


def _compute_counter_increments(readings: DataFrame, final_after_s: int) -> DataFrame:
    """Compute the per-batch increment of each ``counter`` in each window.

    Streaming queries do not support distinct counts, so the state holds one row per reading and one
    per sensor in each window, counted in the batch where it first appears. Unlike ``dropDuplicates``,
    the aggregation reduces a high-volume sensor's rows before the shuffle.
    """
    batch_time = F.unix_micros(F.current_timestamp())

    def build_state_key(counter: str, *key_columns: str) -> Column:
        columns = ("batch_time", "sensor_id", "epoch_s")
        key_fields = (
            F.when(F.lit(name in key_columns), F.col(name)).alias(name)
            for name in columns
        )
        return F.struct(F.lit(counter).alias("counter"), *key_fields)

    state_keys = F.array(
        build_state_key("n_messages", "batch_time"),
        build_state_key("n_readings", "sensor_id", "epoch_s"),
        build_state_key("n_sensors", "sensor_id"),
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    increment = F.when(F.col("item.counter") == "n_messages", F.count("*")).otherwise(
        is_new.cast("int")
    )
    return (
        readings.withColumn("batch_time", batch_time)
        .select("window_start", "batch_time", F.explode(state_keys).alias("item"))
        # The watermark starts at epoch 0, so an earlier window would immediately be treated as late.
        .withColumn(
            "ages_from", F.greatest("window_start", F.timestamp_seconds(F.lit(1)))
        )
        .withWatermark("ages_from", f"{final_after_s} seconds")
        .groupBy("ages_from", "window_start", "item")
        .agg(increment.alias("gain"))
        .select("window_start", "item.counter", "gain")
    )
