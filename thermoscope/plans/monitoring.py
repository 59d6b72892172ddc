"""Streaming monitoring jobs. Each processes the available input, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from thermoscope.model.store import load_detector
from thermoscope.operators.baselines import compute_unflagged_baselines
from thermoscope.plans.context import get_retained_topic, stored_results
from thermoscope.sources.inputs import stream_table
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import FolderTopic
from thermoscope.streaming import alerts, feeds, latency, sensors, windows
from thermoscope.streaming.runner import StreamRun, await_all
from thermoscope.workspace import new_work_folder


def stream_late_data(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive readings partitioned by event date, and report lateness per date.

    Late readings are never dropped. A reading's delay is the number of UTC days from its event time
    to its first ingestion; ``n_late`` counts each date's delayed readings.
    """
    folder, run = _place(spark, folder, "archive")
    archive = feeds.get_archive_table(spark, f"{folder}/readings")
    messages = get_retained_topic(spark, data_dir).subscribe()
    feeds.start_archiving(messages, archive, run).awaitTermination()
    return feeds.compute_daily_lateness(archive)


def stream_window_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute per-minute statistics for each sensor, accounting for corrections and late data.

    Only the latest message per sensor and timestamp is counted, scored by the deployed detector.
    The table in ``folder`` is updated after every micro-batch and excludes superseded messages.
    """
    folder, run = _place(spark, folder, "statistics")
    table = windows.statistics_table(spark, f"{folder}/statistics")
    messages = get_retained_topic(spark, data_dir).subscribe()
    detector = load_detector(spark, data_dir)
    results = ResultsTable(spark, f"{folder}/results")
    windows.start_statistics(messages, detector, results, table, run).awaitTermination()
    return table.read()


def stream_timely_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count on-time messages, readings and sensors per ten-minute window, with bounded state.

    A message is on time if its event time is within ten minutes of its ingestion time; other valid
    messages are written to ``untimely``. The retained log is first sorted by ingestion time, and a
    window's state is evicted 40 minutes after its start. Messages that arrive after eviction are
    still counted.
    """
    folder, run = _place(spark, folder, "timely")
    table = windows.timely_counts_table(spark, f"{folder}/counts")
    topic = FolderTopic(spark, f"{folder}/in_arrival_order")
    ordering_query = feeds.start_ordering(
        get_retained_topic(spark, data_dir), topic, run.part("ordering")
    )
    ordering_query.awaitTermination()
    await_all(windows.start_timely_counts(topic, table, f"{folder}/untimely", run))
    return table.read()


def stream_anomaly_rate_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on five-minute sliding windows in which a sensor's anomaly rate is at least 50%.

    Windows slide by one minute and require at least five readings. An alert is retracted if later
    rows bring the rate below the threshold.
    """
    folder, run = _place(spark, folder, "rate_alerts")
    table = alerts.rate_alerts_table(spark, f"{folder}/alerts")
    results = stream_table(spark, data_dir, "stored_results")
    alerts.start_rate_alerts(results, table, run).awaitTermination()
    return table.read()


def stream_throttled_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on anomalies, with a ten-minute cooldown per sensor after each alert.

    ``n_suppressed`` counts the anomalies during an alert's cooldown, which they do not extend. A
    late anomaly causes subsequent alerts to be recomputed.
    """
    folder, run = _place(spark, folder, "throttled_alerts")
    table = alerts.throttled_alerts_table(spark, f"{folder}/alerts")
    results = stream_table(spark, data_dir, "stored_results")
    alerts.start_throttled_alerts(
        results, table, f"{folder}/journal", run
    ).awaitTermination()
    return table.read()


def stream_baseline_deviation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report raw readings more than three standard deviations from their sensor's baseline.

    The baseline is the mean of at least 30 unflagged finite stored results, fixed when the stream
    first starts. Duplicate readings are reported once.
    """
    folder, run = _place(spark, folder, "deviations")
    table = alerts.deviations_table(spark, f"{folder}/deviations")
    readings = stream_table(spark, data_dir, "sensor_readings")
    baselines = compute_unflagged_baselines(stored_results(spark, data_dir))
    alerts.start_deviation_alerts(readings, baselines, table, run).awaitTermination()
    return table.read()


def stream_sensor_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each sensor's readings, splitting on gaps of more than five minutes.

    Open sessions are included, and a late reading can merge two sessions. Each session has a time
    span, row count and maximum finite temperature.
    """
    folder, run = _place(spark, folder, "sessions")
    table = sensors.sessions_table(spark, f"{folder}/sessions")
    readings = stream_table(spark, data_dir, "sensor_readings")
    sensors.start_sessions(readings, table, run).awaitTermination()
    return table.read()


def stream_sensor_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each sensor's latest result in the write log, tolerating late and duplicate writes.

    Results are ordered by event time. A result timestamped more than ten minutes ahead of its write
    time is ignored, since it would otherwise remain the latest until real time caught up.
    """
    folder, run = _place(spark, folder, "sensor_state")
    table = sensors.newest_results_table(spark, f"{folder}/newest")
    writes = stream_table(spark, data_dir, "result_writes")
    sensors.start_latest_results(writes, table, run).awaitTermination()
    return table.read()


def stream_write_latency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each valid message's write latency, or null if not written within ten minutes.

    A message is matched to the first write with the same sensor and timestamp at or after its
    ingestion time. The result does not depend on which of the two streams is ahead.
    """
    folder, run = _place(spark, folder, "latency")
    table = latency.latencies_table(spark, f"{folder}/latencies")
    messages = get_retained_topic(spark, data_dir).subscribe()
    writes = stream_table(spark, data_dir, "result_writes")
    latency.start_latencies(
        messages, writes, table, f"{folder}/journal", run
    ).awaitTermination()
    return table.read()


def _place(
    spark: SparkSession, folder: str | None, purpose: str
) -> tuple[str, StreamRun]:
    folder = folder or new_work_folder(spark, purpose)
    return folder, StreamRun(f"{folder}/progress")
