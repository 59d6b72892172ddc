"""Jobs that run the scoring stream over the retained log and simulate operational scenarios."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S, to_epoch_seconds
from thermoscope.functions.temperature import result_count_aggs
from thermoscope.model.detector import CANDIDATE, DEPLOYED
from thermoscope.model.grouped import train_per_sensor
from thermoscope.model.store import load_catalog, load_detector, save_detector
from thermoscope.operators.selection import ALL_TIME, Selection
from thermoscope.plans.context import EXPORT_TIME_S, get_retained_topic, stored_results
from thermoscope.schemas import MESSAGE_KEY, RESULT_COLUMNS
from thermoscope.sources import files
from thermoscope.sources.inputs import table_path
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import FolderTopic, Topic
from thermoscope.sources.versions import VersionedFolder
from thermoscope.streaming.adaptive import AdaptiveScorer, DriftPolicy
from thermoscope.streaming.backlog import Backlog
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import ScoringSink, catch_up, start_scoring
from thermoscope.workflows.maintenance import recover
from thermoscope.workflows.serving import refresh_dashboards
from thermoscope.workspace import new_work_folder

# Ingestion time at which the simulations stop the stream.
STOP_TIME_S = EXPORT_TIME_S - 3 * DAY_S
# Named selections that the live dashboard shows on each refresh.
LIVE_SELECTIONS = {
    "default": Selection(),
    "anomalies": Selection(ALL_TIME, anomaly_filter="Anomalies Only"),
    "hot": Selection("Last 24 Hours", ("sensor_1", "sensor_2"), "Above 30°C"),
}

_RUN_SCHEMA = "run_no INT, n_consumed BIGINT, n_rejected BIGINT, n_rows BIGINT, n_anomalies BIGINT"


def score_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the log as a stream with the deployed detector, and return the results table.

    Messages without a valid sensor and timestamp are quarantined with a reason. The rest are
    deduplicated by sensor and timestamp, keeping the last to arrive regardless of lateness. A
    missing or non-finite temperature is stored as null and not flagged. Writes ``results``,
    ``quarantine`` and ``progress`` under ``folder``.
    """
    folder = folder or new_work_folder(spark, "scoring")
    sink = _score_available(
        spark, get_retained_topic(spark, data_dir), data_dir, folder
    )
    return sink.results.read().select(*RESULT_COLUMNS)


def serve_live_dashboard(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = LIVE_SELECTIONS,
    first_refresh_s: float = STOP_TIME_S,
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Serve the dashboard from the stream's output table, and return the summaries.

    The table is seeded with the stored results. Refresh 1 runs as of ``first_refresh_s``, after
    scoring the messages ingested before then; refresh 2 runs as of ``now``, after scoring the rest.
    Each publishes every selection's series and the sensor list. Superseded rows are excluded.
    """
    folder = new_work_folder(spark, "live_dashboard")
    messages = get_retained_topic(spark, data_dir).read()
    input_topic = FolderTopic(spark, f"{folder}/inbox")
    results = ResultsTable(spark, f"{folder}/results")
    results.load(stored_results(spark, data_dir))
    before_cutoff = _arrived_before(first_refresh_s)
    summaries = []
    for refresh_no, (ingest_filter, as_of_s) in enumerate(
        [(before_cutoff, first_refresh_s), (~before_cutoff, now)], 1
    ):
        input_topic.mirror(messages.filter(ingest_filter))
        _score_available(spark, input_topic, data_dir, folder)
        dashboards = refresh_dashboards(
            results, f"{folder}/dashboard", selections, as_of_s
        )
        for name, dashboard in dashboards.items():
            label_cols = F.lit(refresh_no).alias("refresh_no"), F.lit(name).alias(
                "selection"
            )
            summaries.append(dashboard.summary.select(*label_cols, "*"))
    return reduce(lambda acc, df: acc.union(df), summaries)


def go_live_catch_up(
    spark: SparkSession,
    data_dir: str,
    start_s: float = EXPORT_TIME_S - DAY_S,
    folder: str | None = None,
) -> DataFrame:
    """Start scoring from the latest offsets as of ``start_s``, then backfill the skipped backlog.

    Live results are written first, and the backfill cannot overwrite a newer result. Returns the
    results table, where ``origin`` marks each row's source message as ``live`` or ``backlog``.
    """
    folder = folder or new_work_folder(spark, "go_live")
    topic = get_retained_topic(spark, data_dir)
    sink = _create_sink(spark, folder)
    run = StreamRun(f"{folder}/progress")
    start_scoring(topic, data_dir, sink, run, latest_at_s=start_s).awaitTermination()
    catch_up(topic, load_detector(spark, data_dir), sink, run)
    results = Backlog.recorded(spark, run).mark(sink.results.read(), offset="position")
    origin = F.when(F.col("in_backlog"), "backlog").otherwise("live")
    return results.select(*RESULT_COLUMNS, origin.alias("origin"))


def stream_per_sensor_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the log as a stream with per-sensor detectors trained on the stored results.

    The fleet-wide detector would flag every reading from a cold room. The first run trains and
    saves the per-sensor detectors; sensors with too little history fall back to the deployed one.
    Returns the results table, where ``detector`` is the sensor ID if its own model scored the row.
    """
    folder = folder or new_work_folder(spark, "sensor_scoring")
    models_location = f"{folder}/sensor_models"
    if VersionedFolder(spark, models_location).latest() is None:
        train_per_sensor(stored_results(spark, data_dir), models_location)
    topic = get_retained_topic(spark, data_dir)
    sink = _create_sink(spark, folder)
    run = StreamRun(f"{folder}/progress")
    start_scoring(
        topic, data_dir, sink, run, sensor_models_location=models_location
    ).awaitTermination()
    return sink.results.read().select(*RESULT_COLUMNS, "detector")


def recover_quarantined(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the log, then store the readings that can be recovered from quarantined messages.

    Recovery handles readings wrapped in an array, field names in a different case, quoted numbers
    and timestamps in sub-second units. Returns the current results that came from recovered
    messages, each with its original ``reject_reason``.
    """
    folder = folder or new_work_folder(spark, "recovery")
    sink = _score_available(
        spark, get_retained_topic(spark, data_dir), data_dir, folder
    )
    recover(sink.quarantine, load_detector(spark, data_dir), sink.results)
    results = sink.results.read().withColumnRenamed("position", "log_offset")
    rejected = sink.quarantine.scan().select(*MESSAGE_KEY, "reject_reason").distinct()
    return results.join(rejected, list(MESSAGE_KEY)).select(
        *RESULT_COLUMNS, "reject_reason"
    )


def score_stream_restart(
    spark: SparkSession, data_dir: str, stop_s: float = STOP_TIME_S
) -> DataFrame:
    """Simulate stream restarts, and report message counts and table row counts after each run.

    Run 1 consumes the messages ingested before ``stop_s``, run 2 the rest; run 3 has no new input.
    """
    folder = new_work_folder(spark, "restart")
    messages = get_retained_topic(spark, data_dir).read()
    input_topic = FolderTopic(spark, f"{folder}/inbox")
    before_cutoff = _arrived_before(stop_s)
    run_metrics = []
    for run_no, ingest_filter in enumerate(
        [before_cutoff, ~before_cutoff, None], start=1
    ):
        if ingest_filter is not None:
            input_topic.mirror(messages.filter(ingest_filter))
        sink = _score_available(spark, input_topic, data_dir, folder)
        n_rows, n_anomalies = sink.results.read().agg(*result_count_aggs()).first()
        run_metrics.append(
            {
                "run_no": run_no,
                "n_consumed": sink.counts.consumed,
                "n_rejected": sink.counts.rejected,
                "n_rows": n_rows,
                "n_anomalies": n_anomalies,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(run_metrics), _RUN_SCHEMA)


def stream_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate checkpoint loss: score the log twice into one table, and return per-sensor counts.

    ``n_deliveries`` counts the valid messages across both passes. ``n_rows`` and ``n_anomalies``
    count the deduplicated rows visible to readers, and must match the counts after a single pass.
    """
    folder = new_work_folder(spark, "redelivery")
    topic = get_retained_topic(spark, data_dir)
    _score_available(spark, topic, data_dir, folder)
    results = _score_available(
        spark, topic, data_dir, folder, progress="fresh_progress"
    ).results
    deduplicated = results.resolve(results.scan(), n_writes=F.count("*"))
    return deduplicated.groupBy("sensor_id").agg(
        F.sum("n_writes").alias("n_deliveries"),
        F.count("*").alias("n_rows"),
        F.count_if("is_anomaly").alias("n_anomalies"),
    )


def stream_detector_swap(
    spark: SparkSession, data_dir: str, stop_s: float = STOP_TIME_S
) -> DataFrame:
    """Simulate a model rollout: stop at ``stop_s``, deploy the candidate, and resume.

    The stream loads its model once per start and resumes from its checkpoint, so no message is
    skipped or scored twice. Each result records the ``detector`` that scored it.
    """
    folder = new_work_folder(spark, "rollout")
    messages = get_retained_topic(spark, data_dir).read()
    input_topic = FolderTopic(spark, f"{folder}/inbox")
    before_cutoff = _arrived_before(stop_s)
    model_location = f"{folder}/model"
    detectors = load_catalog(spark, data_dir, [DEPLOYED, CANDIDATE])
    for detector, ingest_filter in zip(detectors, [before_cutoff, ~before_cutoff]):
        save_detector(spark, detector, model_location)
        input_topic.mirror(messages.filter(ingest_filter))
        sink = _score_available(spark, input_topic, model_location, folder)
    return sink.results.read().select(*RESULT_COLUMNS, "detector")


def stream_adaptive_retrain(
    spark: SparkSession,
    data_dir: str,
    policy: DriftPolicy = DriftPolicy(),
    periods: int = 7,
) -> DataFrame:
    """Replay the log through a stream that retrains on drift; each result records its detector.

    The log is fed to a single running query in equal-length periods. After drift is detected, the
    next period is scored during retraining, and the new detector takes over no later than the
    period after that. A typical week does not trigger retraining.
    """
    return _replay_with_retraining(
        spark, data_dir, get_retained_topic(spark, data_dir), policy, periods
    )


def stream_heatwave_retrain(
    spark: SparkSession,
    data_dir: str,
    policy: DriftPolicy = DriftPolicy(),
    periods: int = 14,
) -> DataFrame:
    """Replay a heat wave week through the adaptive stream; each result records its detector.

    As temperatures rise across the fleet, the deployed detector flags too many readings. The stream
    retrains in the background and swaps detectors, then does so again as the heat wave ends.
    """
    topic = FolderTopic(spark, table_path(data_dir, "heatwave_messages"))
    return _replay_with_retraining(spark, data_dir, topic, policy, periods)


def _replay_with_retraining(
    spark: SparkSession, data_dir: str, topic: Topic, policy: DriftPolicy, periods: int
) -> DataFrame:
    folder = new_work_folder(spark, "adaptive")
    messages = topic.read()
    input_topic = FolderTopic(spark, f"{folder}/inbox", recursiveFileLookup="true")
    save_detector(spark, load_detector(spark, data_dir), f"{folder}/model")
    scorer = AdaptiveScorer(f"{folder}/model", _create_sink(spark, folder), policy)

    ingest_s = to_epoch_seconds("ingest_ts")
    min_s, max_s = messages.agg(F.min(ingest_s), F.max(ingest_s)).first()
    bounds = (
        [] if min_s is None else np.linspace(min_s - 1, max_s + 1, periods + 1).tolist()
    )

    input_topic.create()
    query = scorer.start(
        input_topic, StreamRun(f"{folder}/progress", every="100 milliseconds")
    )
    try:
        for period_no, (start, end) in enumerate(zip(bounds, bounds[1:])):
            pending_training = scorer.training
            period_messages = messages.filter(
                ~_arrived_before(start) & _arrived_before(end)
            )
            _write_messages_atomically(
                period_messages, input_topic, f"period_{period_no}"
            )
            query.processAllAvailable()
            if pending_training is not None:
                pending_training.result()
        scorer.await_training()
    finally:
        query.stop()
    return scorer.sink.results.read().select(*RESULT_COLUMNS, "detector")


def _write_messages_atomically(
    messages: DataFrame, input_topic: FolderTopic, name: str
) -> None:
    """Stage messages in a hidden subfolder of the topic, then publish them with an atomic rename.

    Otherwise a running stream would read the files over several micro-batches, each with overhead.
    """
    staging_topic = FolderTopic(input_topic.spark, f"{input_topic.location}/_{name}")
    staging_topic.mirror(messages)
    files.move(
        input_topic.spark, staging_topic.location, f"{input_topic.location}/{name}"
    )


def _score_available(
    spark: SparkSession,
    topic: Topic,
    model_location: str,
    folder: str,
    progress: str = "progress",
) -> ScoringSink:
    """Score all available messages, wait for the stream to terminate, and return its sink."""
    sink = _create_sink(spark, folder)
    start_scoring(
        topic, model_location, sink, StreamRun(f"{folder}/{progress}")
    ).awaitTermination()
    return sink


def _create_sink(spark: SparkSession, folder: str) -> ScoringSink:
    return ScoringSink(ResultsTable(spark, f"{folder}/results"), f"{folder}/quarantine")


def _arrived_before(time_s: float) -> Column:
    return F.col("ingest_ts") < F.timestamp_seconds(F.lit(time_s))
