"""Tests for streaming behavior: restarts, batching, state size and adaptive retraining."""

import os
import random
import threading
import time
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests import fleet
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    max_shuffle_rows_per_task,
    collect_rows,
    epoch_to_utc,
)
from tests.fleet import NOW, make_df, make_message, make_step_detector
from thermoscope.cli import main
from thermoscope.model.store import load_detector, save_detector
from thermoscope.plans import monitoring, scoring
from thermoscope.plans.context import get_retained_topic
from thermoscope.sources import files, inputs
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import FolderTopic
from thermoscope.streaming import adaptive, sensors, windows
from thermoscope.streaming.adaptive import AdaptiveScorer, DriftPolicy
from thermoscope.streaming.runner import StreamRun, await_all
from thermoscope.streaming.scoring import MessageCounts, ScoringSink, start_scoring


@pytest.fixture
def topic(spark, tmp_path):
    folder_topic = FolderTopic(spark, str(tmp_path / "log"))
    folder_topic.create()
    return folder_topic


@pytest.fixture
def sink(spark, tmp_path):
    return ScoringSink(
        ResultsTable(spark, str(tmp_path / "results")), str(tmp_path / "quarantine")
    )


@pytest.fixture
def model(spark, tmp_path):
    """Save a detector that flags readings above 40 °C and return its path."""
    save_detector(
        spark, make_step_detector([40], [0.1, 0.9], "above_40"), str(tmp_path / "model")
    )
    return str(tmp_path / "model")


def publish_messages(topic, messages):
    topic.mirror(make_df(topic.spark, "sensor_messages", messages).coalesce(1))


def add_log_file(base_dir, messages, mtime_s):
    """Add a file with the given modification time to the message log in ``base_dir``."""
    existing_files = set(base_dir.glob("sensor_messages.parquet/*"))
    data_dir = fleet.write_tables(base_dir, {"sensor_messages": messages})
    (new_file,) = set(base_dir.glob("sensor_messages.parquet/*")) - existing_files
    os.utime(new_file, (mtime_s, mtime_s))
    return data_dir


def test_missing_model_fails_before_creating_output(topic, sink, tmp_path):
    with pytest.raises(FileNotFoundError):
        start_scoring(
            topic, str(tmp_path / "model"), sink, StreamRun(str(tmp_path / "progress"))
        )
    assert [path.name for path in tmp_path.iterdir()] == ["log"]


def test_handles_corrections_late_data_and_bad_payloads_across_restarts(
    spark, topic, model, tmp_path
):
    def publish_and_score(*messages):
        publish_messages(topic, list(messages))
        results = ResultsTable(spark, str(tmp_path / "results"), "live.results")
        sink = ScoringSink(results, str(tmp_path / "quarantine"))
        start_scoring(
            topic, model, sink, StreamRun(str(tmp_path / "progress"))
        ).awaitTermination()
        return sink, sorted(
            collect_rows(results.read().select("epoch_s", "temperature", "is_anomaly"))
        )

    assert publish_and_score(make_message(1, NOW + 1, ("a", NOW, 58.0)))[1] == [
        (NOW, 58.0, True)
    ]
    assert publish_and_score(make_message(2, NOW + 9, ("a", NOW, None)))[1] == [
        (NOW, None, False)
    ]
    sink, stored_rows = publish_and_score(
        make_message(3, NOW + 5, ("a", NOW, 58.0)),
        make_message(4, NOW + 6, ("a", 60.0, 21.0)),
        make_message(5, NOW + 7, b"\xff made-up garbage"),
    )
    assert stored_rows == [(60.0, 21.0, False), (NOW, None, False)]
    assert sink.counts == MessageCounts(consumed=3, rejected=1, judged=2, flagged=1)
    rejected_df = sink.quarantine.read().select(
        "log_offset", "payload", "reject_reason"
    )
    assert_rows_equal(rejected_df, [(5, b"\xff made-up garbage", "malformed")])


def test_backlog_is_processed_in_bounded_batches(
    topic, sink, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        publish_messages(
            topic, [make_message(offset, NOW - offset, ("a", NOW, 50.0 + offset))]
        )
    query = start_scoring(topic, model, sink, StreamRun(str(tmp_path / "progress")))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    assert_rows_equal(sink.results.read().select("temperature"), [(50.0,)])


def test_stream_resumes_after_live_table_compaction(spark, tmp_path):
    def run_sessions(table, *event_times):
        readings = [("a", epoch_s, 25.0) for epoch_s in event_times]
        data_dir = fleet.write_tables(tmp_path, {"sensor_readings": readings})
        stream_df = inputs.stream_table(spark, data_dir, "sensor_readings")
        stream_run = StreamRun(str(tmp_path / "progress"))
        sensors.start_sessions(stream_df, table, stream_run).awaitTermination()
        return sorted(
            collect_rows(table.read().select("start_epoch_s", "end_epoch_s", "n_rows"))
        )

    original, compacted = (
        sensors.sessions_table(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    assert run_sessions(original, 0.0, 600.0, 1_200.0) == [
        (0, 0, 1),
        (600, 600, 1),
        (1_200, 1_200, 1),
    ]
    assert run_sessions(original, 300.0) == [(0, 600, 3), (1_200, 1_200, 1)]
    main(
        [
            "compact",
            "--kind",
            "sessions",
            "--results",
            original.location,
            "--into",
            compacted.location,
        ]
    )
    assert compacted.scan().count() < original.scan().count()
    assert run_sessions(compacted, 900.0) == [(0, 1_200, 5)]


def test_live_table_rejects_stale_batch_id_and_missing_key_columns(spark, tmp_path):
    table = sensors.newest_results_table(spark, str(tmp_path))
    batch_df = make_df(spark, "stored_results", [("a", NOW, 25.0, False)])
    for batch_id in (0, 1, 1, 2):
        table.revise(batch_id, batch_df)
    with pytest.raises(ValueError, match="ahead of the stream's progress"):
        table.revise(0, batch_df)
    with pytest.raises(ValueError, match="lack the key columns"):
        table.revise(3, batch_df.drop("sensor_id"))


def test_rate_alert_is_retracted_when_normal_rows_arrive(spark, tmp_path):
    def append_and_count_alerts(deltas_s, is_anomaly):
        rows = [("a", NOW + delta_s, 25.0, is_anomaly) for delta_s in deltas_s]
        data_dir = fleet.write_tables(tmp_path, {"stored_results": rows})
        return monitoring.stream_anomaly_rate_alerts(
            spark, data_dir, str(tmp_path / "job")
        ).count()

    assert [
        append_and_count_alerts([1, 2, 3], True),
        append_and_count_alerts([4, 5, 6], False),
        append_and_count_alerts([7], False),
    ] == [0, 5, 0]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_timely_windows_evict_state_without_dropping_timely_messages(
    spark, topic, tmp_path
):
    counts_table = windows.timely_counts_table(spark, str(tmp_path / "counts"))
    untimely_path = str(tmp_path / "untimely")
    stream_run = StreamRun(str(tmp_path / "progress"))

    def count_state_rows_after(*messages):
        publish_messages(topic, list(messages))
        queries = windows.start_timely_counts(
            topic, counts_table, untimely_path, stream_run, disorder_s=0
        )
        for query in queries:
            query.awaitTermination()
        return queries[0].lastProgress["stateOperators"][0]["numRowsTotal"]

    far_future = make_message(1, NOW + 1, ("b", NOW + 9e6, 25.0))
    at_max_lead = make_message(3, NOW + 1_199, ("b", NOW + 1_799, 25.0))
    at_max_lag = make_message(4, NOW + 1_199, ("a", NOW + 599, 25.0))
    assert (
        count_state_rows_after(
            far_future, make_message(2, NOW + 2, ("a", NOW, 25.0)), at_max_lead
        )
        == 6
    )
    assert (
        count_state_rows_after(
            at_max_lag, make_message(5, NOW + 9_000, ("a", NOW + 9_000, 25.0))
        )
        == 3
    )
    assert_rows_equal(
        counts_table.read(),
        [
            (epoch_to_utc(NOW), 2, 2, 1),
            (epoch_to_utc(NOW + 1_200), 1, 1, 1),
            (epoch_to_utc(NOW + 9_000), 1, 1, 1),
        ],
    )
    assert_rows_equal(spark.read.parquet(untimely_path).select("log_offset"), [(1,)])

    # Late arrivals for a closed window: one duplicate reading and one from a new sensor.
    assert (
        count_state_rows_after(
            make_message(6, NOW, ("a", NOW, 1.0)), make_message(7, NOW, ("c", NOW, 1.0))
        )
        == 3
    )
    assert (
        count_state_rows_after(make_message(8, NOW + 700, ("c", NOW + 700, 1.0))) == 3
    )
    assert_rows_equal(
        counts_table.read().where(f"unix_seconds(window_start) < {NOW + 1_200}"),
        [(epoch_to_utc(NOW), 4, 3, 2), (epoch_to_utc(NOW + 600), 1, 1, 1)],
    )


@pytest.mark.parametrize("n_files", [1, 4])
def test_timely_counts_and_state_are_independent_of_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    messages = [
        make_message(t, NOW + t, (f"s{t % 7}", NOW + t - 50, 1.0))
        for t in range(0, 90_000, 60)
    ]
    random.Random(5).shuffle(messages)
    for file_index in range(n_files):
        data_dir = fleet.write_tables(
            tmp_path, {"sensor_messages": messages[file_index::n_files]}
        )
    monkeypatch.setattr(
        monitoring, "await_all", await_all_spy := Mock(wraps=monitoring.await_all)
    )
    counts_df = monitoring.stream_timely_windows(spark, data_dir)
    assert_matches_sql(counts_df, "stream_timely_windows", data_dir)
    counts_query, _ = await_all_spy.call_args.args[0]
    # State covers at most the last four windows, each with ten readings, seven sensors and a message count.
    assert counts_query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4 * 18


@pytest.mark.parametrize(
    "written",
    [(1, 2, 3, 4), (4, 3, 2, 1), (4, 1, 2, 3), (1, 1, 1, 1)],
    ids=["in_order", "reversed", "one_straggler", "equally_old"],
)
def test_timely_windows_handle_out_of_order_files(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    for file_index, mtime_delta_s in enumerate(written):
        deltas_s = (file_index * 10_000, file_index * 10_000 + 10)
        messages = [
            make_message(delta_s, NOW + delta_s, ("a", NOW + delta_s, 25.0))
            for delta_s in deltas_s
        ]
        data_dir = add_log_file(tmp_path, messages, NOW + mtime_delta_s)
    counts_table = windows.timely_counts_table(spark, str(tmp_path / "counts"))
    untimely_path = str(tmp_path / "untimely")
    stream_run = StreamRun(str(tmp_path / "progress"))
    await_all(
        windows.start_timely_counts(
            get_retained_topic(spark, data_dir), counts_table, untimely_path, stream_run
        )
    )
    assert_matches_sql(counts_table.read(), "stream_timely_windows", data_dir)
    assert counts_table.scan().select("batch_id").distinct().count() == len(written)


def test_timely_windows_resume_with_out_of_order_backlog(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    for backlog in ({1: 0}, {2: 50_000, 3: 20_000, 4: 10}):
        for mtime_delta_s, delta_s in backlog.items():
            messages = [
                make_message(delta_s, NOW + delta_s, ("a", NOW + delta_s, 25.0))
            ]
            data_dir = add_log_file(tmp_path, messages, NOW + mtime_delta_s)
        counts_df = monitoring.stream_timely_windows(
            spark, data_dir, str(tmp_path / "job")
        )
        assert_matches_sql(counts_df, "stream_timely_windows", data_dir)


def test_reads_restored_file_with_old_mtime(spark, tmp_path):
    for offset, mtime_s in enumerate([NOW, NOW - 100 * 86_400]):
        data_dir = add_log_file(
            tmp_path, [make_message(offset, NOW, ("a", offset, 25.0))], mtime_s
        )
        daily_df = monitoring.stream_late_data(spark, data_dir, str(tmp_path / "job"))
    assert_rows_equal(daily_df.select("n_readings"), [(2,)])


def test_broker_timestamp_at_epoch_zero_drops_no_windows(spark, tmp_path):
    messages = [
        make_message(1, 0, ("a", -1.0, 25.0)),
        make_message(2, 0, ("a", 0.0, 25.0)),
    ]
    data_dir = fleet.write_tables(tmp_path, {"sensor_messages": messages})
    counts_df = monitoring.stream_timely_windows(spark, data_dir)
    assert_rows_equal(
        counts_df, [(epoch_to_utc(-600), 1, 1, 1), (epoch_to_utc(0), 1, 1, 1)]
    )


def test_no_baseline_when_history_variance_overflows(spark, tmp_path):
    history = [("a", float(i), (-1) ** i * 1.7e308, False) for i in range(40)]
    tables = {"stored_results": history, "sensor_readings": [("a", NOW, 25.0)]}
    data_dir = fleet.write_tables(tmp_path, tables)
    assert monitoring.stream_baseline_deviation(spark, data_dir).isEmpty()


@pytest.mark.parametrize("order", [1, -1], ids=["messages_first", "writes_first"])
def test_write_latency_is_independent_of_stream_arrival_order(spark, tmp_path, order):
    reading = ("a", 5.0, 25.0)
    batches = [
        {
            "sensor_messages": [
                make_message(1, 1_000, reading),
                make_message(2, 999, reading),
            ]
        },
        {"result_writes": [(7, 1_600_000_000, *reading, False)]},
    ]
    data_dir = fleet.write_tables(
        tmp_path, {"sensor_messages": [], "result_writes": []}
    )
    for tables in batches[::order]:
        fleet.write_tables(tmp_path, tables)
        latency_df = monitoring.stream_write_latency(
            spark, data_dir, str(tmp_path / "job")
        )
    assert_rows_equal(
        latency_df, [(0, 1, "a", 7, 600_000_000), (0, 2, "a", None, None)]
    )


class TestLargeBatch:
    N_MESSAGES = 60_000

    @pytest.fixture
    def messages(self, spark):
        """Generate about 15 MB of synthetic readings for one date, with incompressible sensor IDs."""
        sensor_id_expr = "sha2(string(id), 512) || sha2(string(-id), 512)"
        reading_expr = f"named_struct('sensor_id', {sensor_id_expr}, 'temperature', 25D, 'timestamp', {NOW}D)"
        return spark.range(0, self.N_MESSAGES, 1, 8).selectExpr(
            "'temperature-data' AS topic",
            "0L AS partition_id",
            "id AS log_offset",
            f"timestamp_seconds({NOW}D) AS ingest_ts",
            "binary(NULL) AS message_key",
            f"binary(to_json({reading_expr})) AS payload",
        )

    def test_single_mirrored_file_is_read_by_multiple_tasks(self, topic, messages):
        topic.mirror(messages.coalesce(1))
        partition_sizes = [
            n for _, n in topic.read().groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == self.N_MESSAGES
        assert max(partition_sizes) < 0.8 * self.N_MESSAGES

    def test_single_date_is_written_by_multiple_tasks(self, spark, sink, messages):
        detector = make_step_detector([40], [0.1, 0.9])
        max_task_rows = max_shuffle_rows_per_task(
            spark, lambda: sink.write(messages, detector)
        )
        assert max_task_rows < 0.5 * self.N_MESSAGES
        assert sink.results.read().count() == self.N_MESSAGES


class TestAdaptiveScoring:
    @pytest.fixture
    def feed(self, topic, sink, model, tmp_path):
        """Yield a function that streams 400 readings and returns their detector and anomaly rate."""
        policy = DriftPolicy(tolerance=0.08, min_readings=300, history_s=500)
        self.scorer = AdaptiveScorer(model, sink, policy)
        query = self.scorer.start(
            topic, StreamRun(str(tmp_path / "progress"), "50 milliseconds")
        )
        rng = random.Random(4)
        start_times = iter(range(0, 100_000, 1_000))

        def send_batch(min_temp, max_temp):
            start_s = next(start_times)
            event_times = range(start_s, start_s + 400)
            publish_messages(
                topic,
                [
                    make_message(t, NOW + t, ("a", t, rng.uniform(min_temp, max_temp)))
                    for t in event_times
                ],
            )
            query.processAllAvailable()
            scored_pdf = sink.results.read().where(f"epoch_s >= {start_s}").toPandas()
            (detector_name,) = set(scored_pdf.detector)
            return detector_name, scored_pdf.is_anomaly.mean()

        yield send_batch
        query.stop()

    def test_scoring_continues_during_retraining_then_switches_detector(
        self, feed, monkeypatch
    ):
        resume_training = threading.Event()
        original_train = adaptive.train

        def blocking_train(*args, **kwargs):
            assert resume_training.wait(120)
            return original_train(*args, **kwargs)

        monkeypatch.setattr(adaptive, "train", blocking_train)
        assert feed(22, 42) == ("above_40", pytest.approx(0.1, abs=0.05))
        assert feed(50, 70) == ("above_40", 1.0)
        assert feed(50, 70) == ("above_40", 1.0)
        resume_training.set()
        self.scorer.await_training()
        assert feed(50, 70) == ("after_batch_1", pytest.approx(0.1, abs=0.08))
        self.scorer.await_training()
        assert feed(50, 70)[0] == "after_batch_1"

    def test_failed_retraining_keeps_current_detector(self, feed, monkeypatch):
        def failing_train(*args, **kwargs):
            raise RuntimeError("made-up failure")

        monkeypatch.setattr(adaptive, "train", failing_train)
        for _ in range(2):
            assert feed(50, 70) == ("above_40", 1.0)
            with pytest.raises(RuntimeError, match="made-up failure"):
                self.scorer.await_training()

    def test_replay_stores_same_readings_as_non_adaptive_scoring(
        self, spark, awkward_dir
    ):
        replayed_df = scoring.stream_adaptive_retrain(
            spark, awkward_dir, DriftPolicy(0.0, 50)
        )
        non_adaptive_df = scoring.score_stream(spark, awkward_dir)
        assert_rows_equal(
            replayed_df.drop("is_anomaly", "detector"),
            collect_rows(non_adaptive_df.drop("is_anomaly")),
        )
        assert replayed_df.select("detector").distinct().count() >= 3
        pre_retrain_df = replayed_df.where("detector = 'current'")
        assert_rows_equal(
            pre_retrain_df,
            collect_rows(load_detector(spark, awkward_dir).flag(pre_retrain_df)),
        )

    def test_multi_file_period_is_processed_as_one_batch(
        self, spark, tmp_path, monkeypatch
    ):
        data_dir = fleet.write_tables(tmp_path, fleet.make_catalog_tables())
        for start_offset in range(4):
            messages = [
                make_message(t, NOW + t, ("a", t, 25.0))
                for t in range(start_offset, 40, 4)
            ]
            fleet.write_tables(tmp_path, {"sensor_messages": messages})
        batch_sizes = []
        original_move = files.move
        original_write = ScoringSink.write

        def slow_move(*args):
            original_move(*args)
            time.sleep(0.5)

        def write_spy(*args):
            counts = original_write(*args)
            batch_sizes.append(counts.consumed)
            return counts

        monkeypatch.setattr(files, "move", slow_move)
        monkeypatch.setattr(ScoringSink, "write", write_spy)
        assert scoring.stream_adaptive_retrain(spark, data_dir, periods=2).count() == 40
        assert batch_sizes == [20, 20]

    def test_heatwave_triggers_retraining_with_default_policy(self, spark, export_dir):
        replayed_df = scoring.stream_heatwave_retrain(spark, export_dir, periods=7)
        non_adaptive_df = load_detector(spark, export_dir).flag(replayed_df)
        assert replayed_df.select("detector").distinct().count() >= 2
        hot_anomaly_filter = "is_anomaly AND detector != 'current' AND temperature > 30"
        assert (
            replayed_df.where(hot_anomaly_filter).count()
            < non_adaptive_df.where(hot_anomaly_filter).count()
        )

    def test_replay_of_empty_log_returns_no_rows(self, spark, empty_dir):
        assert scoring.stream_adaptive_retrain(spark, empty_dir).isEmpty()
