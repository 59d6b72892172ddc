"""Tests for exactly-once publishing, log archiving and backlog handling. Crashes are simulated."""

from unittest.mock import Mock

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.fleet import NOW, make_df, make_message, make_step_detector
from thermoscope.model.store import save_detector
from thermoscope.operators.messages import encode_readings
from thermoscope.schemas import MESSAGE_COLUMNS
from thermoscope.sources import files
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import FolderTopic
from thermoscope.streaming.feeds import log_archive, start_log_archiving
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import ScoringSink, catch_up, start_scoring

DETECTOR = make_step_detector([40], [0.1, 0.9])


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "log"))


@pytest.fixture
def sink(spark, tmp_path):
    save_detector(spark, DETECTOR, str(tmp_path / "model"))
    return ScoringSink(
        ResultsTable(spark, str(tmp_path / "results")), str(tmp_path / "rejects")
    )


@pytest.mark.parametrize(
    "step, n_calls", [("touch", 1), ("touch", 2), ("move", 0), ("move", 1)]
)
def test_retried_send_delivers_exactly_once_after_crash(
    spark, topic, monkeypatch, step, n_calls
):
    readings_df = make_df(spark, "sensor_readings", [("a", i, 25.0) for i in range(6)])
    records_df = encode_readings(readings_df)
    real_fn = getattr(files, step)
    calls_left = iter(range(n_calls))

    def fail_after_n_calls(*args):
        if next(calls_left, None) is None:
            raise OSError("made-up crash")
        real_fn(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, step, Mock(side_effect=fail_after_n_calls))
        topic.send(records_df.repartition(3), "batch-0")
    topic.send(records_df.limit(1))
    topic.send(records_df.repartition(3), "batch-0")
    partition_offsets = collect_rows(topic.read().select("partition_id", "log_offset"))
    assert len(partition_offsets) == len(set(partition_offsets)) == 7


def test_archive_survives_checkpoint_loss_and_can_be_replayed(
    spark, topic, sink, tmp_path
):
    message = make_message(1, NOW - 86_400, ("a", 5.0, 55.0))
    messages = [
        message,
        ("other", *message[1:]),
        make_message(2, NOW, None),
        make_message(3, NOW, b"\xff"),
    ]
    archive_path = str(tmp_path / "archive")
    for checkpoint_name, retained_messages in [
        ("first", messages[:3] * 2),
        ("fresh", messages[1:]),
    ]:
        topic.mirror(make_df(spark, "sensor_messages", retained_messages))
        run = StreamRun(str(tmp_path / checkpoint_name))
        start_log_archiving(spark, topic.location, archive_path, run).awaitTermination()
    archived_df = log_archive(spark, archive_path).read().select(*MESSAGE_COLUMNS)
    assert_rows_equal(
        archived_df, collect_rows(make_df(spark, "sensor_messages", messages))
    )

    replay_topic = FolderTopic(spark, archive_path)
    run = StreamRun(str(tmp_path / "replay"))
    start_scoring(replay_topic, str(tmp_path / "model"), sink, run).awaitTermination()
    assert_rows_equal(
        sink.results.read().select("sensor_id", "is_anomaly"), [("a", True)]
    )
    assert sink.quarantine.read().count() == 2


def test_only_first_start_skips_backlog_and_backfill_keeps_newer_results(
    spark, topic, sink, tmp_path
):
    run = StreamRun(str(tmp_path / "progress"))

    def publish_and_score(start_s: float, *messages) -> None:
        topic.mirror(make_df(spark, "sensor_messages", list(messages)))
        start_scoring(
            topic, str(tmp_path / "model"), sink, run, latest_at_s=start_s
        ).awaitTermination()

    def read_results() -> list[tuple]:
        return sorted(
            collect_rows(sink.results.read().select("epoch_s", "temperature"))
        )

    with pytest.raises(FileNotFoundError, match="no backlog"):
        catch_up(topic, DETECTOR, sink, run)
    backlog = [
        make_message(1, NOW + 9, ("a", 1, 21.0)),
        make_message(2, NOW - 1, ("a", 2, 22.0)),
    ]
    publish_and_score(
        NOW,
        *backlog,
        make_message(0, NOW - 5, None),
        make_message(3, NOW, ("a", 2, 55.0)),
    )
    assert read_results() == [(2, 55.0)]
    publish_and_score(NOW + 100, make_message(4, NOW + 50, ("a", 3, 23.0)))
    assert read_results() == [(2, 55.0), (3, 23.0)]
    for _ in range(2):
        assert catch_up(topic, DETECTOR, sink, run).consumed == 3
        assert read_results() == [(1, 21.0), (2, 55.0), (3, 23.0)]
        assert sink.quarantine.read().count() == 1
