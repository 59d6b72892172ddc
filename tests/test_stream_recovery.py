"""Tests that streaming matches batch results across micro-batch boundaries and after a crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import fleet
from tests.compare import assert_matches_sql
from thermoscope.plans import jobs
from thermoscope.streaming.runner import StreamRun

STREAMED_TABLES = {
    "score_stream": ["sensor_messages"],
    "stream_publish_readings": ["sensor_readings"],
    "stream_late_data": ["sensor_messages"],
    "stream_window_stats": ["sensor_messages"],
    "stream_timely_windows": ["sensor_messages"],
    "stream_anomaly_rate_alerts": ["stored_results"],
    "stream_throttled_alerts": ["stored_results"],
    "stream_baseline_deviation": ["sensor_readings"],
    "stream_sensor_sessions": ["sensor_readings"],
    "stream_sensor_state": ["result_writes"],
    "stream_write_latency": ["sensor_messages", "result_writes"],
}


def inject_failure_before_commit(monkeypatch) -> None:
    """Fail each micro-batch after its output is written but before its checkpoint is committed."""
    original_for_each_batch = StreamRun.for_each_batch

    def start_failing_query(run, stream, handle, mode="append"):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return original_for_each_batch(run, stream, handle_and_crash, mode)

    monkeypatch.setattr(StreamRun, "for_each_batch", start_failing_query)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_recovers_from_crash_in_second_of_three_batches(
    spark, tmp_path, monkeypatch, job
):
    tables = fleet.make_edge_case_tables()
    stream_inputs = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for rows in stream_inputs.values():
        random.Random(3).shuffle(rows)
    data_dir = fleet.write_tables(tmp_path / "tables", tables)

    def run_job():
        return jobs()[job](spark, data_dir, folder=str(tmp_path / "job"))

    for batch_index in range(3):
        batch_inputs = {
            name: rows[
                len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3
            ]
            for name, rows in stream_inputs.items()
        }
        fleet.write_tables(tmp_path / "tables", batch_inputs)
        if batch_index == 1:
            with monkeypatch.context() as patch:
                inject_failure_before_commit(patch)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    run_job()
        assert_matches_sql(run_job(), job, data_dir)
    assert_matches_sql(run_job(), job, data_dir)
    assert not spark.streams.active
