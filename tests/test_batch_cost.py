"""Tests that micro-batch cost depends on the batch size, not on the length of the history."""

from pathlib import Path

import pytest

from tests import fleet
from tests.compare import assert_matches_sql, assert_rows_equal, count_scanned_rows
from tests.fleet import NOW, make_df, make_message
from thermoscope.operators.messages import encode_readings
from thermoscope.plans import jobs
from thermoscope.sources.topics import FolderTopic
from thermoscope.workspace import get_shared_folder

HISTORY_KEYS = [(f"s{i % 5}", NOW - i * 130.0) for i in range(20_000)]
ROW_BUILDERS_BY_JOB = {
    "stream_sensor_sessions": ("sensor_readings", lambda i, key: (*key, 25.0)),
    "stream_throttled_alerts": ("stored_results", lambda i, key: (*key, 55.0, True)),
    "stream_window_stats": (
        "sensor_messages",
        lambda i, key: make_message(i, NOW, (*key, 25.0)),
    ),
}


def run_job_on_keys(
    spark, data_dir, job: str, keys: list[tuple], first_offset: int = 0
):
    table, build_row = ROW_BUILDERS_BY_JOB[job]
    fleet.write_tables(
        data_dir, {table: [build_row(*key) for key in enumerate(keys, first_offset)]}
    )
    return jobs()[job](spark, str(data_dir), str(data_dir / "job"))


@pytest.mark.parametrize("job", ROW_BUILDERS_BY_JOB)
def test_1970_timestamp_does_not_trigger_full_history_scan(spark, tmp_path, job):
    fleet.write_tables(tmp_path, fleet.make_catalog_tables())
    results = [run_job_on_keys(spark, tmp_path, job, HISTORY_KEYS)]
    batch = [("s1", 5.0), ("s1", NOW - 200)]
    n_scanned = count_scanned_rows(
        spark,
        lambda: results.append(run_job_on_keys(spark, tmp_path, job, batch, 10**6)),
    )
    assert n_scanned < 0.2 * len(HISTORY_KEYS)
    assert_matches_sql(results[-1], job, str(tmp_path))


@pytest.mark.parametrize("job", ["stream_sensor_sessions", "stream_throttled_alerts"])
def test_late_row_updates_multi_day_run_and_leaves_no_scratch_files(
    spark, tmp_path, job
):
    scratch_dir = Path(get_shared_folder(spark))
    files_before = set(scratch_dir.rglob("*"))
    run_job_on_keys(
        spark, tmp_path, job, [("a", NOW + i * 200.0) for i in range(2_000)]
    )
    for late_s in (NOW - 250, NOW + 2 * 86_400 + 1):
        assert_matches_sql(
            run_job_on_keys(spark, tmp_path, job, [("a", late_s)]), job, str(tmp_path)
        )
    assert set(scratch_dir.rglob("*")) <= files_before


def test_writes_delayed_by_weeks_do_not_scan_intervening_history(spark, tmp_path):
    results = []

    def run_batch(
        message_keys: list[tuple], write_delays: list[tuple], first_id: int
    ) -> None:
        messages = [
            make_message(i, key[1], (*key, 25.0))
            for i, key in enumerate(message_keys, first_id)
        ]
        writes = [
            (i, int(key[1] + delay_s) * 10**6, *key, 25.0, False)
            for i, (key, delay_s) in enumerate(write_delays, first_id)
        ]
        fleet.write_tables(
            tmp_path, {"sensor_messages": messages, "result_writes": writes}
        )
        results.append(
            jobs()["stream_write_latency"](spark, str(tmp_path), str(tmp_path / "job"))
        )

    # The second batch reads this message, at the boundary of its scan range, but not the write that
    # confirmed it. A much later write of the same reading must not revert the confirmation.
    oldest_key = HISTORY_KEYS[-1]
    boundary_key = HISTORY_KEYS[-5]
    run_batch(HISTORY_KEYS, [(boundary_key, 500)], 0)
    late_writes = [
        (oldest_key, 30),
        (boundary_key, NOW - boundary_key[1]),
        ((boundary_key[0], oldest_key[1]), 0),
    ]
    n_scanned = count_scanned_rows(
        spark, lambda: run_batch([("s1", NOW + 5)], late_writes, 10**6)
    )
    assert n_scanned < 0.2 * len(HISTORY_KEYS)
    assert_matches_sql(results[-1], "stream_write_latency", str(tmp_path))


def test_hourly_refresh_leaves_no_scratch_files(spark, awkward_dir, tmp_path):
    scratch_dir = Path(get_shared_folder(spark))
    files_before = set(scratch_dir.rglob("*"))
    summary = jobs()["refresh_hourly_rollup"](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary, "refresh_hourly_rollup", awkward_dir)
    assert set(scratch_dir.rglob("*")) <= files_before


def test_send_does_not_scan_topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    readings = make_df(
        spark, "sensor_readings", [(*key, 25.0) for key in HISTORY_KEYS]
    ).coalesce(1)
    topic.send(encode_readings(readings))
    new_message_df = encode_readings(
        make_df(spark, "sensor_readings", [("a", NOW, 25.0)])
    ).coalesce(1)
    assert count_scanned_rows(spark, lambda: topic.send(new_message_df)) < 10
    assert_rows_equal(
        topic.read().select("log_offset"), [(i,) for i in range(len(HISTORY_KEYS) + 1)]
    )
