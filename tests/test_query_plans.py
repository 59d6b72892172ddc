"""Tests for physical plan properties that affect performance at scale."""

import pytest

from tests.compare import assert_rows_equal, count_scanned_rows
from tests.fleet import (
    NAN,
    NOW,
    make_df,
    make_message,
    make_step_detector,
    write_tables,
)
from thermoscope.model.forest import ForestSettings
from thermoscope.model.grouped import train_and_score_per_sensor
from thermoscope.operators.selection import Selection
from thermoscope.plans import jobs
from thermoscope.plans.context import get_retained_topic, stored_results
from thermoscope.sources.results import ResultsTable
from thermoscope.streaming.backlog import Backlog
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import new_work_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", ["anomaly_score", "flag_readings", "parse_readings", "inject_spikes"]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, export_dir, plan_of, job):
    plan = plan_of(jobs()[job](spark, export_dir))
    assert not any(
        node in plan for node in (") Exchange", "Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize(
    "job", ["parse_readings", "ingest_quality_report", "reconcile_log_results"]
)
def test_each_payload_is_parsed_once(spark, export_dir, plan_of, job):
    assert (
        plan_of(jobs()[job](spark, export_dir)).count("from_json(StructField(sensor_id")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        "approx_chatty_sensors",
        "contamination_sweep",
        "evaluate_detectors",
        "saved_filter_summaries",
        "temperature_drift",
        "time_range_summaries",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(spark, export_dir, plan_of, job):
    plan = plan_of(jobs()[job](spark, export_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_all_selection_filters_are_pushed_down(spark, export_dir, plan_of):
    plan = plan_of(jobs()["query_results"](spark, export_dir))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    for predicate in (
        "Equal(epoch_s",
        "In(sensor_id",
        "Equal(temperature",
        "EqualTo(is_anomaly",
    ):
        assert predicate in pushed_filters


def test_time_range_prunes_results_table_partitions(spark, tmp_path, plan_of):
    table = ResultsTable(spark, str(tmp_path))
    table.append(make_df(spark, "stored_results", [("a", NOW, 25.0, False)]))
    plan = plan_of(
        Selection("Last 7 Days", ["a"], "Above 30°C").apply(table.read(), NOW)
    )
    filters = dict(
        line.split(": ", 1) for line in plan.splitlines() if "Filters: " in line
    )
    assert "2024-01-24" in filters["PartitionFilters"]
    assert "sensor_id" in filters["PushedFilters"]
    assert "temperature" not in filters["PushedFilters"]


def test_partitions_unchanged_since_compaction_are_read_without_shuffle(
    spark, tmp_path, plan_of
):
    source_table, table = (
        ResultsTable(spark, str(tmp_path / name)) for name in ("old", "compacted")
    )
    rows = [("a", NOW - age, 55.0, True) for age in (0, 1, 86_400, 90_000)]
    source_table.append(
        make_df(spark, "stored_results", [*rows, *rows, ("a", NAN, 55.0, True)])
    )
    source_table.compact_into(table)
    plan = plan_of(table.read().filter("is_anomaly"))
    assert "Exchange" not in plan and "EqualTo(is_anomaly,true)" in plan

    corrections = [(1, 0, "a", NOW - 1, 25.0, False), (2, 0, "a", NAN, 25.0, False)]
    table.append(make_df(spark, "result_writes", corrections))
    anomalies_df = table.read().filter("is_anomaly").select("epoch_s")
    assert_rows_equal(anomalies_df, [(NOW,), (NOW - 86_400,), (NOW - 90_000,)])
    assert_rows_equal(table.split()[1].select("epoch_s"), [(NOW - 1,), (NAN,)] * 2)
    assert "EqualTo(is_anomaly,true)" in plan_of(anomalies_df)


def test_retraining_skips_files_before_arrival_window(spark, tmp_path, plan_of):
    table = ResultsTable(spark, str(tmp_path))
    for batch in range(3):
        writes = [(i, batch * 1_000, "a", NOW + i, 25.0, False) for i in range(100)]
        table.append(make_df(spark, "result_writes", writes))
    recent_df = table.arrived_between(1_500, 2_000)
    assert "GreaterThanOrEqual(arrived_at" in plan_of(recent_df)
    assert count_scanned_rows(spark, recent_df.collect) == 100


@pytest.mark.parametrize("n_partitions", [3, 200])
def test_backlog_offset_filters_are_pushed_down(spark, tmp_path, plan_of, n_partitions):
    known_partitions = [*range(n_partitions), 1_000]
    old_messages = [
        make_message(offset, NOW - 1, None, partition)
        for partition in known_partitions
        for offset in range(9)
    ]
    new_messages = [
        make_message(9, NOW, None, 2),
        *(make_message(0, NOW, None, p) for p in (-1, 500, 2_000)),
    ]
    for messages in (old_messages[:-9], old_messages[-9:] + new_messages):
        topic = get_retained_topic(
            spark, write_tables(tmp_path, {"sensor_messages": messages})
        )
    remaining_df = Backlog.at(topic, NOW, StreamRun(str(tmp_path / "progress"))).skip(
        topic.read()
    )
    assert "GreaterThan(log_offset,8)" in plan_of(remaining_df)
    assert_rows_equal(
        remaining_df.select("partition_id", "log_offset"),
        [row[1:3] for row in new_messages],
    )
    assert count_scanned_rows(spark, remaining_df.collect) <= 13 + len(known_partitions)


def test_per_sensor_training_scans_input_four_times(spark, export_dir):
    n_rows = stored_results(spark, export_dir).count()
    settings = ForestSettings(n_trees=10, sample_size=32)

    def train_and_score() -> None:
        results_df = stored_results(spark, export_dir)
        model_dir = new_work_folder(spark, "models")
        train_and_score_per_sensor(
            results_df, make_step_detector([40], [0.1, 0.9]), model_dir, settings
        ).collect()

    # Beyond the four full scans, only counts, models and high-volume sensors' scores are read back.
    assert count_scanned_rows(spark, train_and_score) < 4.6 * n_rows


def test_daily_top_ten_applies_partial_limit_before_shuffle(spark, export_dir, plan_of):
    assert "10, Partial" in plan_of(jobs()["top_anomalous_sensors"](spark, export_dir))
