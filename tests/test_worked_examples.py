"""Boundary tests that run jobs on small inputs and compare against hand-computed results."""

import datetime

import pytest

from tests import fleet
from tests.compare import assert_rows_equal, collect_rows, epoch_to_utc
from tests.fleet import (
    INF,
    EPOCH_LIMIT_S,
    NAN,
    NOW,
    make_df,
    make_message,
    make_step_detector,
)
from thermoscope.model import evaluation, store
from thermoscope.model.calibration import sweep_contamination
from thermoscope.operators import trends
from thermoscope.plans import jobs
from thermoscope.sources.results import message_quarantine

DAY_S = 86_400
FIRST, SECOND, THIRD = (datetime.date(1970, 1, day) for day in (1, 2, 3))

# Scores 0.2 up to 30 °C, 0.5 (exactly the threshold) up to 40 °C and 0.8 above.
THREE_STEP_DETECTOR = make_step_detector([30, 40], [0.2, 0.5, 0.8])


def catalog(**thresholds: float) -> dict[str, list[tuple]]:
    """Build catalog tables of single-split detectors that flag temperatures above each threshold."""
    leaves = [(None, None, None, 63), (None, None, None, 1)]
    trees = [
        (name, [(threshold, 1, 2, 64), *leaves])
        for name, threshold in thresholds.items()
    ]
    return {
        "detectors": [(name, 64, 0.1, 0.6, 0) for name in thresholds],
        "detector_trees": [(i, *tree) for i, tree in enumerate(trees)],
    }


def make_result_rows(*readings: tuple, sensor: str = "a") -> list[tuple]:
    """Build stored result rows from ``(epoch_s, temperature)`` pairs, flagging those above 40 °C."""
    return [
        (sensor, epoch_s, temperature, (temperature or 0) > 40)
        for epoch_s, temperature in readings
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, options: dict | None = None, **tables: list[tuple]):
        return jobs()[job](spark, fleet.write_tables(tmp_path, tables), **options or {})

    return run_job


def test_rolling_temperature(run):
    rows = make_result_rows(
        (0, 10), (300, 50), (300.5, NAN), (601, None), (EPOCH_LIMIT_S + 1, 20)
    )
    assert_rows_equal(
        run("rolling_temperature", stored_results=rows),
        [
            ("a", 0, 1, 0, 10, 10),
            ("a", 300, 2, 1, 30, 50),
            ("a", 300.5, 2, 1, 50, 50),
            ("a", 601, 1, 0, None, None),
        ],
    )


def test_resample_series(run):
    rows = make_result_rows(
        (0, 10), (60, NAN), (300, 20), (600.5, 30), (630, 30), (690, 40)
    )
    interpolated_rows = [
        ("a", epoch_to_utc(60 * minute), 10 + 2 * minute, True)
        for minute in (1, 2, 3, 4)
    ]
    assert_rows_equal(
        run("resample_series", stored_results=rows),
        [
            ("a", epoch_to_utc(0), 10, False),
            *interpolated_rows,
            ("a", epoch_to_utc(300), 20, False),
            ("a", epoch_to_utc(660), 35, True),
        ],
    )


def test_downsample_series(run):
    retained_rows = make_result_rows((0, 25), (10, 5), (30, 50), (599.5, 25), (600, 25))
    dropped_rows = make_result_rows((20, 5), (40, 50), (50, 26), (599.75, INF))
    assert_rows_equal(
        run("downsample_series", stored_results=retained_rows + dropped_rows),
        retained_rows,
    )


def test_anomaly_context(run):
    rows = make_result_rows(
        (1, 50), (2, 20), (3, 21), (4, None), (5, 55), (9e9, 22), (EPOCH_LIMIT_S, 60)
    )
    rows += make_result_rows((-EPOCH_LIMIT_S - 1, 20), (-EPOCH_LIMIT_S, 50), sensor="b")
    assert_rows_equal(
        run(
            "anomaly_context",
            stored_results=rows + make_result_rows((4.5, 1), sensor="A"),
        ),
        [
            ("a", 1, 50, None, None, 2, 20),
            ("a", 5, 55, 3, 21, 9e9, 22),
            ("a", EPOCH_LIMIT_S, 60, 9e9, 22, None, None),
            ("b", -EPOCH_LIMIT_S, 50, None, None, None, None),
        ],
    )


def test_reporting_gaps(run):
    rows = make_result_rows(
        (0, 20),
        (300, None),
        (600.25, 50),
        (EPOCH_LIMIT_S, 20),
        (EPOCH_LIMIT_S + 900, 20),
    )
    gaps_df = run(
        "reporting_gaps", stored_results=rows + make_result_rows((450, 20), sensor="b")
    )
    assert_rows_equal(gaps_df, [("a", 300, 600.25), ("a", 600.25, EPOCH_LIMIT_S)])


def test_temperature_drift(run):
    sample_tables = {
        "normal_samples": list(enumerate([20, 20, 30, NAN])),
        "hot_samples": [(0, 50)],
    }
    rows = make_result_rows(
        (0, 20), (DAY_S - 0.5, 50), (DAY_S, 30), (DAY_S + 1, None), (2 * DAY_S, 10)
    )
    # The maximum CDF difference is just below a reading on the first two days, and at the reading on the third.
    expected = [(FIRST, 2, 0.25), (SECOND, 1, 0.5), (THIRD, 1, 1)]
    assert_rows_equal(
        run("temperature_drift", stored_results=rows, **sample_tables), expected
    )


def test_results_rollup(run):
    rows = make_result_rows(
        (0, 10), (DAY_S - 0.5, 50), (DAY_S, NAN), (NAN, 5)
    ) + make_result_rows((1, 30), sensor="b")
    assert_rows_equal(
        run("results_rollup", stored_results=rows),
        [
            ("sensor_day", "a", FIRST, 2, 1, 1 / 2, 10, 30, 50),
            ("sensor_day", "a", SECOND, 1, 0, 0, None, None, None),
            ("sensor_day", "b", FIRST, 1, 0, 0, 30, 30, 30),
            ("sensor", "a", None, 3, 1, 1 / 3, 10, 30, 50),
            ("sensor", "b", None, 1, 0, 0, 30, 30, 30),
            ("day", None, FIRST, 3, 1, 1 / 3, 10, 30, 50),
            ("day", None, SECOND, 1, 0, 0, None, None, None),
            ("total", None, None, 4, 1, 1 / 4, 10, 30, 50),
        ],
    )


def test_latest_sensor_status(run):
    rows = make_result_rows((5, 50), (NOW, None), (NOW + 0.5, 60))
    rows += make_result_rows((NOW - 3_600, 20), sensor="b") + make_result_rows(
        (NOW - 3_600.5, 20), sensor="c"
    )
    assert_rows_equal(
        run(
            "latest_sensor_status",
            stored_results=rows + make_result_rows((NOW + 1, 50), sensor="d"),
        ),
        [
            ("a", NOW, None, False, 5, False),
            ("b", NOW - 3_600, 20, False, None, False),
            ("c", NOW - 3_600.5, 20, False, None, True),
            ("d", None, None, None, None, True),
        ],
    )


@pytest.mark.parametrize("max_slopes", [trends.MAX_SLOPES_AT_ONCE, 0])
def test_sensor_trends(run, monkeypatch, max_slopes):
    monkeypatch.setattr(trends, "MAX_SLOPES_AT_ONCE", max_slopes)
    # Daily medians 20, 22, 21 and 8 on days 0, 1, 2 and 4 give pairwise slopes -6.5, -14/3, -3, -1, 0.5 and 2.
    rows = make_result_rows(
        (0, 20),
        (1, 20),
        (DAY_S - 1, 85),
        (DAY_S, 21),
        (DAY_S + 1, 23),
        (DAY_S + 2, INF),
    )
    rows += make_result_rows((2 * DAY_S, 21), (4 * DAY_S, 8)) + make_result_rows(
        (0, 20), (EPOCH_LIMIT_S + 1, 9), sensor="b"
    )
    rows += make_result_rows(
        (0, 20), (DAY_S, 20 + 5e-10), sensor="c"
    ) + make_result_rows((0, NAN), sensor="d")
    expected = [("a", 7, 4, -2), ("b", 1, 1, None), ("c", 2, 2, 0)]
    assert sorted(collect_rows(run("sensor_trends", stored_results=rows))) == expected


def test_saved_filter_summaries(run):
    hour_ago = NOW - 3_600
    rows = make_result_rows((hour_ago, 30), (hour_ago - 0.5, 50), (NOW * 1_000, 20))
    rows += make_result_rows((5, 19.5), (6, NAN), sensor="b")
    cases = [
        (
            ("Last Hour", None, "All", None, None, None),
            (True, 2, 0, hour_ago, hour_ago),
        ),
        (("Last Hour", [], "Above 30°C", None, None, None), (True, 0, 0, None, None)),
        (("All Time", ["All", "a"], "Below 20°C", 0, 1, None), (True, 1, 0, 5, 5)),
        (
            ("All Time", ["a", "a"], "Custom Range", 20, 30, None),
            (True, 2, 0, hour_ago, hour_ago),
        ),
        (
            ("All Time", None, "Custom Range", 30, 30, None),
            (True, 1, 0, hour_ago, hour_ago),
        ),
        (("All Time", None, "Custom Range", 30, 20, None), (True, 0, 0, None, None)),
        (
            ("All Time", ["b"], "Custom Range", 30, None, "Normal Only"),
            (True, 2, 0, 5, 6),
        ),
        (
            ("All Time", None, "x", 0, 1, "Anomalies Only"),
            (True, 1, 1, *[hour_ago - 0.5] * 2),
        ),
        (("all time", None, "All", None, None, None), (False, None, None, None, None)),
    ]
    filters = [(i, *criteria) for i, (criteria, _) in enumerate(cases)]
    summaries_df = run(
        "saved_filter_summaries", stored_results=rows, saved_filters=filters
    )
    assert_rows_equal(
        summaries_df, [(i, *summary) for i, (_, summary) in enumerate(cases)]
    )


def test_overwrite_audit(run):
    versions = [
        (9, 0, None, False),
        (1, 1, None, False),
        (2, 1, NAN, False),
        (3, 2, NAN, False),
    ]
    versions += [(4, 2, NAN, True)] * 2
    writes = [
        (write_id, written_at, sensor, 5, *values)
        for write_id, written_at, *values in versions
        for sensor in ("a", "")
    ]
    assert_rows_equal(
        run("overwrite_audit", result_writes=writes),
        [
            (2, "a", 5, NAN, False, 1, None, False),
            (4, "a", 5, NAN, True, 3, NAN, False),
        ],
    )


def test_ingest_quality_report(run):
    messages = [
        make_message(1, 600, ("a", 0, 20)),
        make_message(2, 600.001, ("b", 0, NAN)),
        make_message(3, 3_599.999, ("", 0, None)),
        make_message(0, 3_600, ("a", 0, "20")),
    ]
    report_df = run("ingest_quality_report", sensor_messages=messages)
    assert_rows_equal(
        report_df,
        [(epoch_to_utc(0), 3, 1, 1, 0, 1), (epoch_to_utc(3_600), 1, 0, 1, 1, 1)],
    )


def test_sensor_clock_faults(run):
    year_ago = NOW - 365 * DAY_S
    event_times = [None, NOW * 1_000, NOW + 600.5, NOW + 600, year_ago - 0.5, year_ago]
    messages = [
        make_message(i, NOW, ("a", event_time, 20))
        for i, event_time in enumerate(event_times)
    ]
    messages += [
        make_message(8, NOW + 5, ("a", NOW, 20)),
        make_message(9, NOW, ("sound", NOW, 20)),
    ]
    faults_df = run("sensor_clock_faults", sensor_messages=messages)
    assert_rows_equal(faults_df, [("a", 7, 1, 1, 1, 1, epoch_to_utc(NOW), -600)])


def test_reconcile_log_results(run):
    log_readings = [(1, 99), (1, 20), (2, None), (3, 20), (4, 20)]
    messages = [
        make_message(i, NOW, ("a", *reading)) for i, reading in enumerate(log_readings)
    ]
    rows = make_result_rows((1, 20), (2, INF), (3, None), (5, 20)) + make_result_rows(
        (4, 20), sensor="A"
    )
    counts_df = run(
        "reconcile_log_results", sensor_messages=messages, stored_results=rows
    )
    assert_rows_equal(counts_df, [("a", 4, 1, 1, 2)])


def test_replay_log_backfill_upserts_valid_and_quarantines_invalid_messages(
    spark, run, tmp_path
):
    log_readings = [
        ("a", 1, None),
        ("a", 2, 35),
        ("a", 3, 30),
        ("", 4, 20),
        ("a", "5", 20),
        b"{",
    ]
    replayed_df = run(
        "replay_log_backfill",
        {"folder": str(tmp_path / "job")},
        sensor_messages=[
            make_message(i, NOW, reading) for i, reading in enumerate(log_readings)
        ],
        stored_results=make_result_rows((1, 50), (NAN, 35)),
        **catalog(current=40, candidate=30),
    )
    upserted_rows = [
        ("a", 1, None, False, True),
        ("a", 2, 35, True, True),
        ("a", 3, 30, False, True),
    ]
    assert_rows_equal(replayed_df, [*upserted_rows, ("a", NAN, 35, False, False)])
    quarantine_df = message_quarantine(
        spark, str(tmp_path / "job" / "quarantine")
    ).read()
    expected_rejects = [(3, "missing_sensor"), (4, "bad_timestamp"), (5, "malformed")]
    assert_rows_equal(
        quarantine_df.select("log_offset", "reject_reason"), expected_rejects
    )


def test_stream_window_stats_applies_corrections(run, tmp_path):
    initial_readings = [
        ("a", 0, 90),
        ("a", 59.5, 40),
        ("a", 60, 40.5),
        ("a", -0.5, None),
    ]
    messages = [
        make_message(i, NOW, reading) for i, reading in enumerate(initial_readings)
    ]
    options = {"folder": str(tmp_path / "job")}
    run("stream_window_stats", options, sensor_messages=messages, **catalog(current=40))
    updates = [
        make_message(8, NOW, ("a", 0, 20)),
        make_message(9, NOW - 1, ("a", 60, 1)),
    ]
    assert_rows_equal(
        run("stream_window_stats", options, sensor_messages=updates),
        [
            ("a", epoch_to_utc(-60), 1, 0, None, None),
            ("a", epoch_to_utc(0), 2, 0, 30, 40),
            ("a", epoch_to_utc(60), 1, 1, 40.5, 40.5),
        ],
    )


def test_serve_live_dashboard(run):
    rows = make_result_rows((NOW - DAY_S, 50), sensor="sensor_1")
    messages = [
        make_message(1, NOW - 1, ("sensor_1", NOW - DAY_S, 30)),
        make_message(2, NOW - 2, ("b", 7, 41)),
    ]
    tables = {
        "stored_results": rows,
        "sensor_messages": messages,
        **catalog(current=40),
    }
    yesterday = epoch_to_utc(NOW - DAY_S)
    assert_rows_equal(
        run("serve_live_dashboard", {"first_refresh_s": NOW - 1}, **tables),
        [
            (1, "default", 1, 1, yesterday, yesterday, 2),
            (1, "anomalies", 2, 2, epoch_to_utc(7), yesterday, 2),
            (1, "hot", 1, 1, yesterday, yesterday, 2),
            (2, "default", 1, 0, yesterday, yesterday, 2),
            (2, "anomalies", 1, 1, epoch_to_utc(7), epoch_to_utc(7), 2),
            (2, "hot", 0, 0, None, None, 2),
        ],
    )


def test_evaluation_metrics(spark):
    labeled_rows = [
        (50, True),
        (40, True),
        (None, True),
        (50, False),
        (20, False),
        (50, None),
    ]
    labeled_df = make_df(
        spark, "labeled_readings", [(0, None, None, *row) for row in labeled_rows]
    )
    # AUC: of the four finite positive/negative pairs, two are ranked correctly, one ties and one is inverted.
    expected = ("made_up", 1, 2, 1, 1, 1 / 2, 1 / 3, 2.5 / 4)
    assert_rows_equal(
        evaluation.evaluate(labeled_df, [THREE_STEP_DETECTOR]), [expected]
    )


def test_threshold_tuning(spark):
    # Thresholds 0.2 and 0.5 both give an F1 score of 2/3 on the training rows.
    training_rows = [(50, True), (35, True), (35, False), (35, False), (20, False)]
    labeled_rows = [
        *((99.5, *row) for row in training_rows),
        (100, 35, True),
        (100, NAN, True),
    ]
    labeled_df = make_df(
        spark, "labeled_readings", [(0, "a", *row) for row in labeled_rows]
    )
    tuned_df = evaluation.tune_cuts(labeled_df, [THREE_STEP_DETECTOR], test_from_s=100)
    assert_rows_equal(tuned_df, [("made_up", 5, 1, 0.5, 2 / 3, 0)])


def test_contamination_sweep(spark):
    samples_df = make_df(
        spark, "normal_samples", list(enumerate([20, 20, 20, 35, 50, NAN]))
    )
    rows = make_result_rows((1, 35), (2, 50), (3, 50), (4, INF)) + make_result_rows(
        (1, 35), sensor="b"
    )
    results_df = make_df(spark, "stored_results", rows)
    sweep_df = sweep_contamination(
        samples_df, results_df, THREE_STEP_DETECTOR, (25, 30)
    )
    assert_rows_equal(sweep_df, [(25, 0.5, 2, 1), (30, 0.44, 4, 2)])


@pytest.mark.parametrize(
    "job",
    [
        "approx_calibrate_threshold",
        "calibrate_threshold",
        "evaluate_detectors",
        "spike_backtest",
        "tune_threshold",
    ],
)
def test_returns_one_row_per_detector_when_catalog_exceeds_load_limit(run, job):
    detector_names = [f"d{i}" for i in range(store.MAX_LOADED_DETECTORS + 1)]
    tables = {
        "stored_results": make_result_rows((1, 20), (2, 39)),
        "normal_samples": [(0, 20)],
        "hot_samples": [(0, 50)],
        "labeled_readings": [(0, "a", 1, 50, True), (1, "a", 2, 20, False)],
    }
    rows = collect_rows(
        run(job, **tables, **catalog(**dict.fromkeys(detector_names, 40)))
    )
    assert sorted(row[0] for row in rows) == sorted(detector_names)
    assert len({row[1:] for row in rows}) == 1
