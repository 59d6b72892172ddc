"""Tests that randomized and approximate jobs stay within their error bounds."""

import math

import numpy as np
import pytest

from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from thermoscope.model.evaluation import add_spikes
from thermoscope.model.store import load_detector
from thermoscope.plans import analytics, detection
from thermoscope.plans.context import stored_results


@pytest.fixture(params=["awkward_dir", "empty_dir", "export_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_finite_temperatures(data_dir, condition="true") -> np.ndarray:
    query = f"SELECT temperature FROM stored_results WHERE isfinite(temperature) AND {condition}"
    return connect_duckdb(data_dir).sql(query).fetchnumpy()["temperature"]


def test_approx_active_sensors_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        WITH dated AS (
            SELECT sensor_id, DATE '1970-01-01' + floor(epoch_s / 86400)::INTEGER AS day
            FROM stored_results WHERE abs(epoch_s) <= 9223372036
        )
        SELECT day, count(*), count(DISTINCT sensor_id),
               (SELECT count(DISTINCT sensor_id) FROM dated WHERE day BETWEEN d.day - 6 AND d.day)
        FROM dated d GROUP BY day ORDER BY day
    """)
    approx_counts = sorted(
        collect_rows(analytics.approx_active_sensors(spark, data_dir))
    )
    for actual, expected in zip(approx_counts, exact_counts.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_heavy_hitter_sensors_have_at_least_one_percent_of_rows(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT sensor_id, count(*) AS n FROM sensor_readings WHERE sensor_id <> ''
        GROUP BY sensor_id QUALIFY 100 * n >= sum(n) OVER ()
    """)
    assert_rows_equal(
        analytics.approx_chatty_sensors(spark, data_dir), exact_counts.fetchall()
    )


def test_approx_quantiles_within_one_percent_rank_error(spark, data_dir):
    query = "SELECT sensor_id, list(temperature) FROM stored_results WHERE isfinite(temperature)"
    values_by_sensor = dict(
        connect_duckdb(data_dir).sql(f"{query} GROUP BY sensor_id").fetchall()
    )
    quantile_rows = collect_rows(
        analytics.approx_temperature_quantiles(spark, data_dir)
    )
    assert sorted(row[0] for row in quantile_rows) == sorted(values_by_sensor)
    for sensor_id, n_readings, *estimates in quantile_rows:
        values = np.array(values_by_sensor[sensor_id])
        assert n_readings == len(values)
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates):
            assert (
                np.mean(values < estimate) - 0.01
                <= quantile
                <= np.mean(values <= estimate) + 0.01
            )


def test_calibrated_threshold_is_quantile_of_historical_scores(spark, data_dir):
    values = read_finite_temperatures(data_dir)
    expected = []
    for name in ("current", "candidate"):
        detector = load_detector(spark, data_dir, name)
        quantile = 1 - detector.settings.contamination
        threshold = (
            np.quantile(detector.curve.at(values), quantile) if len(values) else None
        )
        expected.append((name, len(values), threshold))
    assert_rows_equal(detection.approx_calibrate_threshold(spark, data_dir), expected)


def test_spikes_add_ten_to_twenty_degrees_to_ten_percent_of_finite_rows(
    spark, data_dir
):
    spiked_df = detection.inject_spikes(spark, data_dir)
    stored_df = stored_results(spark, data_dir).drop("is_anomaly")
    assert_rows_equal(spiked_df.select(*stored_df.columns), collect_rows(stored_df))
    assert_rows_equal(add_spikes(stored_df.repartition(7)), collect_rows(spiked_df))
    assert spiked_df.where(
        "NOT is_spike AND NOT temperature <=> new_temperature"
    ).isEmpty()
    assert spiked_df.where(
        "is_spike AND (abs(temperature) < double('inf')) IS NOT TRUE"
    ).isEmpty()

    spiked_pdf = spiked_df.where("abs(temperature) < 1e6").toPandas()
    for group in [
        spiked_pdf,
        *(sensor_pdf for _, sensor_pdf in spiked_pdf.groupby("sensor_id")),
    ]:
        if len(group) >= 1_000:
            spike_sizes = (group.new_temperature - group.temperature)[group.is_spike]
            assert abs(len(spike_sizes) - 0.1 * len(group)) <= 1.2 * math.sqrt(
                len(group)
            )
            assert abs(spike_sizes.mean() - 15) <= 12 / math.sqrt(len(spike_sizes))
            assert spike_sizes.between(10, 20).all()


def test_backtest_counts_are_close_to_expected_values(spark, data_dir):
    normal_values = read_finite_temperatures(data_dir, "NOT is_anomaly")
    backtest_rows = collect_rows(detection.spike_backtest(spark, data_dir))
    assert sorted(row[0] for row in backtest_rows) == ["candidate", "current"]
    for name, n_rows, *counts in backtest_rows:
        detector = load_detector(spark, data_dir, name)
        spiked_values = normal_values[:, None] + np.linspace(10, 20, 101)
        expected_counts = [
            0.1 * len(normal_values),
            0.1
            * (detector.curve.at(spiked_values) > detector.score_cut)
            .mean(axis=1)
            .sum(),
            0.9 * (detector.curve.at(normal_values) > detector.score_cut).sum(),
        ]
        assert n_rows == len(normal_values)
        for count, expected in zip(counts, expected_counts):
            assert abs(count - expected) <= 4 * math.sqrt(expected)
