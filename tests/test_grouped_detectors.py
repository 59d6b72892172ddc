"""Tests for per-sensor detectors and daily walk-forward detectors."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import plain_forest
from tests.compare import (
    assert_matches_reference_forest,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tests.fleet import INF, NOW, make_df, make_message, make_step_detector
from thermoscope.model.grouped import (
    SensorDetectors,
    train_and_score_per_sensor,
    score_walk_forward,
    train_per_sensor,
)
from thermoscope.model.store import load_detector
from thermoscope.operators import skew
from thermoscope.plans import scoring, training
from thermoscope.plans.sql import load_statements
from thermoscope.sources.results import ResultsTable
from thermoscope.streaming.scoring import ScoringSink


@pytest.fixture(scope="module")
def results(spark):
    """Return ten days of results for four sensors.

    One trends upward and exceeds the sample pool size, one is in a cold room, and two
    are at and just below the minimum training size.
    """
    return spark.range(50_000).selectExpr(
        "CASE WHEN id < 255 THEN 'too_new' WHEN id < 511 THEN 'just_enough'"
        " WHEN id < 1500 THEN 'cold_room' ELSE 'large' END AS sensor_id",
        f"{NOW} - 864000D + id * 17.28D AS epoch_s",
        "round(if(id < 1500, 4, 30 + id / 10000) + sin(id) * sin(id * 7) * 5, 2) AS temperature",
        "false AS is_anomaly",
    )


def test_each_sensor_is_scored_with_its_own_saved_model(
    spark, results, awkward_dir, tmp_path
):
    fallback = load_detector(spark, awkward_dir)
    scored_pdf = train_and_score_per_sensor(results, fallback, str(tmp_path)).toPandas()
    assert len(scored_pdf) == 50_000
    for sensor_id, sensor_pdf in scored_pdf.groupby("sensor_id"):
        has_model = sensor_id != "too_new"
        detector = (
            load_detector(spark, str(tmp_path), sensor_id) if has_model else fallback
        )
        assert set(sensor_pdf.own_model) == {has_model}
        assert set(sensor_pdf.score_cut) == {detector.score_cut}
        assert (
            sensor_pdf.score == detector.curve.at(sensor_pdf.temperature.to_numpy())
        ).all()
        if has_model:
            assert_matches_reference_forest(sensor_pdf)
    with pytest.raises(FileNotFoundError):
        load_detector(spark, str(tmp_path), "too_new")
    with pytest.raises(ValueError, match="several detectors"):
        load_detector(spark, str(tmp_path))


def test_model_is_independent_of_other_sensors_partitioning_and_join_strategy(
    spark, results, awkward_dir, tmp_path, monkeypatch
):
    fallback = load_detector(spark, awkward_dir)
    predicate = "sensor_id IN ('large', 'cold_room')"
    expected = collect_rows(
        train_and_score_per_sensor(results, fallback, str(tmp_path)).where(predicate)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    subset_df = (
        results.where(predicate)
        .repartition(3)
        .sortWithinPartitions(F.desc("temperature"))
    )
    assert_rows_equal(
        train_and_score_per_sensor(subset_df, fallback, str(tmp_path)), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_stream_scores_each_sensor_with_its_own_saved_model(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    scored_df = scoring.stream_per_sensor_scoring(spark, awkward_dir, str(tmp_path))
    conn = connect_duckdb(awkward_dir)
    trained_ids = conn.sql(
        "SELECT sensor_id FROM stored_results WHERE isfinite(temperature) "
        "GROUP BY sensor_id HAVING count(*) >= 256"
    ).fetchall()
    detectors = {
        name: load_detector(spark, str(tmp_path / "sensor_models"), name)
        for (name,) in trained_ids
    }
    fallback = load_detector(spark, awkward_dir)
    expected = []
    for sensor_id, epoch_s, temperature, _ in conn.sql(
        load_statements()["score_stream"]
    ).fetchall():
        detector = detectors.get(sensor_id, fallback)
        is_anomaly = (
            temperature is not None
            and detector.curve.at(temperature) > detector.score_cut
        )
        expected.append((sensor_id, epoch_s, temperature, is_anomaly, detector.name))
    # The empty sensor ID has stored history, but its messages are quarantined.
    assert {row[-1] for row in expected} == {"current", "sensor_1", *detectors} - {""}
    assert_rows_equal(scored_df, expected)


def test_per_sensor_scoring_returns_no_rows_for_empty_input(spark, empty_dir):
    assert scoring.stream_per_sensor_scoring(spark, empty_dir).isEmpty()


def test_per_sensor_anomaly_flag_changes_exactly_at_threshold(spark, results, tmp_path):
    models_df = train_per_sensor(
        results.where("sensor_id = 'cold_room'"), str(tmp_path / "models")
    )
    detector = load_detector(spark, str(tmp_path / "models"))
    values = np.concatenate(
        [detector.curve.edges, np.nextafter(detector.curve.edges, INF)]
    )
    readings = [
        ("cold_room", i, value) for i, value in enumerate([*values.tolist(), None])
    ]
    readings.append(("newcomer", -1, 4.0))
    messages = [
        make_message(offset, NOW, reading) for offset, reading in enumerate(readings)
    ]

    table = ResultsTable(spark, str(tmp_path / "results"))
    sink = ScoringSink(table, str(tmp_path / "rejects"), keep_scores=True)
    sensor_detectors = SensorDetectors(
        models_df, fallback=make_step_detector([20], [0.9, 0.1])
    )
    sink.write(make_df(spark, "sensor_messages", messages), sensor_detectors)
    expected = [
        (i, score, score > detector.score_cut)
        for i, score in enumerate(detector.curve.at(values))
    ]
    assert_rows_equal(
        table.read().select("epoch_s", "score", "is_anomaly"),
        [*expected, (len(values), None, False), (-1, 0.9, True)],
    )


def test_each_date_is_scored_with_model_trained_on_previous_week(
    spark, results, tmp_path
):
    scored_pdf = score_walk_forward(results, str(tmp_path)).toPandas()
    history_pdf = results.toPandas()
    assert scored_pdf.event_date.nunique() == 9
    for date, daily_pdf in scored_pdf.groupby("event_date"):
        day = (date - datetime.date(1970, 1, 1)).days
        train_values = history_pdf.temperature[
            (history_pdf.epoch_s // 86_400).between(day - 7, day - 1)
        ]
        curve = load_detector(spark, str(tmp_path), date.isoformat()).curve
        assert set(daily_pdf.n_train) == {len(train_values)}
        assert (daily_pdf.score == curve.at(daily_pdf.temperature.to_numpy())).all()
        threshold = np.quantile(curve.at(train_values.to_numpy()), 0.9)
        assert list(daily_pdf.score_cut.unique()) == [pytest.approx(threshold, 1e-12)]
        expected_scores = plain_forest.estimate_expected_scores(
            train_values, daily_pdf.temperature
        )
        assert np.mean(abs(daily_pdf.score - expected_scores) < 0.05) >= 0.99


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "export_dir"])
def test_jobs_return_exactly_the_rows_eligible_for_scoring(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    from_clause = "FROM stored_results WHERE isfinite(temperature)"
    sensor_sql = f"SELECT sensor_id, epoch_s, count(*) OVER (PARTITION BY sensor_id) >= 256 {from_clause}"
    date_sql = f"""
        SELECT sensor_id, epoch_s, count(*) OVER (
            ORDER BY floor(epoch_s / 86400) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS n_train
        {from_clause} AND abs(epoch_s) <= 9223372036
        QUALIFY n_train >= 256
    """
    per_sensor_df = training.per_sensor_detectors(spark, data_dir)
    per_date_df = training.walk_forward_retrain(spark, data_dir)
    conn = connect_duckdb(data_dir)
    assert_rows_equal(
        per_sensor_df.select("sensor_id", "epoch_s", "own_model"),
        conn.sql(sensor_sql).fetchall(),
    )
    assert_rows_equal(
        per_date_df.select("sensor_id", "epoch_s", "n_train"),
        conn.sql(date_sql).fetchall(),
    )
