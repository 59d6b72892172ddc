"""Tests for forest training: tree structure, randomness and parity with a reference implementation."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_forest
from tests.compare import (
    assert_matches_reference_forest,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tests.fleet import INF, NAN, make_df
from thermoscope.model.forest import (
    ForestSettings,
    score_curve_from_forest,
    build_forest,
)
from thermoscope.model.store import load_detector
from thermoscope.model.training import fit_forest, train
from thermoscope.plans import training


def make_samples_df(spark, values):
    return make_df(spark, "normal_samples", list(enumerate(values)))


def to_reference_forest(nodes: pa.Table) -> list[plain_forest.Tree]:
    trees = defaultdict(dict)
    for node in nodes.to_pylist():
        k = node["node_no"]
        trees[node["tree_no"]][k - 1] = (
            node["split_value"],
            2 * k - 1,
            2 * k,
            node["n_samples"],
        )
    return list(trees.values())


def assert_valid_trees(nodes: pa.Table, n_trees: int, sample_size: int) -> None:
    nodes_by_key = {
        (node["tree_no"], node["node_no"]): node for node in nodes.to_pylist()
    }
    assert [nodes_by_key[tree_no, 1]["n_samples"] for tree_no in range(n_trees)] == [
        sample_size
    ] * n_trees
    for (tree_no, k), node in nodes_by_key.items():
        at_max_depth = k.bit_length() - 1 == math.ceil(math.log2(sample_size))
        is_leaf = at_max_depth or node["low_value"] == node["high_value"]
        assert (
            (node["split_value"] is None)
            == is_leaf
            == ((tree_no, 2 * k) not in nodes_by_key)
        )
        if not is_leaf:
            left = nodes_by_key[tree_no, 2 * k]
            right = nodes_by_key[tree_no, 2 * k + 1]
            assert left["n_samples"] + right["n_samples"] == node["n_samples"]
            assert left["low_value"] == node["low_value"]
            assert right["high_value"] == node["high_value"]
            assert left["high_value"] <= node["split_value"] < right["low_value"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=2, max_size=40)
)
def test_score_curve_matches_tree_traversal_at_split_boundaries(values):
    nodes = build_forest(
        np.sort(values), ForestSettings(5, 16), np.random.default_rng(1)
    )
    assert_valid_trees(nodes, 5, min(16, len(values)))
    splits = nodes["split_value"].drop_null().to_pylist()
    neighbors = [
        math.nextafter(split, direction)
        for split in splits
        for direction in (-INF, INF)
    ]
    test_values = np.array(values + splits + neighbors)
    expected_scores = plain_forest.scores(to_reference_forest(nodes), test_values)
    assert score_curve_from_forest(nodes).at(test_values) == pytest.approx(
        expected_scores, abs=1e-12
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "export_dir"])
def test_fitted_trees_are_valid_and_split_uniformly(spark, request, tables):
    nodes = training.fit_isolation_forest(
        spark, request.getfixturevalue(tables)
    ).toArrow()
    assert_valid_trees(nodes, 100, 256)
    splits = nodes.to_pandas().dropna()
    position = (splits.split_value - splits.low_value) / (
        splits.high_value - splits.low_value
    )
    assert np.quantile(position, [0.25, 0.5, 0.75]) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.03
    )


@pytest.mark.parametrize("key", [[], ["id"]])
def test_duplicates_are_sampled_uniformly_when_table_exceeds_sample_pool(spark, key):
    df = spark.range(300_000).withColumn(
        "temperature", F.expr("if(id < 100000, -1e12, id * 1D)")
    )
    left_children = fit_forest(df, key=key).where("node_no = 2").toPandas()
    assert (left_children.high_value == -1e12).all()
    assert left_children.n_samples.mean() == pytest.approx(256 / 3, abs=3)
    assert left_children.n_samples.std() == pytest.approx(
        math.sqrt(256 * 2 / 9), rel=0.25
    )


@pytest.mark.parametrize("key", [[], ["id"]])
def test_forest_is_independent_of_partitioning_and_row_order(spark, key):
    df = spark.range(60_000).withColumn("temperature", F.expr("round(sin(id) * 20, 3)"))
    shuffled_df = df.repartition(5).sortWithinPartitions(F.desc("temperature"))
    assert_rows_equal(
        fit_forest(shuffled_df, key=key), collect_rows(fit_forest(df, key=key))
    )


@pytest.mark.parametrize("job", [training.train_detector, training.retrain_on_history])
@pytest.mark.parametrize("tables", ["awkward_dir", "export_dir"])
def test_saved_detector_matches_reference_scores_and_contamination_threshold(
    spark, request, tmp_path, job, tables
):
    model_path = str(tmp_path / "missing" / "folders")
    scored_pdf = job(
        spark, request.getfixturevalue(tables), folder=model_path
    ).toPandas()
    assert_matches_reference_forest(scored_pdf)
    detector = load_detector(spark, model_path)
    assert (detector.n_train, detector.score_cut) == (
        len(scored_pdf),
        scored_pdf.score_cut[0],
    )


def test_detector_flags_hot_samples_and_both_tails(spark):
    rng = random.Random(5)
    normal_values = [rng.uniform(20, 40) for _ in range(1_000)]
    hot_values = [rng.uniform(50, 60) for _ in range(50)]
    detector = train(make_samples_df(spark, normal_values + hot_values))

    def count_anomalies(values):
        return detector.flag(make_samples_df(spark, values)).where("is_anomaly").count()

    assert count_anomalies(hot_values) == 50
    assert 50 <= count_anomalies(normal_values) <= 55
    assert count_anomalies([-5.0, 20.0, 45.0, 500.0]) == 4
    assert count_anomalies([30.0, None, NAN, INF, -INF]) == 0


def test_training_on_constant_temperatures_flags_no_anomalies(spark):
    detector = train(make_samples_df(spark, [25.0] * 10))
    scored_df = detector.judge(make_samples_df(spark, [25.0, 99.0, None])).select(
        "score", "is_anomaly"
    )
    assert_rows_equal(scored_df, [(0.5, False), (0.5, False), (None, False)])


@pytest.mark.parametrize("fit", [train, fit_forest])
def test_training_requires_at_least_two_finite_temperatures(spark, fit):
    with pytest.raises(ValueError, match="at least two finite temperatures, but got 1"):
        fit(make_samples_df(spark, [25.0, None, NAN, INF]))


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"sample_size": 1}, {"contamination": 0.6}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)


def test_end_to_end_pipeline_stores_one_scored_reading_per_key(
    spark, awkward_dir, tmp_path
):
    results_df = training.train_publish_score(spark, awkward_dir, folder=str(tmp_path))
    conn = connect_duckdb(awkward_dir)
    has_valid_key = "sensor_id <> '' AND abs(epoch_s) <= 9223372036"
    valid_readings = conn.sql(
        "SELECT sensor_id, epoch_s, CASE WHEN isfinite(temperature) THEN temperature END "
        f"FROM sensor_readings WHERE {has_valid_key}"
    ).fetchall()
    rows = collect_rows(results_df)
    assert sorted(row[:2] for row in rows) == sorted(
        {reading[:2] for reading in valid_readings}
    )
    assert {row[:3] for row in rows} <= set(valid_readings)
    for _, _, temperature, score, threshold, is_anomaly in rows:
        assert (score is None) == (temperature is None)
        assert is_anomaly == (score is not None and score > threshold)

    samples = (
        conn.sql("FROM normal_samples UNION ALL FROM hot_samples").df().temperature
    )
    scored_pdf = results_df.dropna().toPandas()
    expected = plain_forest.estimate_expected_scores(
        samples[np.isfinite(samples)], scored_pdf.temperature
    )
    assert np.mean(abs(scored_pdf.score - expected) < 0.05) >= 0.99
    n_readings = len(conn.sql("FROM sensor_readings").fetchall())
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == n_readings - len(
        valid_readings
    )
