"""Tests for loading, saving and applying a detector."""

import math

import numpy as np
import pytest

from tests import fleet, plain_forest
from tests.compare import assert_rows_equal
from tests.fleet import INF, NAN, make_df, make_step_detector
from thermoscope.model.evaluation import anomaly_ranges
from thermoscope.model.forest import ForestSettings
from thermoscope.model.store import MODEL_SCHEMA, load_detector, save_detector
from thermoscope.sources.inputs import stream_table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.streaming.runner import StreamRun

INVALID_TEMPERATURES = [None, NAN, INF, -INF]


def boundary_values(edges) -> list[float]:
    return [
        math.nextafter(edge, direction)
        for edge in edges
        for direction in (-INF, edge, INF)
    ]


def test_scores_match_traversal_of_catalog_trees(spark, awkward_dir):
    catalog = fleet.make_catalog_tables()["detector_trees"]
    trees = [tree for _, name, tree in catalog if name == "current"]
    values = boundary_values(node[0] for tree in trees for node in tree if node[0]) + [
        -1e308,
        1e308,
    ]
    expected_scores = [
        *plain_forest.scores(trees, values),
        *[None] * len(INVALID_TEMPERATURES),
    ]
    df = make_df(
        spark, "normal_samples", list(enumerate(values + INVALID_TEMPERATURES))
    )
    detector = load_detector(spark, awkward_dir)
    assert_rows_equal(
        detector.flag(detector.score(df)).drop("temperature"),
        [
            (i, score, score is not None and score > 0.53)
            for i, score in enumerate(expected_scores)
        ],
    )


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [30.0],
        [-1.7e308, -5e-324, 0.0, 5e-324, 1.7e308],
        list(np.geomspace(1e-9, 1e9, 500)),
    ],
    ids=["none", "one", "extreme", "many"],
)
def test_score_flag_and_sql_function_agree_for_any_curve(spark, edges):
    detector = make_step_detector(
        edges, [0.9 - 0.8 * (step % 2) for step in range(len(edges) + 1)]
    )
    values = [*boundary_values(edges), 1.0]
    expected_scores = [
        *detector.curve.at(np.array(values)),
        *[None] * len(INVALID_TEMPERATURES),
    ]
    detector.register(spark)
    df = make_df(
        spark, "normal_samples", list(enumerate(values + INVALID_TEMPERATURES))
    ).repartition(2)
    assert_rows_equal(
        detector.flag(detector.score(df)).selectExpr(
            "sample_id", "score", "is_anomaly", "detect_anomaly(temperature)"
        ),
        [
            (i, score, score == 0.9, score == 0.9)
            for i, score in enumerate(expected_scores)
        ],
    )


def test_stream_flags_match_latest_registered_sql_function(spark, tmp_path):
    readings = [("a", 1.0, 25.0), ("a", 2.0, 55.0), (None, None, NAN)]
    data_dir = fleet.write_tables(tmp_path, {"sensor_readings": readings})
    detector = make_step_detector([40], [0.1, 0.9])
    make_step_detector([40], [0.9, 0.1]).register(spark)
    detector.register(spark)
    scored_df = detector.judge(
        stream_table(spark, data_dir, "sensor_readings")
    ).selectExpr("temperature", "is_anomaly", "detect_anomaly(temperature) AS by_sql")
    run = StreamRun(str(tmp_path / "progress"))
    run.to_parquet(scored_df, str(tmp_path / "out")).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        [(25.0, False, False), (55.0, True, True), (NAN, False, False)],
    )


def test_save_replaces_model_atomically(spark, tmp_path):
    model_path = str(tmp_path / "model")
    save_detector(spark, make_step_detector([], [0.5], "old"), model_path)
    save_detector(
        spark, make_step_detector([0.1, 40], [0.7, 0.3, 0.9], "new"), model_path
    )
    with pytest.raises(RuntimeError), VersionedFolder(
        spark, model_path
    ).new() as version_dir:
        spark.range(1).write.parquet(version_dir)
        raise RuntimeError("made-up crash")
    loaded = load_detector(spark, model_path)
    assert (loaded.name, loaded.score_cut, loaded.settings) == (
        "new",
        0.5,
        ForestSettings(),
    )
    assert (list(loaded.curve.edges), list(loaded.curve.scores)) == (
        [0.1, 40],
        [0.7, 0.3, 0.9],
    )


def test_missing_detector_raises_descriptive_error(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="Train one first"):
        load_detector(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="'retired'"):
        load_detector(spark, awkward_dir, "retired")


@pytest.mark.parametrize(
    "scores, ranges",
    [
        ([0.5, 0.1, 0.5, 0.2], []),
        ([0.9, 0.8, 0.7, 0.6], [(1, None, None)]),
        ([0.1, 0.8, 0.7, 0.1], [(1, 1.0, 3.0)]),
        ([0.9, 0.1, 0.7, 0.6], [(1, None, 1.0), (2, 2.0, None)]),
    ],
)
def test_anomaly_ranges_merges_adjacent_intervals(spark, tmp_path, scores, ranges):
    save_detector(spark, make_step_detector([1, 2, 3], scores), str(tmp_path))
    models_df = VersionedFolder(spark, str(tmp_path)).read(MODEL_SCHEMA)
    assert_rows_equal(anomaly_ranges(models_df).drop("detector"), ranges)
