"""Tests for quarantine recovery and detector promotion. The malformed payloads are synthetic."""

from unittest.mock import Mock

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.fleet import NOW, make_df, make_message, make_step_detector
from thermoscope.model.store import load_detector, save_detector
from thermoscope.operators.salvage import recover_readings
from thermoscope.sources.results import ResultsTable
from thermoscope.streaming.scoring import ScoringSink
from thermoscope.workflows import deployment
from thermoscope.workflows.deployment import PromotionPolicy, promote
from thermoscope.workflows.maintenance import recover

RECOVERY_CASES = [
    (
        b'{"sensor_id":"a","temperature":25,"timestamp":1706659199500}',
        [("a", NOW - 0.5, 25)],
    ),
    (
        b'{"sensor_id":"a","temperature":NaN,"timestamp":1706659200000000}',
        [("a", NOW, None)],
    ),
    (b'{"sensor_id":7,"timestamp":1706659200000000000}', [("7", NOW, None)]),
    (
        b'{"sensor_id":"a","temperature":"25.5","timestamp":"1706659200"}',
        [("a", NOW, 25.5)],
    ),
    (
        b'{"Sensor_ID":"A","Temperature":"hot","TIMESTAMP":1706659800}',
        [("A", NOW + 600, None)],
    ),
    (
        b'[{"sensor_id":"a","timestamp":1706659199},null,{"sensor_id":"b","timestamp":1706659200}]',
        [("a", NOW - 1, None), ("b", NOW, None)],
    ),
    (
        b'{"sensor_id":"a","temperature":"77F","timestamp":"1706659200"}',
        [("a", NOW, None)],
    ),
    (
        b'{"sensor_id":"a","temperature":"-2.5e1","timestamp":"1706659200"}',
        [("a", NOW, -25)],
    ),
    (b'{"Sensor_ID":"x","sensor_id":"a","timestamp":"1706659200"}', [("a", NOW, None)]),
    (b'{"Sensor_ID":"a","SENSOR_ID":"a","timestamp":1706659200}', [("a", NOW, None)]),
    (b'{"Sensor_ID":"x","SENSOR_ID":"a","timestamp":1706659200}', []),
    (b'{"sensor_id":"a","timestamp":"1706659200d"}', []),
    (b'[{"sensor_id":"a","timestamp":1706659200}],null]', []),
    (b'{"Sensor_ID":"a","timestamp":1706659801}', []),
    (b'{"sensor_id":"a","timestamp":17066592000}', []),
    (b'{"sensor_id":"a","timestamp":"NaN"}', []),
    (b'{"sensor_id":"a","temperature":25}', []),
    (b'{"sensor_id":"","timestamp":1706659200}', []),
    (b'[{"sensor_id":"a","timestamp":1706659200}', []),
    (b'[{"sensor_id":"a","timestamp":1706659200}]]', []),
    (b"[1, 2]", []),
    (b"\xff", []),
    (None, []),
]


def test_recovers_only_unambiguous_readings(spark):
    rejects = [
        make_message(offset, NOW, payload)
        for offset, (payload, _) in enumerate(RECOVERY_CASES)
    ]
    recovered_df = recover_readings(make_df(spark, "sensor_messages", rejects))
    assert_rows_equal(
        recovered_df.select("log_offset", "sensor_id", "epoch_s", "temperature"),
        [
            (offset, *reading)
            for offset, (_, readings) in enumerate(RECOVERY_CASES)
            for reading in readings
        ],
    )


def test_recovery_respects_arrival_order_and_is_idempotent(spark, tmp_path):
    messages = [
        make_message(1, NOW + 1, ("corrected", NOW * 1000, 55.0)),
        make_message(2, NOW + 2, ("corrected", NOW, 25.0)),
        make_message(3, NOW + 3, ("correcting", NOW, 25.0)),
        make_message(4, NOW + 4, ("correcting", NOW * 1000, 55.0)),
    ]
    detector = make_step_detector([40], [0.1, 0.9])
    sink = ScoringSink(
        ResultsTable(spark, str(tmp_path / "results")), str(tmp_path / "rejects")
    )
    sink.write(make_df(spark, "sensor_messages", messages), detector)
    for _ in range(2):
        assert recover(sink.quarantine, detector, sink.results) == 2
        assert_rows_equal(
            sink.results.read().select("sensor_id", "temperature", "is_anomaly"),
            [("corrected", 25.0, False), ("correcting", 55.0, True)],
        )
    assert sink.quarantine.read().count() == 2


@pytest.mark.parametrize(
    "flags_above, copies, expected",
    [
        (40, 20, (80, 0, True)),
        (40, 1, (4, 0, False)),
        (50, 20, (80, 20, False)),
        (30, 20, (0, 0, False)),
        (40, 0, (0, 0, False)),
    ],
    ids=["better", "too_few_labels", "misses_spikes", "same", "no_labels"],
)
def test_promotes_candidate_only_with_sufficient_evidence(
    spark, tmp_path, flags_above, copies, expected
):
    reviews = [
        (25.0, False),
        *[(35.0, False)] * 4,
        (45.0, True),
        (55.0, True),
        (35.0, None),
    ]
    labeled_rows = [(i, "a", NOW, *review) for i, review in enumerate(reviews * copies)]
    save_detector(spark, make_step_detector([30], [0.1, 0.9], "old"), str(tmp_path))
    candidate = make_step_detector([flags_above], [0.1, 0.9], "new")
    decision_df = promote(
        candidate, make_df(spark, "labeled_readings", labeled_rows), str(tmp_path)
    )
    assert collect_rows(decision_df.select("n_fixed", "n_broken", "promoted")) == [
        expected
    ]
    assert load_detector(spark, str(tmp_path)).name == ("new" if expected[2] else "old")


@pytest.mark.parametrize("miss_cost, deployed", [(1, "blind"), (10, "alert")])
def test_promotion_weights_false_negatives_by_miss_cost(
    spark, tmp_path, miss_cost, deployed
):
    reviews = [(45.0, True), *[(45.0, False)] * 2, *[(25.0, False)] * 20] * 20
    labeled_df = make_df(
        spark, "labeled_readings", [(0, "a", NOW, *review) for review in reviews]
    )
    save_detector(spark, make_step_detector([], [0.1], "blind"), str(tmp_path))
    policy = PromotionPolicy(miss_cost=miss_cost)
    decision = promote(
        make_step_detector([40], [0.1, 0.9], "alert"), labeled_df, str(tmp_path), policy
    ).first()
    cost_reduction = 20 * miss_cost - 40
    std_error = (20 * miss_cost**2 + 40) ** 0.5
    assert decision.evidence == pytest.approx(cost_reduction / std_error)
    assert load_detector(spark, str(tmp_path)).name == deployed


def test_failed_promotion_is_not_recorded(spark, tmp_path, monkeypatch):
    labeled_df = make_df(
        spark, "labeled_readings", [(i, "a", NOW, 45.0, True) for i in range(20)]
    )
    save_detector(spark, make_step_detector([], [0.1]), str(tmp_path))
    monkeypatch.setattr(
        deployment, "save_detector", Mock(side_effect=OSError("made-up failure"))
    )
    with pytest.raises(OSError, match="made-up failure"):
        promote(make_step_detector([40], [0.1, 0.9]), labeled_df, str(tmp_path))
    assert not (tmp_path / "decisions").exists()


def test_promoting_to_catalog_directory_raises(spark, awkward_dir):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        promote(
            make_step_detector([40], [0.1, 0.9]),
            make_df(spark, "labeled_readings", []),
            awkward_dir,
        )
