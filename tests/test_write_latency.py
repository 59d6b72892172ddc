"""Tests that messages are matched to writes in one shuffle, even with duplicates on either side."""

import pytest

from tests import fleet
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    max_shuffle_rows_per_task,
    count_shuffled_rows,
)
from tests.fleet import NOW, make_message
from thermoscope.plans import monitoring
from thermoscope.streaming import latency

N_READINGS = 3_000
MICROS_PER_SECOND = 1_000_000


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends to both streams, processes the backlog and returns the output."""

    def append_and_run(messages: list[tuple], writes: list[tuple]):
        fleet.write_tables(
            tmp_path, {"sensor_messages": messages, "result_writes": writes}
        )
        return monitoring.stream_write_latency(
            spark, str(tmp_path), str(tmp_path / "job")
        )

    return append_and_run


def test_events_are_shuffled_once_for_matching_and_once_for_journaling(
    spark, deliver, tmp_path
):
    readings = [(f"s{i % 5}", NOW + i, 25.0) for i in range(N_READINGS)]
    messages = [make_message(i, NOW, reading) for i, reading in enumerate(readings)]
    writes = [
        (i, int(NOW + i) * MICROS_PER_SECOND, *reading, False)
        for i, reading in enumerate(readings)
    ]
    assert count_shuffled_rows(spark, lambda: deliver(messages, writes)) < 2.2 * len(
        messages + writes
    )
    assert_matches_sql(deliver([], []), "stream_write_latency", str(tmp_path))


def test_duplicate_events_do_not_cause_shuffle_skew(spark):
    events_df = spark.range(N_READINGS).selectExpr(
        "'a' AS sensor_id",
        "if(id < 2000, 0D, double(id)) AS epoch_s",
        "id % 2 AS at_us",
        "if(id % 2 = 1, 7L, NULL) AS write_id",
        "0L AS partition_id",
        "if(id < 2000, 0L, id) AS log_offset",
        "false AS is_old",
    )
    latency_df = latency._match_messages_to_writes(events_df, MICROS_PER_SECOND).select(
        "log_offset", "write_id", "latency_us"
    )
    expected = [(0, 7, 1), *((i, None, None) for i in range(2_000, N_READINGS, 2))]
    assert (
        max_shuffle_rows_per_task(
            spark, lambda: assert_rows_equal(latency_df, expected)
        )
        < 1_100
    )


@pytest.mark.parametrize("n_copies", [2, 200])
def test_duplicate_and_invalid_events_yield_one_row_per_valid_message(
    deliver, n_copies
):
    reading = ("a", 5.0, 25.0)
    negative_zero_reading = ("b", -0.0, 25.0)
    pending_messages = [
        make_message(1, 100, reading),
        make_message(2, 101, reading),
        make_message(3, 100, negative_zero_reading),
    ]
    null_key_messages = [
        make_message(4, 100, None),
        make_message(5, 100, (None, 5.0, 25.0)),
    ]
    invalid_writes = [
        (1, None, *reading, False),
        (2, 100 * MICROS_PER_SECOND, None, None, None, False),
    ]
    assert deliver([], []).isEmpty()
    assert_rows_equal(
        deliver(
            pending_messages * n_copies + null_key_messages, invalid_writes * n_copies
        ),
        [(0, 1, "a", None, None), (0, 2, "a", None, None), (0, 3, "b", None, None)],
    )
    writes = [
        (3, 103 * MICROS_PER_SECOND, *reading, False),
        (4, 100 * MICROS_PER_SECOND, "b", 0.0, 25.0, False),
    ]
    for _ in range(2):
        assert_rows_equal(
            deliver(pending_messages[:1] * n_copies, writes * n_copies),
            [
                (0, 1, "a", 3, 3 * MICROS_PER_SECOND),
                (0, 2, "a", 3, 2 * MICROS_PER_SECOND),
                (0, 3, "b", 4, 0),
            ],
        )
