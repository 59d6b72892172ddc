"""Tests for payload parsing, timestamps and topics. The corrupt payloads are synthetic."""

import datetime
import json
import random
from fractions import Fraction
from itertools import pairwise

import pytest

from tests import fleet
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.fleet import INF, EPOCH_LIMIT_S, NAN, NOW, make_df, make_message
from thermoscope.functions.clock import event_time
from thermoscope.operators.log_quality import profile_payload_fields, find_offset_gaps
from thermoscope.operators.messages import parse_messages, validate_messages
from thermoscope.plans import ingest
from thermoscope.sources.inputs import stream_table
from thermoscope.sources.topics import FolderTopic
from thermoscope.streaming.feeds import publish
from thermoscope.streaming.runner import StreamRun

NULL_READING = (None, None, None)
PAYLOAD_CASES = [
    (b'{"sensor_id":"a","temperature":25.5,"timestamp":7.25}', ("a", 25.5, 7.25), None),
    (
        b'{ "timestamp": 7,\n"unit":"C","temperature": 25, "sensor_id": "a" }\n',
        ("a", 25, 7),
        None,
    ),
    (b'{"sensor_id":"a","timestamp":7}', ("a", None, 7), None),
    (b'{"sensor_id":"a","temperature":"25.5","timestamp":7}', ("a", None, 7), None),
    (
        b'{"sensor_id":"a","temperature":{"timestamp":1},"timestamp":7}',
        ("a", None, 7),
        None,
    ),
    (b'{"sensor_id":"a","temperature":NaN,"timestamp":7}', ("a", NAN, 7), None),
    (b'{"sensor_id":"a","temperature":-Infinity,"timestamp":7}', ("a", -INF, 7), None),
    (b'{"sensor_id":7,"timestamp":-9223372036}', ("7", None, -EPOCH_LIMIT_S), None),
    (b'{"sensor_id":"a}b","timestamp":7}', ("a}b", None, 7), None),
    (b'{"sensor_id":"\xf0","timestamp":7,"x":"\xf0"}', ("\ufffd", None, 7), None),
    (b'{"sensor_id":" ","timestamp":7}', (" ", None, 7), None),
    (b'{"sensor_id":"k\\u00fchl\xff","timestamp":7}', ("kühl�", None, 7), None),
    (b'{"sensor_id":"","timestamp":7}', ("", None, 7), "missing_sensor"),
    (b'{"Sensor_ID":"a","timestamp":7}', (None, None, 7), "missing_sensor"),
    (b'{"temperature":"hot"}', NULL_READING, "missing_sensor"),
    (b"{}", NULL_READING, "missing_sensor"),
    (b'{"sensor_id":"a"}', ("a", None, None), "bad_timestamp"),
    (b'{"sensor_id":"a","timestamp":"7"}', ("a", None, None), "bad_timestamp"),
    (b'{"sensor_id":"a","timestamp":NaN}', ("a", None, NAN), "bad_timestamp"),
    (
        b'{"sensor_id":"a","timestamp":1704067200000}',
        ("a", None, 1704067200000),
        "bad_timestamp",
    ),
    (b'{"sensor_id":"a","temperature":"hot","timestamp":7', NULL_READING, "malformed"),
    (b'{"timestamp":7,"sensor_id":"a\\q}', NULL_READING, "malformed"),
    (b'[{"sensor_id":"a","timestamp":7}]', NULL_READING, "malformed"),
    (
        b'{"sensor_id":"a","timestamp":7}{"sensor_id":"b","timestamp":7}',
        NULL_READING,
        "malformed",
    ),
    (b'{"sensor_id":"a","timestamp":7},{}', NULL_READING, "malformed"),
    (b'{"sensor_id":"a","timestamp":7}]', NULL_READING, "malformed"),
    (b'{"sensor_id":"a","timestamp":7},null]', NULL_READING, "malformed"),
    (b'{"sensor_id":"a","timestamp":7},{"seal":"0"}]', NULL_READING, "malformed"),
    (b'{"sensor_id":"a","timestamp":7}\x00', NULL_READING, "malformed"),
    (b'{"sensor_id":"a","timestamp":7,"tags":[1', NULL_READING, "malformed"),
    (b"null", NULL_READING, "malformed"),
    (b"not json", NULL_READING, "malformed"),
    (b"", NULL_READING, "malformed"),
    (None, NULL_READING, "malformed"),
]


def test_each_payload_is_parsed_and_validated_independently(spark):
    log_df = make_df(
        spark,
        "sensor_messages",
        [make_message(i, NOW, p[0]) for i, p in enumerate(PAYLOAD_CASES)],
    )
    assert_rows_equal(
        parse_messages(log_df).select(
            "log_offset", "sensor_id", "temperature", "epoch_s"
        ),
        [(offset, *fields) for offset, (_, fields, _) in enumerate(PAYLOAD_CASES)],
    )
    assert_rows_equal(
        validate_messages(log_df).select("log_offset", "reject_reason", "payload"),
        [
            (i, reason, raw if reason else None)
            for i, (raw, _, reason) in enumerate(PAYLOAD_CASES)
        ],
    )


@pytest.mark.parametrize("last_field", ['"x":1', '"x":NaN'], ids=["strict", "lenient"])
def test_strict_and_lenient_parsers_infer_same_field_types(spark, last_field):
    literals_by_type = {
        "string": ['"7"', '""', '"null"', '"\\u00fc\\""'],
        "number": ["7", "-0.001", "1e400", "1" * 50, "0." + "0" * 50 + "1"],
        "boolean": ["true", "false"],
        "null": ["null"],
        "array": ["[]", '[1, "a", null, [2.5]]', "[0.5, " + "9" * 38 + "]"],
    }
    typed_literals = [
        (json_type, text)
        for json_type, texts in literals_by_type.items()
        for text in texts
    ]
    fields = [
        (f"F.`{i} ü", json_type, text)
        for i, (json_type, text) in enumerate(typed_literals)
    ]
    payload = (
        "{"
        + "".join(f'"{name}": {text}, ' for name, _, text in fields)
        + last_field
        + "}"
    )
    payloads = [payload, payload + "}", payload[:-1], f"[{payload}]"]
    messages = [
        make_message(offset, NOW, text.encode()) for offset, text in enumerate(payloads)
    ]
    profile_df = profile_payload_fields(make_df(spark, "sensor_messages", messages))
    assert_rows_equal(
        profile_df.select("field_name", "json_type", "n_messages"),
        [("x", "number", 1), *((name, json_type, 1) for name, json_type, _ in fields)],
    )


def test_event_time_rounds_to_nearest_microsecond_across_epoch_range(spark):
    rng = random.Random(2)
    epoch_seconds = [
        rng.uniform(-span, span)
        for span in (1, 1e5, 2e9, EPOCH_LIMIT_S)
        for _ in range(500)
    ]
    exact_micros = {epoch_s: Fraction(epoch_s) * 1_000_000 for epoch_s in epoch_seconds}
    readings_df = make_df(
        spark, "sensor_readings", [("a", epoch_s, None) for epoch_s in epoch_seconds]
    )
    for epoch_s, timestamp in collect_rows(readings_df.select("epoch_s", event_time())):
        actual_micros = (
            timestamp - datetime.datetime(1970, 1, 1)
        ) // datetime.timedelta(microseconds=1)
        assert abs(actual_micros - exact_micros[epoch_s]) <= Fraction(1, 2)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "export_dir"])
def test_published_readings_round_trip_exactly(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = ingest.publish_readings(spark, data_dir)
    query = "SELECT 'temperature-data', sensor_id, temperature, epoch_s FROM sensor_readings"
    assert_rows_equal(
        published_df.drop("payload_text"),
        connect_duckdb(data_dir).sql(query).fetchall(),
    )
    for (text,) in collect_rows(published_df.select("payload_text")):
        assert set(json.loads(text)) <= {"sensor_id", "temperature", "timestamp"}


def test_batch_and_stream_publishing_assign_contiguous_unique_offsets(spark, tmp_path):
    readings = [("a", float(second), 25.0) for second in range(30)]
    topic = FolderTopic(spark, str(tmp_path / "log"))
    run = StreamRun(str(tmp_path / "progress"))
    publish(make_df(spark, "sensor_readings", readings[:10]).repartition(3), topic)
    publish(
        make_df(spark, "sensor_readings", readings),
        FolderTopic(spark, topic.location, "other"),
    )
    for batch in (readings[10:20], readings[20:]):
        data_dir = fleet.write_tables(tmp_path, {"sensor_readings": batch})
        publish(
            stream_table(spark, data_dir, "sensor_readings"), topic, run
        ).awaitTermination()

    log_df = topic.read()
    assert_rows_equal(
        parse_messages(log_df).select("sensor_id", "epoch_s", "temperature"), readings
    )
    assert log_df.select("partition_id", "log_offset").distinct().count() == len(
        readings
    )
    assert find_offset_gaps(log_df).isEmpty()
    with pytest.raises(ValueError, match="progress"):
        publish(stream_table(spark, data_dir, "sensor_readings"), topic)


def test_finds_offset_gaps_within_and_across_blocks(spark):
    rng = random.Random(5)
    offsets = {0, 63, 64, 127, 129, 191, 2**62, 2**62 + 2, *range(256, 512)}
    offsets = sorted(offsets | set(rng.sample(range(1_000, 3_000), 1_500)))
    log_df = make_df(
        spark,
        "sensor_messages",
        [make_message(offset, NOW, None) for offset in offsets],
    )
    assert_rows_equal(
        find_offset_gaps(log_df).select("first_missing", "last_missing", "n_missing"),
        [
            (low + 1, high - 1, high - low - 1)
            for low, high in pairwise(offsets)
            if high > low + 1
        ],
    )


def test_backlog_is_skipped_only_on_first_start(spark, tmp_path):
    def publish_and_consume(messages, start_s):
        data_dir = fleet.write_tables(tmp_path, {"sensor_messages": messages})
        consumed_df = ingest.read_message_stream(
            spark, data_dir, start_s, str(tmp_path / "consumer")
        )
        return sorted(collect_rows(consumed_df.select("partition_id", "log_offset")))

    initial_messages = [
        make_message(1, 105, b""),
        make_message(2, 99, b""),
        make_message(3, 100, None),
    ]
    initial_messages.append(make_message(1, 101, b"", partition=1))
    assert publish_and_consume(initial_messages, start_s=100) == [(0, 3), (1, 1)]
    downtime_messages = [make_message(4, 150, b""), make_message(7, 160, b"", 2)]
    assert publish_and_consume(downtime_messages, start_s=200) == [
        (0, 3),
        (0, 4),
        (1, 1),
        (2, 7),
    ]
