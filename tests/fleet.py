"""Synthetic telemetry for tests, including deliberately malformed payloads."""

import json
import math
import random
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import plain_forest
from thermoscope.model.detector import Detector
from thermoscope.model.forest import ForestSettings, ScoreCurve

NOW = 1_706_659_200.0
EPOCH_LIMIT_S = 9_223_372_036.0
NAN, INF = math.nan, math.inf

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_READING_FIELDS = {
    "sensor_id": pa.string(),
    "epoch_s": pa.float64(),
    "temperature": pa.float64(),
}
_NODE_TYPE = pa.struct(
    {
        "split_value": "float64",
        "left_pos": "int32",
        "right_pos": "int32",
        "n_samples": "int32",
    }
)
_SAMPLE_FIELDS = {"sample_id": pa.int64(), "temperature": pa.float64()}

# Rows are tuples in this column order. Timestamps are microseconds since the epoch.
SCHEMAS = {
    "stored_results": _READING_FIELDS | {"is_anomaly": pa.bool_()},
    "sensor_readings": _READING_FIELDS,
    "sensor_messages": {
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "log_offset": pa.int64(),
        "ingest_ts": _TIMESTAMP_TYPE,
        "message_key": pa.binary(),
        "payload": pa.binary(),
    },
    "result_writes": {
        "write_id": pa.int64(),
        "written_at": _TIMESTAMP_TYPE,
        **_READING_FIELDS,
        "is_anomaly": pa.bool_(),
    },
    "normal_samples": _SAMPLE_FIELDS,
    "hot_samples": _SAMPLE_FIELDS,
    "labeled_readings": {
        "review_id": pa.int64(),
        **_READING_FIELDS,
        "is_spike": pa.bool_(),
    },
    "saved_filters": {
        "filter_id": pa.int64(),
        "time_range": pa.string(),
        "sensor_ids": pa.list_(pa.string()),
        "temp_filter": pa.string(),
        "temp_min": pa.float64(),
        "temp_max": pa.float64(),
        "anomaly_filter": pa.string(),
    },
    "detectors": {
        "detector": pa.string(),
        "sample_size": pa.int32(),
        "contamination": pa.float64(),
        "score_cut": pa.float64(),
        "trained_at": _TIMESTAMP_TYPE,
    },
    "detector_trees": {
        "tree_id": pa.int64(),
        "detector": pa.string(),
        "nodes": pa.list_(_NODE_TYPE),
    },
}

SENSORS = [
    "sensor_2",
    "sensor_10",
    "Sensor_2",
    "sensor_10 ",
    " ",
    "All",
    "7",
    'a"\\b',
    "ｓ",
    "🌡",
]
EDGE_CASE_TEMPERATURES = [
    None,
    NAN,
    INF,
    -INF,
    20.0,
    30.0,
    40.0,
    -0.5,
    0.0,
    -55.0,
    125.0,
    -127.0,
    1e20,
]
EDGE_CASE_EPOCHS = [
    *(NAN, INF, -INF, EPOCH_LIMIT_S, -EPOCH_LIMIT_S, EPOCH_LIMIT_S + 1, NOW * 1000),
    *(0.0, -0.25, -299.75, -86_400.0, 59.9999996),
    *(NOW, NOW + 90_000, NOW - 86_400.000001),
    *(NOW - age for age in (3_600, 86_400, 604_800, 2_592_000)),
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"link reset",
    b"\xff\xfe\x00",
    b'[{"sensor_id": "a", "temperature": 25, "timestamp": 1706659000}]',
    b'{"sensor_id": "a", "timestamp": 1706659000, "temperature": 2',
    b'{"timestamp": 1706659000, "sensor_id": "a\\q}',
    b'{"temperature": "hot"}',
    b'{"Sensor_ID": "a", "temperature": 25, "timestamp": 1706659000}',
    b'{"sensor_id": "a", "temperature": "25.5", "timestamp": 1706659001}',
    b'{"sensor_id": "a", "temperature": [25], "timestamp": 1706659002, "note": "say \\"NaN\\""}',
    b'{"sensor_id": "a", "temperature": 25, "timestamp": "1706659003"}',
    b'{"sensor_id": 7, "temperature": 2.5e1, "timestamp": 1706659004, "unparsed": "x", "": null}',
    b'{"sensor_id": true, "board": {"temperature": 70}, "timestamp": 1706659005}',
    b'{"sensor_id": "a", "timestamp": 1706659006, "trace": "'
    + b'bus \\"1\\" ' * 9_000
    + b'"}',
]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each of the given tables under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_message(
    offset: int, arrival_s: float, reading: tuple | bytes | None, partition: int = 0
):
    """Build a message for the temperature topic from a reading tuple or a raw payload."""
    if isinstance(reading, tuple):
        reading = json.dumps(
            dict(zip(("sensor_id", "timestamp", "temperature"), reading))
        ).encode()
    return (
        "temperature-data",
        partition,
        offset,
        round(arrival_s * 1e6),
        None,
        reading,
    )


def make_step_detector(edges, scores, name="made_up") -> Detector:
    """Build a detector with the given score curve that flags scores above 0.5."""
    curve = ScoreCurve(np.array(edges, dtype=float), np.array(scores, dtype=float))
    return Detector(name, curve, 0.5, ForestSettings())


def make_catalog_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    values = [rng.uniform(20, 40) for _ in range(400)] + [
        rng.uniform(50, 60) for _ in range(20)
    ]
    detectors = [("current", 64, 0.1, 0.53, 0), ("candidate", 32, 0.05, 0.56, 0)]
    forests = [
        (name, plain_forest.build_forest(values, 12, size, rng))
        for name, size, *_ in detectors
    ]
    trees = [(name, tree) for name, forest in forests for tree in forest]
    return {
        "detectors": detectors,
        "detector_trees": [(i, *tree) for i, tree in enumerate(trees)],
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    catalog = make_catalog_tables()
    split_values = [
        node[0] for *_, tree in catalog["detector_trees"] for node in tree if node[0]
    ]

    def random_temperature() -> float | None:
        typical_values = [round(rng.gauss(30, 4), 1), rng.uniform(15, 60)]
        options = [
            *typical_values,
            rng.choice(split_values),
            rng.choice(EDGE_CASE_TEMPERATURES),
        ]
        return rng.choices(options, [10, 4, 1, 1])[0]

    def make_series(
        sensor: str, epoch_s: float, n_rows: int, intervals: list[float]
    ) -> list[tuple]:
        rows, value, is_anomaly = [], 25.0, False
        while len(rows) < n_rows:
            value = random_temperature()
            for _ in range(rng.choices([1, 9, 10, 150], [200, 2, 2, 1])[0]):
                epoch_s = epoch_s + rng.choice(intervals)
                is_anomaly = is_anomaly != (rng.random() < 0.1)
                rows.append((sensor, epoch_s, value, is_anomaly))
        return rows

    intervals = [
        0.25,
        1,
        1,
        7.5,
        15,
        15,
        30,
        30,
        60,
        60,
        299.75,
        300,
        300.25,
        600,
        4_000,
    ]
    stored = make_series("sensor_1", NOW - 9 * 86_400, 1_800, intervals)
    stored += make_series("flood", NOW - 900, 700, [0.25, 0.5, 3])
    stored += [(f"chorus_{i}", NOW - 60, 25.0, i % 3 == 0) for i in range(250)]
    for sensor in [*SENSORS, ""]:
        stored += make_series(
            sensor, NOW - rng.randrange(1, 9) * 86_400, rng.choice([3, 260]), intervals
        )
    for sensor in ["sensor_1", "sensor_2", "lost_clock"]:
        stored += [
            (sensor, epoch_s, random_temperature(), rng.random() < 0.5)
            for epoch_s in EDGE_CASE_EPOCHS
        ]
    stored += [("only_future", NOW + 1, 25.0, True), ("only_nan", NAN, NAN, True)]
    stored = list({(row[0], repr(row[1])): row for row in stored}.values())
    rng.shuffle(stored)

    def make_readings(n_rows: int) -> list[tuple]:
        """Generate readings with a mix of existing, new, duplicate and null keys."""
        readings = []
        for sensor, epoch_s, value, _ in rng.choices(stored, k=n_rows):
            sensor = rng.choices([sensor, "newcomer", None], [40, 2, 1])[0]
            epoch_s = rng.choices([epoch_s, epoch_s + 0.125, None], [30, 10, 1])[0]
            readings.append(
                (sensor, epoch_s, rng.choice([value, random_temperature()]))
            )
        hot_key_rows = [
            ("sensor_1", NOW - 500, rng.choice([25.0, 58.0, None, NAN]))
            for _ in readings[::2]
        ]
        return readings + hot_key_rows

    def random_arrival_time(epoch_s: float | None, delays: list[float]) -> float:
        in_last_week = epoch_s is not None and NOW - 7 * 86_400 < epoch_s < NOW
        return (epoch_s if in_last_week else NOW - 4_000) + rng.choice(delays)

    sent_readings = make_readings(1_500)
    delays = [0, 1, 2, 30, 600, 600.001, -600, -600.001, 90_000]
    arrivals = [
        (random_arrival_time(reading[1], delays), reading) for reading in sent_readings
    ]
    arrivals += [
        (NOW - rng.randrange(7 * 86_400), payload) for payload in EDGE_CASE_PAYLOADS * 2
    ]
    arrivals += [
        (NOW - days * 86_400, ("punctual", NOW - days, 55.0)) for days in (1, 3)
    ]
    arrivals.sort(key=lambda arrival: arrival[0] + rng.uniform(0, 3_000))
    messages, offsets = [], [3_000_000_000] * 3
    for arrival_s, reading in arrivals:
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 50], [30, 1, 1])[0]
        messages.append(make_message(offsets[partition], arrival_s, reading, partition))
    messages.append(make_message(5, NOW - 5, ("sensor_2", NOW - 6, 22.0), partition=9))
    messages += [
        ("Temperature-Data", *row[1:4], b"\x00key", row[5]) for row in messages[::40]
    ]

    write_delays = [0, 1, 5, 600, 601, 630, 1_200, -600, -601]
    writes = [
        (
            write_id,
            round(random_arrival_time(reading[1], write_delays) * 1e6),
            *reading,
            rng.random() < 0.3,
        )
        for write_id, reading in enumerate(sent_readings[::2] + make_readings(600))
    ]
    writes += rng.choices(writes, k=200) + writes[:1] * 300

    def make_saved_filter(filter_id: int) -> tuple:
        time_ranges = [
            "Last Hour",
            "Last 24 Hours",
            "Last 7 Days",
            "Last 30 Days",
            "All Time",
        ]
        sensor_ids = rng.choices(
            ["sensor_1", "flood", "unknown", None, "", *SENSORS], k=3
        )
        return (
            filter_id,
            rng.choice([*time_ranges, *time_ranges, "last hour", None]),
            rng.choice(
                [None, [], ["All"], [None], sensor_ids, sensor_ids, sensor_ids * 2]
            ),
            rng.choice(
                [
                    "All",
                    "Above 30°C",
                    "Below 20°C",
                    "above",
                    None,
                    *["Custom Range"] * 6,
                ]
            ),
            rng.choice(
                [random_temperature(), random_temperature(), 20.0, -INF, NAN, None]
            ),
            rng.choice(
                [random_temperature(), random_temperature(), 40.0, INF, NAN, None]
            ),
            rng.choice(
                ["All Data", "Anomalies Only", "Normal Only", "normal only", None]
            ),
        )

    def make_samples(n_rows: int, low: float, high: float) -> list[tuple]:
        values = [round(rng.uniform(low, high), 1) for _ in range(n_rows)]
        return list(enumerate([*values, None, NAN, INF, -INF]))

    def make_noisy_label(reading: tuple) -> bool | None:
        return rng.choices([(reading[2] or 0) > 42, True, False, None], [12, 1, 1, 1])[
            0
        ]

    return catalog | {
        "stored_results": stored,
        "sensor_readings": make_readings(2_000),
        "sensor_messages": messages,
        "result_writes": writes,
        "normal_samples": make_samples(951, 20, 40),
        "hot_samples": make_samples(50, 50, 60),
        "labeled_readings": [
            (i, *row, make_noisy_label(row)) for i, row in enumerate(make_readings(900))
        ],
        "saved_filters": [make_saved_filter(filter_id) for filter_id in range(900)],
    }
