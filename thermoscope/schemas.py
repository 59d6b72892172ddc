"""Explicit schemas for every record the library reads. Schemas are never inferred."""

# Results are keyed by sensor and device-reported event time.
RESULT_KEY = ("sensor_id", "epoch_s")
RESULT_COLUMNS = (*RESULT_KEY, "temperature", "is_anomaly")

# Within a topic, a message is identified by its partition and offset.
MESSAGE_KEY = ("partition_id", "log_offset")
MESSAGE_COLUMNS = ("topic", *MESSAGE_KEY, "ingest_ts", "message_key", "payload")

# Ordering columns for messages or writes with the same key; the highest value is the latest.
MESSAGE_ORDER = ("ingest_ts", *MESSAGE_KEY)
WRITE_ORDER = ("written_at", "write_id")

# The JSON payload sent by devices. Its ``timestamp`` is called ``epoch_s`` everywhere else.
PAYLOAD_SCHEMA = "sensor_id STRING, temperature DOUBLE, timestamp DOUBLE"

READING_SCHEMA = "sensor_id STRING, epoch_s DOUBLE, temperature DOUBLE"
RESULT_SCHEMA = f"{READING_SCHEMA}, is_anomaly BOOLEAN"
WRITE_SCHEMA = f"write_id BIGINT, written_at TIMESTAMP, {RESULT_SCHEMA}"
LABELED_READING_SCHEMA = f"review_id BIGINT, {READING_SCHEMA}, is_spike BOOLEAN"
SAMPLE_SCHEMA = "sample_id BIGINT, temperature DOUBLE"
MESSAGE_SCHEMA = (
    "topic STRING, partition_id BIGINT, log_offset BIGINT, ingest_ts TIMESTAMP, "
    "message_key BINARY, payload BINARY"
)
SAVED_FILTER_SCHEMA = (
    "filter_id BIGINT, time_range STRING, sensor_ids ARRAY<STRING>, temp_filter STRING, "
    "temp_min DOUBLE, temp_max DOUBLE, anomaly_filter STRING"
)
CATALOG_DETECTOR_SCHEMA = (
    "detector STRING, sample_size INT, contamination DOUBLE, score_cut DOUBLE, "
    "trained_at TIMESTAMP"
)
CATALOG_TREE_SCHEMA = (
    "tree_id BIGINT, detector STRING, "
    "nodes ARRAY<STRUCT<split_value: DOUBLE, left_pos: INT, right_pos: INT, n_samples: INT>>"
)
