"""Tests for the Kafka and Cassandra adapters, using fake Spark connectors."""

import datetime
import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.compare import assert_rows_equal, epoch_to_utc
from tests.fleet import make_df, make_message, make_step_detector
from thermoscope.model.store import save_detector
from thermoscope.sources.cassandra import CassandraResults
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import KafkaTopic
from thermoscope.streaming.feeds import publish
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import ScoringSink, start_scoring


@pytest.fixture
def broker(spark, monkeypatch):
    """Register a fake connector with Kafka's schema and options, backed by a single-record file."""

    class FakeKafkaConnection(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.topic = options.get("topic") or options["subscribe"]
            self.file = Path(options["kafka.bootstrap.servers"], self.topic)

        def write(self, iterator):
            for record in iterator:
                self.file.write_bytes(record.value)
            return WriterCommitMessage()

        def read(self, partition):
            arrival_time = datetime.datetime.fromtimestamp(100, datetime.UTC)
            yield (b"key", self.file.read_bytes(), self.topic, 2, 7, arrival_time, 0)

    class FakeKafkaStreamReader(DataSourceStreamReader):
        def __init__(self, options):
            assert (
                int(options["minPartitions"]) >= 1 and "startingOffsets" not in options
            )
            self.connection = FakeKafkaConnection(options)

        def initialOffset(self):
            return {"offset": 7}

        def latestOffset(self):
            return {"offset": 8}

        def partitions(self, start, end):
            return [InputPartition(0)]

        def read(self, partition):
            return self.connection.read(partition)

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT"
            )

        def reader(self, schema):
            return FakeKafkaConnection(self.options)

        def streamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaConnection(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaDataSource.name())


def test_reading_round_trips_through_kafka(spark, broker, tmp_path):
    topic = KafkaTopic(spark, str(tmp_path), "readings")
    publish(make_df(spark, "sensor_readings", [("a", 5.5, 25.0)]), topic)
    payload = json.dumps(
        {"sensor_id": "a", "temperature": 25.0, "timestamp": 5.5}, separators=",:"
    )
    assert_rows_equal(
        topic.read(), [("readings", 2, 7, epoch_to_utc(100), b"key", payload.encode())]
    )
    assert topic.read().dtypes == make_df(spark, "sensor_messages", []).dtypes


def test_scoring_stream_consumes_kafka_topic(spark, broker, tmp_path):
    topic = KafkaTopic(spark, str(tmp_path), "readings")
    model_path = str(tmp_path / "model")
    publish(make_df(spark, "sensor_readings", [("a", 5.5, 55.0)]), topic)
    save_detector(spark, make_step_detector([40], [0.1, 0.9]), model_path)
    sink = ScoringSink(
        ResultsTable(spark, str(tmp_path / "results")), str(tmp_path / "rejects")
    )
    query = start_scoring(
        topic, model_path, sink, StreamRun(str(tmp_path / "progress"), "1 second")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        sink.results.read().select("sensor_id", "is_anomaly", "position"),
        [("a", True, 7)],
    )


def test_cassandra_write_uses_arrival_time_as_writetime(spark, tmp_path, monkeypatch):
    # Arrival times are identical, so ties are broken by partition, then by offset.
    duplicates = [(9, 0, 99.0), (2, 1, 55.0), (1, 1, 77.0)]
    messages = [
        make_message(offset, 100, ("a", 5.5, value), part)
        for offset, part, value in duplicates
    ]
    messages = make_df(spark, "sensor_messages", messages)
    rows_by_table, writer = {}, Mock()

    def fake_write_to(df, table_name):
        rows_by_table[table_name] = [row.asDict() for row in df.collect()]
        return writer

    monkeypatch.setattr(type(messages), "writeTo", fake_write_to)
    sink = ScoringSink(CassandraResults(spark, "ring.fleet.results"), str(tmp_path))
    sink.write(messages, make_step_detector([40], [0.1, 0.9]))
    expected = {
        "sensor_id": "a",
        "timestamp": 5.5,
        "temperature": 55.0,
        "is_anomaly": True,
    }
    assert rows_by_table == {
        "ring.fleet.results": [expected | {"arrived_us": 100_000_000}]
    }
    writer.option.assert_called_once_with("writetime", "arrived_us")


def test_cassandra_setup_is_idempotent_and_defines_primary_key():
    session = Mock()
    CassandraResults(session, "ring.fleet.results", replication_factor=2).ensure()
    keyspace_ddl, table_ddl = (call.args[0] for call in session.sql.call_args_list)
    assert keyspace_ddl.startswith("CREATE DATABASE IF NOT EXISTS ring.fleet ")
    assert "replication_factor = '2'" in keyspace_ddl
    assert table_ddl.startswith(
        "CREATE TABLE IF NOT EXISTS ring.fleet.results (sensor_id STRING, "
    )
    assert (
        "PARTITIONED BY (sensor_id)" in table_ddl
        and "clustering_key = 'timestamp.asc'" in table_ddl
    )


def test_cassandra_setup_is_valid_spark_sql(spark):
    parser = spark._jsparkSession.sessionState().sqlParser()
    CassandraResults(Mock(sql=parser.parsePlan), "ring.fleet.results").ensure()


def test_cassandra_read_maps_table_to_results_schema(spark):
    query = "SELECT 'a' AS sensor_id, 5.5D AS timestamp, true AS is_anomaly, 55D AS temperature"
    spark.sql(query).write.saveAsTable("served")
    table = CassandraResults(spark, "spark_catalog.default.served")
    assert_rows_equal(table.read(), [("a", 5.5, 55, True)])
    with pytest.raises(ValueError, match="catalog.keyspace.table"):
        CassandraResults(spark, "served")
