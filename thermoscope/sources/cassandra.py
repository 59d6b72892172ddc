"""Results storage for Cassandra-backed dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.schemas import MESSAGE_ORDER, RESULT_COLUMNS, RESULT_KEY


class CassandraResults:
    """A results table with the primary key (``sensor_id``, ``timestamp``).

    ``name`` is ``catalog.keyspace.table``, where the catalog must be configured in the session to
    use the Spark Cassandra Connector. Cassandra itself keeps one row per key.
    """

    def __init__(self, spark: SparkSession, name: str, replication_factor: int = 3):
        parts = name.split(".")
        if len(parts) != 3 or not all(part.isidentifier() for part in parts):
            raise ValueError(
                f"A Cassandra table is named catalog.keyspace.table, not {name!r}."
            )
        self.spark = spark
        self.name = name
        self.replication_factor = replication_factor

    def ensure(self) -> None:
        """Create the keyspace and table if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name.rpartition('.')[0]} WITH DBPROPERTIES "
            f"(class = 'SimpleStrategy', replication_factor = '{self.replication_factor:d}')"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            "(sensor_id STRING, timestamp DOUBLE, temperature DOUBLE, is_anomaly BOOLEAN) "
            "USING cassandra PARTITIONED BY (sensor_id) "
            "TBLPROPERTIES (clustering_key = 'timestamp.asc')"
        )

    def append(self, rows: DataFrame) -> None:
        """Upsert scored messages with ingest time as writetime, so replays cannot undo corrections.

        Cassandra breaks writetime ties by value, so each batch is first deduplicated to the latest
        message per key in log order.
        """
        latest = get_latest_per_key(
            rows.select(*RESULT_COLUMNS, *MESSAGE_ORDER), RESULT_KEY, MESSAGE_ORDER
        )
        upserts = latest.select(
            *RESULT_COLUMNS, F.unix_micros("ingest_ts").alias("arrived_us")
        )
        writer = upserts.withColumnRenamed("epoch_s", "timestamp").writeTo(self.name)
        writer.option("writetime", "arrived_us").append()

    def scan(self) -> DataFrame:
        results = self.spark.table(self.name).withColumnRenamed("timestamp", "epoch_s")
        return results.select(*RESULT_COLUMNS)

    def read(self) -> DataFrame:
        return self.scan()
