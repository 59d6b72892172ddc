"""The results table, keyed by sensor and event time, and its quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.functions.clock import event_date
from thermoscope.sources.tables import KeyedTable

# Provenance columns are null for bulk-loaded rows, so any later write takes precedence.
_PROVENANCE_SCHEMA = (
    "detector STRING, arrived_at TIMESTAMP, partition_id BIGINT, position BIGINT"
)
_ARRIVAL_ORDER = ("arrived_at", "partition_id", "position")
_ARRIVAL_COLUMN_MAP = {
    "ingest_ts": "arrived_at",
    "log_offset": "position",
    "written_at": "arrived_at",
    "write_id": "position",
}


class ResultsTable(KeyedTable):
    """Scored readings, partitioned by UTC event date.

    The latest write by arrival time wins, regardless of append order. Rows without a valid event
    date go to the null partition. ``score`` is null unless the writer provided it.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(
            spark,
            location,
            f"{schemas.RESULT_SCHEMA}, score DOUBLE, {_PROVENANCE_SCHEMA}, event_date DATE",
            schemas.RESULT_KEY,
            _ARRIVAL_ORDER,
            partition_by=["event_date"],
            name=name,
        )

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Conform scored messages, logged writes or plain results to the table schema."""
        with_event_date = rows.withColumn("event_date", event_date())
        return super().as_stored(
            with_event_date.withColumnsRenamed(_ARRIVAL_COLUMN_MAP)
        )

    def arrived_between(self, start_us: int, end_us: int) -> DataFrame:
        """Return the latest write per key within an inclusive arrival range in epoch microseconds.

        Each file holds a single batch, so Parquet statistics let the scan skip out-of-range files.
        """
        bounds = (F.timestamp_micros(F.lit(micros)) for micros in (start_us, end_us))
        return self.resolve(self.scan().filter(F.col("arrived_at").between(*bounds)))


def message_quarantine(spark: SparkSession, location: str) -> KeyedTable:
    """Return the deduplicated table of rejected messages, with offsets, raw bytes and reasons."""
    schema = f"{schemas.MESSAGE_SCHEMA}, reject_reason STRING"
    return KeyedTable(spark, location, schema, ["topic", "partition_id", "log_offset"])


def get_write_quarantine_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the deduplicated table of rejected writes, with their rejection reasons."""
    return KeyedTable(
        spark, location, f"{schemas.WRITE_SCHEMA}, reject_reason STRING", ["write_id"]
    )
