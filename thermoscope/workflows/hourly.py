"""Summary table per sensor and UTC hour, refreshed incrementally from the write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.clock import HOUR_S, bucket_start, is_valid_epoch
from thermoscope.functions.temperature import result_summary_aggs
from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.operators.messages import has_valid_key
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.schemas import RESULT_COLUMNS, RESULT_KEY, WRITE_ORDER
from thermoscope.sources.tables import KeyedTable
from thermoscope.workspace import materialize, temporary_intermediates

_SENSOR_HOUR_KEY = ["sensor_id", "hour_start"]
_SCHEMA = (
    "sensor_id STRING, hour_start TIMESTAMP, n_readings BIGINT, n_anomalies BIGINT, "
    "mean_temperature DOUBLE, max_temperature DOUBLE, touched BOOLEAN, revision BIGINT"
)


class HourlySummary:
    """Hourly summary table. A refresh updates only the hours affected by its writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(
            spark, location, _SCHEMA, _SENSOR_HOUR_KEY, ["revision"]
        )

    def build(self, stored: DataFrame) -> None:
        """Build the summary from all stored results."""
        self._write(_with_hour(stored.filter(is_valid_epoch())), touched=False)

    def refresh(self, stored: DataFrame, writes: DataFrame) -> None:
        """Update the summary with ``writes``, which must hold every write not yet merged into ``stored``.

        Affected hours are recomputed from their rows, so superseded values are excluded and the
        refresh is idempotent.
        """
        writes = _with_hour(writes.filter(has_valid_key()))
        with temporary_intermediates(self.table.spark):
            hour_lookup = SkewAwareLookup(
                materialize(writes.select(*_SENSOR_HOUR_KEY).distinct()),
                _SENSOR_HOUR_KEY,
            )
            affected = hour_lookup.join(
                _with_hour(stored.select(*RESULT_COLUMNS)), "semi"
            )
            combined = affected.unionByName(writes, allowMissingColumns=True)
            self._write(
                get_latest_per_key(combined, RESULT_KEY, WRITE_ORDER), touched=True
            )

    def read(self) -> DataFrame:
        """Return the current summary. ``touched`` marks the hours written by a refresh."""
        return self.table.read().drop("revision")

    def _write(self, results: DataFrame, touched: bool) -> None:
        self.table.ensure()
        revision = 1 + (self.table.scan().agg(F.max("revision")).first()[0] or 0)
        summary = results.groupBy(*_SENSOR_HOUR_KEY).agg(*result_summary_aggs())
        metadata_columns = {"touched": F.lit(touched), "revision": F.lit(revision)}
        self.table.append(summary.withColumns(metadata_columns))


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", bucket_start(HOUR_S))
