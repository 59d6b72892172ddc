"""Maintenance of stored results: upserts, message validation, recovery, backfills and rescoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.model.detector import Detector, AnomalyClassifier
from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.operators.messages import accepted, rejected, validate_messages
from thermoscope.operators.salvage import recover_readings
from thermoscope.operators.skew import ensure_parallelism
from thermoscope.operators.writes import validate_writes
from thermoscope.schemas import MESSAGE_KEY, MESSAGE_ORDER, RESULT_COLUMNS, RESULT_KEY
from thermoscope.sources.results import (
    ResultsTable,
    message_quarantine,
    get_write_quarantine_table,
)
from thermoscope.sources.tables import Table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import cached


def apply_writes(
    table: ResultsTable, writes: DataFrame, quarantine_location: str
) -> None:
    """Upsert a log of writes and quarantine the invalid ones. Stored rows are not rewritten."""
    validated = validate_writes(writes)
    get_write_quarantine_table(table.spark, quarantine_location).append(
        rejected(validated)
    )
    table.ensure()
    table.append(accepted(validated))


def read_with_outcomes(table: ResultsTable) -> DataFrame:
    """Return the results with their upsert outcome: ``inserted``, ``replaced`` or ``kept`` (as loaded)."""
    was_loaded = F.bool_or(F.col("arrived_at").isNull())
    outcome = (
        F.when(F.col("arrived_at").isNull(), "kept")
        .when(F.col("was_loaded"), "replaced")
        .otherwise("inserted")
    )
    resolved, unresolved = table.split()
    merged = table.resolve(unresolved, was_loaded=was_loaded)
    results = resolved.withColumn(
        "was_loaded", F.col("arrived_at").isNull()
    ).unionByName(merged)
    return results.select(*RESULT_COLUMNS, outcome.alias("outcome"))


def split_messages(
    messages: DataFrame, readings_location: str, quarantine_location: str
) -> tuple[DataFrame, DataFrame]:
    """Write the readings from valid messages, quarantine the rest, and read both outputs back."""
    spark = messages.sparkSession
    quarantine = message_quarantine(spark, quarantine_location)
    with cached(
        validate_messages(ensure_parallelism(messages, MESSAGE_KEY))
    ) as validated:
        readings = accepted(validated).select(
            *RESULT_KEY, "temperature", *MESSAGE_ORDER
        )
        readings = VersionedFolder(spark, readings_location).write(readings)
        quarantine.append(rejected(validated))
    return readings, quarantine.read()


def recover(quarantine: Table, classifier: AnomalyClassifier, results: Table) -> int:
    """Classify and store the readings recoverable from quarantined messages, and return their count.

    Each reading keeps its original ingestion time, so it cannot overwrite a later correction and
    recovery is idempotent. The quarantine is left unchanged as an audit trail of what devices sent.
    """
    results.ensure()
    with cached(recover_readings(quarantine.read())) as readings:
        results.append(classifier.label(readings))
        return readings.count()


def backfill(
    messages: DataFrame,
    stored: DataFrame,
    detector: Detector,
    location: str,
    quarantine_location: str,
) -> DataFrame:
    """Replay the message log over the stored results, write a new version, and return it.

    Messages are validated and classified with the same rules as the live stream. The latest message
    per key replaces the stored row and is marked ``replayed``; unmatched rows are copied unchanged.
    """
    spark = messages.sparkSession
    with cached(
        validate_messages(ensure_parallelism(messages, MESSAGE_KEY))
    ) as validated:
        message_quarantine(spark, quarantine_location).append(rejected(validated))
        replayed = detector.flag(accepted(validated)).select(
            *RESULT_COLUMNS, *MESSAGE_ORDER
        )
        # Stored rows have a null ingestion time and nulls sort first, so any message takes precedence.
        combined = replayed.unionByName(
            stored.select(*RESULT_COLUMNS), allowMissingColumns=True
        )
        merged = get_latest_per_key(combined, RESULT_KEY, MESSAGE_ORDER).select(
            *RESULT_COLUMNS, F.col("ingest_ts").isNotNull().alias("replayed")
        )
        return VersionedFolder(spark, location).write(merged)


def rescore(stored: DataFrame, detector: Detector, location: str) -> DataFrame:
    """Write a new version of the results with the detector's predictions, and return it.

    The previous prediction is preserved in ``was_anomaly``.
    """
    previous_results = stored.select(*RESULT_COLUMNS).withColumnRenamed(
        "is_anomaly", "was_anomaly"
    )
    return VersionedFolder(stored.sparkSession, location).write(
        detector.flag(previous_results)
    )
