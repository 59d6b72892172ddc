"""Message encoding, parsing and validation, shared by the live stream and all replays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import is_valid_epoch
from thermoscope.functions.payload import decode_reading, encode_reading, is_json_object
from thermoscope.functions.temperature import finite_or_null
from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.schemas import MESSAGE_ORDER, RESULT_KEY


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading to a ``message_key`` and ``payload`` record, without validation.

    The key is null so that the broker spreads even a hot sensor across all partitions.
    """
    null_key = F.lit(None).cast("binary")
    return readings.select(
        null_key.alias("message_key"), encode_reading().alias("payload")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``sensor_id``, ``temperature``, ``epoch_s`` and ``is_object``; no message is dropped.

    A missing or mistyped field is null. All three are null unless the payload is a JSON object.
    """
    # Unlike a projection, a generator is not inlined into downstream filters, so each payload
    # is parsed once. Only payloads that do not match the schema are checked again.
    decoded = messages.withColumn("reading", F.explode(F.array(decode_reading())))
    matches_schema = F.col("reading.unparsed").isNull()
    is_object = F.when(matches_schema, F.col("reading").isNotNull()).otherwise(
        is_json_object()
    )
    column_to_field = {
        "sensor_id": "sensor_id",
        "temperature": "temperature",
        "epoch_s": "timestamp",
    }
    return (
        decoded.withColumn("is_object", is_object)
        .withColumns(
            {
                column: F.when(F.col("is_object"), F.col("reading")[field])
                for column, field in column_to_field.items()
            }
        )
        .drop("reading")
    )


def has_valid_key() -> Column:
    """Check that a row has the non-empty sensor id and valid timestamp required to store it."""
    return (F.col("sensor_id") != "") & is_valid_epoch()


def key_reject_reason() -> Column:
    """Return ``missing_sensor`` or ``bad_timestamp`` for an invalid key, otherwise null."""
    return (
        F.when(has_valid_key(), F.lit(None))
        .when(F.col("sensor_id") != "", "bad_timestamp")
        .otherwise("missing_sensor")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add ``reject_reason``, which is null for valid messages.

    Temperature never causes a rejection; non-finite values become null. Only rejected
    messages keep their payload, so the result is small enough to cache.
    """
    reject_reason = F.when(F.col("is_object"), key_reject_reason()).otherwise(
        "malformed"
    )
    return (
        parse_messages(messages)
        .withColumns({"temperature": finite_or_null(), "reject_reason": reject_reason})
        .withColumn(
            "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
        )
        .drop("is_object")
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation and should be quarantined."""
    return validated.filter(F.col("reject_reason").isNotNull())


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Return the reading from each valid message, with its ingestion time and log position."""
    return accepted(validate_messages(messages)).select(
        *RESULT_KEY, "temperature", *MESSAGE_ORDER
    )


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Deduplicate valid readings by sensor and event time, keeping the last one ingested."""
    return get_latest_per_key(get_valid_readings(messages), RESULT_KEY, MESSAGE_ORDER)
