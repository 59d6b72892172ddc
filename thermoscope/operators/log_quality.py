"""Data quality checks for the message log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import (
    DAY_S,
    to_epoch_seconds,
    is_valid_epoch,
    utc_hour,
)
from thermoscope.functions.payload import infer_field_types
from thermoscope.functions.temperature import finite_or_null
from thermoscope.operators.messages import (
    get_latest_readings,
    parse_messages,
    validate_messages,
)
from thermoscope.operators.ordered import Series, previous
from thermoscope.schemas import RESULT_KEY
from thermoscope.workspace import materialize

# Expected JSON type of each payload field.
EXPECTED_TYPES = {"sensor_id": "string", "temperature": "number", "timestamp": "number"}

_PARTITION_KEY = ("topic", "partition_id")


def compute_hourly_quality(messages: DataFrame, late_after_s: float = 600) -> DataFrame:
    """Count invalid, unscorable, duplicate and late messages per UTC ingestion hour.

    A duplicate is any valid message after the first with the same reading key. Grouping sets
    compute the hourly counts and each reading's first hour together, so payloads are parsed once.
    """
    is_valid = F.col("reject_reason").isNull()
    quality_flags = validate_messages(messages).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in RESULT_KEY),
        utc_hour("ingest_ts").alias("hour"),
        is_valid.alias("is_valid"),
        (is_valid & F.col("temperature").isNull()).alias("is_unscorable"),
        (
            is_valid & (to_epoch_seconds("ingest_ts") - F.col("epoch_s") > late_after_s)
        ).alias("is_late"),
    )
    grouped_counts = quality_flags.groupingSets(
        [["hour"], RESULT_KEY], "hour", *RESULT_KEY
    ).agg(
        (F.grouping("hour") == 0).alias("is_hour"),
        F.min("hour").alias("hour_start"),
        F.count("*").alias("n_messages"),
        F.count_if("is_valid").alias("n_valid"),
        F.count_if("is_unscorable").alias("n_no_temperature"),
        F.count_if("is_late").alias("n_late"),
    )

    def hourly_total(count_col: str) -> Column:
        return F.sum(F.when(F.col("is_hour"), F.col(count_col)))

    n_first_arrivals = F.count("sensor_id")
    return grouped_counts.groupBy("hour_start").agg(
        hourly_total("n_messages").alias("n_messages"),
        (hourly_total("n_messages") - hourly_total("n_valid")).alias("n_invalid"),
        hourly_total("n_no_temperature").alias("n_no_temperature"),
        (hourly_total("n_valid") - n_first_arrivals).alias("n_repeats"),
        hourly_total("n_late").alias("n_late"),
    )


def find_clock_faults(
    messages: DataFrame, max_ahead_s: float = 600, max_age_s: float = 365 * DAY_S
) -> DataFrame:
    """Return sensors with clock faults, with counts per fault type and the latest fault time.

    A timestamp is *missing* if absent or non-numeric, *impossible* if not valid epoch seconds,
    *ahead* if more than ``max_ahead_s`` after ingestion, and *reset* if more than ``max_age_s``
    before it. ``min_delay_s``, the minimum delay of fault-free messages, bounds the clock offset.
    """
    delay = to_epoch_seconds("ingest_ts") - F.col("epoch_s")
    fault_conditions = {
        "missing": F.col("epoch_s").isNull(),
        "impossible": ~is_valid_epoch(),
        "ahead": delay < -max_ahead_s,
        "reset": delay > max_age_s,
    }
    fault = F.col("fault")
    return (
        parse_messages(messages)
        .filter(F.col("sensor_id") != "")
        .withColumn(
            "fault",
            F.coalesce(
                *(F.when(cond, name) for name, cond in fault_conditions.items())
            ),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_messages"),
            *(
                F.count_if(fault == name).alias(f"n_{name}")
                for name in fault_conditions
            ),
            F.max(F.when(fault.isNotNull(), F.col("ingest_ts"))).alias("last_fault_at"),
            F.min(F.when(fault.isNull(), delay)).alias("min_delay_s"),
        )
        .filter(F.col("last_fault_at").isNotNull())
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and ingestion time range per top-level field and JSON type."""
    expected_type_map = F.create_map(
        *(F.lit(item) for pair in EXPECTED_TYPES.items() for item in pair)
    )
    is_expected = F.try_element_at(expected_type_map, "field_name").eqNullSafe(
        F.col("json_type")
    )
    return (
        messages.select("ingest_ts", F.inline(infer_field_types()))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .withColumn("is_expected", is_expected)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between two logged ones, per topic and partition."""
    offset_ranges = Series(
        materialize(_find_contiguous_offset_ranges(messages)), _PARTITION_KEY, ["first"]
    )
    prev_offset = F.col("offset_before")
    next_offset = F.col("first")
    return (
        offset_ranges.accumulate(offset_before=previous(F.col("last")))
        .select(
            *_PARTITION_KEY,
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("n_missing"),
        )
        .filter(F.col("n_missing") > 0)
    )


def reconcile(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Count, per sensor, the logged readings that are missing, different or equal in the results."""
    stored = results.select(
        *RESULT_KEY, finite_or_null().alias("stored"), F.lit(True).alias("found")
    )
    is_stored = F.col("found").isNotNull()
    is_equal = F.col("temperature").eqNullSafe(F.col("stored"))
    return (
        get_latest_readings(messages)
        .join(stored, list(RESULT_KEY), "left")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_logged"),
            F.count_if(~is_stored).alias("n_missing"),
            F.count_if(is_stored & ~is_equal).alias("n_different"),
            F.count_if(is_stored & is_equal).alias("n_equal"),
        )
    )


def _find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each contiguous range within a block of 64.

    Each block is encoded as a 64-bit bitmap, so only one row per block is shuffled.
    """
    offset = F.col("log_offset")
    bitmap = F.col("present")
    blocks = messages.groupBy(*_PARTITION_KEY, F.shiftright(offset, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(log_offset & 63))")).alias("present"),
        F.sequence(F.min(offset), F.max(offset)).alias("offsets"),
    )

    def find_boundary_offsets(neighbour_mask: Column) -> Column:
        boundary_mask = bitmap.bitwiseAND(F.bitwise_not(neighbour_mask))
        return F.filter(
            "offsets", lambda x: F.getbit(boundary_mask, x.bitwiseAND(63)) == 1
        )

    starts = find_boundary_offsets(F.shiftleft(bitmap, 1))
    ends = find_boundary_offsets(F.shiftrightunsigned(bitmap, 1))
    offset_ranges = F.arrays_zip(starts.alias("first"), ends.alias("last"))
    return blocks.select(*_PARTITION_KEY, F.inline(offset_ranges))
