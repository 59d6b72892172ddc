"""Recover readings from quarantined messages with lenient parsing.

The live stream validates strictly, so firmware faults surface in quarantine, not in the results.
Readings can still be recovered when the faulty payload is unambiguous.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S, to_epoch_seconds
from thermoscope.functions.payload import parse_json_objects
from thermoscope.functions.temperature import finite_or_null
from thermoscope.operators.messages import has_valid_key
from thermoscope.schemas import MESSAGE_ORDER, RESULT_KEY

# Divisors for epoch timestamps in seconds, milliseconds, microseconds and nanoseconds.
EPOCH_UNITS_PER_SECOND = (1.0, 1e3, 1e6, 1e9)

# Matches a JSON number literal. A cast alone would also accept "77F" and "0x1p4".
_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def recover_readings(
    rejects: DataFrame, max_age_s: float = 90 * DAY_S, max_ahead_s: float = 600
) -> DataFrame:
    """Recover readings from rejected messages, with their ingestion time and log position.

    Accepts arrays of readings, case-insensitive field names and quoted numbers. A timestamp is
    used only if a supported unit puts it at most ``max_age_s`` before and ``max_ahead_s`` after
    ingestion. Readings without a sensor id or usable timestamp are dropped.
    An exact field name takes precedence; otherwise, case variants with conflicting values are
    treated as missing. So are numeric fields that are not plain numbers, e.g. with a unit suffix.
    """
    ingest_s = to_epoch_seconds("ingest_ts")

    def get_field(name: str) -> Column:
        case_variants = F.filter(
            F.map_entries("fields"), lambda entry: F.lower(entry["key"]) == name
        )
        values = F.array_distinct(case_variants["value"])
        exact_match = F.when(F.map_contains_key("fields", name), F.col("fields")[name])
        return exact_match.when(F.size(values) == 1, F.get(values, 0))

    def get_numeric_field(name: str) -> Column:
        return F.regexp_substr(get_field(name), F.lit(_JSON_NUMBER)).cast("double")

    def in_range_or_null(epoch_s: Column) -> Column:
        return F.when(
            epoch_s.between(ingest_s - max_age_s, ingest_s + max_ahead_s), epoch_s
        )

    epoch = F.coalesce(
        *(
            in_range_or_null(F.col("clock") / divisor)
            for divisor in EPOCH_UNITS_PER_SECOND
        )
    )
    return (
        rejects.select(*MESSAGE_ORDER, F.explode(parse_json_objects()).alias("fields"))
        .withColumns(
            {
                "sensor_id": get_field("sensor_id"),
                "clock": get_numeric_field("timestamp"),
                "temperature": get_numeric_field("temperature"),
            }
        )
        .withColumns({"epoch_s": epoch, "temperature": finite_or_null()})
        .filter(has_valid_key())
        .select(*RESULT_KEY, "temperature", *MESSAGE_ORDER)
    )
