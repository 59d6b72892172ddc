"""Convert device times (fractional epoch seconds) to UTC timestamps, dates and time buckets.

All conversions use epoch arithmetic, so they are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
MICROS_PER_SECOND = 1_000_000

# Range of a 64-bit nanosecond timestamp (years 1677 to 2262). Epoch milliseconds fall outside it.
EPOCH_LIMIT_S = 9_223_372_036.0


def is_valid_epoch(epoch_col: str = "epoch_s") -> Column:
    """Check whether the epoch value is in the supported range. NaN and infinities are invalid."""
    return F.col(epoch_col).between(-EPOCH_LIMIT_S, EPOCH_LIMIT_S)


def valid_epoch_or_null(epoch_col: str = "epoch_s") -> Column:
    """Return the epoch value, or null if it is invalid."""
    return F.when(is_valid_epoch(epoch_col), F.col(epoch_col))


def event_time(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond, or null if invalid.

    The fractional part is scaled separately to avoid double rounding.
    """
    seconds = F.floor(epoch_col)
    micros = F.rint((F.col(epoch_col) - seconds) * MICROS_PER_SECOND).cast("long")
    return F.when(
        is_valid_epoch(epoch_col),
        F.timestamp_micros(seconds * MICROS_PER_SECOND + micros),
    )


def bucket_index(width_s: float, epoch_col: str = "epoch_s") -> Column:
    """Return the index of the time bucket containing the epoch value, counted from epoch 0."""
    return F.floor(valid_epoch_or_null(epoch_col) / width_s)


def bucket_start(width_s: int, epoch_col: str = "epoch_s") -> Column:
    """Return the start timestamp of the time bucket containing the epoch value."""
    return F.timestamp_seconds(bucket_index(width_s, epoch_col) * width_s)


def event_date(epoch_col: str = "epoch_s") -> Column:
    """Convert epoch seconds to a UTC date, or null if invalid."""
    return F.date_from_unix_date(bucket_index(DAY_S, epoch_col).cast("int"))


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp column to fractional epoch seconds."""
    return F.unix_micros(timestamp_col) / MICROS_PER_SECOND


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / DAY_S).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp_col) / HOUR_S) * HOUR_S)
