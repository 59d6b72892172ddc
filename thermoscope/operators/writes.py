"""Operations on the results table's append-only write log. Retries appear as duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.operators.messages import has_valid_key, key_reject_reason
from thermoscope.operators.ordered import Series, previous
from thermoscope.schemas import RESULT_COLUMNS, RESULT_KEY, WRITE_ORDER
from thermoscope.workspace import materialize


def validate_writes(writes: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for valid writes."""
    return writes.withColumn("reject_reason", key_reject_reason())


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest valid write per sensor and time, with ``n_writes`` excluding retries."""
    valid = writes.filter(has_valid_key())
    return get_latest_per_key(
        valid, RESULT_KEY, WRITE_ORDER, n_writes=F.count_distinct("write_id")
    )


def find_overwrites(writes: DataFrame) -> DataFrame:
    """Find valid writes whose values differ from the previous write for the same key."""
    distinct_writes = materialize(writes.filter(has_valid_key()).distinct())
    with_prev = Series(distinct_writes, RESULT_KEY, WRITE_ORDER).accumulate(
        old=previous(F.struct(*WRITE_ORDER, "temperature", "is_anomaly"))
    )
    temperature_changed = ~F.col("temperature").eqNullSafe(F.col("old.temperature"))
    flag_changed = F.col("is_anomaly") != F.col("old.is_anomaly")
    return with_prev.filter(
        F.col("old").isNotNull() & (temperature_changed | flag_changed)
    ).select(
        "write_id",
        *RESULT_COLUMNS,
        F.col("old.write_id").alias("old_write_id"),
        F.col("old.temperature").alias("old_temperature"),
        F.col("old.is_anomaly").alias("was_anomaly"),
    )
