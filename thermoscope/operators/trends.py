"""Long-term temperature trends per sensor, robust to spikes and fault codes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S, bucket_index, is_valid_epoch
from thermoscope.functions.temperature import is_finite
from thermoscope.operators.ordered import Series, running_sum
from thermoscope.workspace import materialize

FLAT_SLOPE_TOLERANCE = 1e-9
MAX_SLOPES_AT_ONCE = 1 << 22

_SENSOR_DAY_KEY = ["sensor_id", "day"]
_SIGN_BIT = np.uint64(1 << 63)


def compute_median_trends(results: DataFrame) -> DataFrame:
    """Compute ``n_readings``, ``n_days`` and the Theil-Sen slope of daily medians per sensor.

    Readings are pre-aggregated by date, so each fit's input size is bounded by the number of days.
    """

    def fit_slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = (
                map(np.asarray, levels.values.flatten()) for levels in batch["levels"]
            )
            slopes = pa.array([theil_sen(*columns) for columns in series], pa.float64())
            yield batch.drop_columns("levels").append_column("slope_per_day", slopes)

    medians_by_sensor = compute_daily_medians(results).groupBy("sensor_id")
    trends = medians_by_sensor.agg(
        F.sum("n_readings").alias("n_readings"),
        F.count("*").alias("n_days"),
        F.sort_array(F.array_agg(F.struct("day", "level"))).alias("levels"),
    ).mapInArrow(
        fit_slopes,
        "sensor_id STRING, n_readings BIGINT, n_days BIGINT, slope_per_day DOUBLE",
    )
    slope = F.col("slope_per_day")
    is_flat = F.abs(slope) <= FLAT_SLOPE_TOLERANCE
    return trends.withColumn("slope_per_day", F.when(is_flat, 0.0).otherwise(slope))


def compute_daily_medians(results: DataFrame) -> DataFrame:
    """Compute the exact median ``level`` and ``n_readings`` of finite readings per sensor and day.

    Readings are first reduced to value counts, and high-cardinality days are ranked in slices.
    """
    valid = results.filter(is_valid_epoch() & is_finite())
    counts = valid.groupBy(
        "sensor_id", bucket_index(DAY_S).alias("day"), "temperature"
    ).count()
    frequency = F.col("count")
    ranked = Series(materialize(counts), _SENSOR_DAY_KEY, ["temperature"]).accumulate(
        n_up_to=running_sum(frequency), n_from=running_sum(frequency, backward=True)
    )
    n_readings = F.col("n_up_to") + F.col("n_from") - frequency
    median_rows = ranked.filter(2 * F.least("n_up_to", "n_from") >= n_readings)
    return median_rows.groupBy(*_SENSOR_DAY_KEY).agg(
        _midpoint(F.min("temperature"), F.max("temperature")).alias("level"),
        F.max(n_readings).alias("n_readings"),
    )


def theil_sen(days: np.ndarray, levels: np.ndarray) -> float | None:
    """Return the exact median pairwise slope over distinct ascending days, or None for one day."""

    def slopes_by_lag() -> Iterator[np.ndarray]:
        for lag in range(1, len(days)):
            yield (levels[lag:] - levels[:-lag]) / (days[lag:] - days[:-lag])

    n_pairs = len(days) * (len(days) - 1) // 2
    if n_pairs <= MAX_SLOPES_AT_ONCE:
        return (
            float(np.median(np.concatenate(list(slopes_by_lag())))) if n_pairs else None
        )
    # An erratic sensor clock can produce more pairs of days than fit in memory.
    return sum(
        _radix_select(slopes_by_lag, rank) / 2
        for rank in ((n_pairs - 1) // 2, n_pairs // 2)
    )


def _radix_select(iter_chunks, rank: int) -> float:
    """Select the value at zero-based ``rank`` in ``iter_chunks()``, resolving 16 bits per pass."""
    prefix = 0
    for shift in (48, 32, 16, 0):
        counts = np.zeros(1 << 16, np.int64)
        for chunk in iter_chunks():
            # Flip the bits so that doubles sort correctly as unsigned integers.
            bits = chunk.view(np.uint64)
            high_bits = np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT) >> shift
            np.add.at(counts, high_bits[high_bits >> 16 == prefix] & 0xFFFF, 1)
        digit = int(np.searchsorted(np.cumsum(counts), rank, side="right"))
        prefix = prefix << 16 | digit
        rank = rank - counts[:digit].sum()
    key = np.uint64(prefix)
    return float((key ^ _SIGN_BIT if key & _SIGN_BIT else ~key).view(np.float64))


def _midpoint(low: Column, high: Column) -> Column:
    return F.when(low == high, low).otherwise(low / 2 + high / 2)
