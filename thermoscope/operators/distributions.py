"""Temperature histograms and percentiles."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.temperature import is_finite, result_count_aggs

# Doubles of at least this magnitude are integers, and ``floor`` may overflow as it returns a long.
_DOUBLE_INTEGER_THRESHOLD = float(1 << 52)


def compute_histogram(results: DataFrame) -> DataFrame:
    """Count finite results, anomalies and distinct sensors per one-degree bin."""
    temperature = F.col("temperature")
    bin_low = F.when(
        F.abs(temperature) < _DOUBLE_INTEGER_THRESHOLD, F.floor(temperature)
    ).otherwise(temperature)
    return (
        results.filter(is_finite())
        .groupBy(bin_low.alias("bin_low"))
        .agg(*result_count_aggs(), F.count_distinct("sensor_id").alias("n_sensors"))
    )


def compute_sensor_percentiles(
    results: DataFrame, rank_error: float = 0.004
) -> DataFrame:
    """Estimate each sensor's 5th, 50th and 95th percentiles with bounded, mergeable sketches."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile_approx(
        "temperature", list(levels.values()), math.ceil(1 / rank_error)
    )
    return (
        results.filter(is_finite())
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_readings"),
            *(percentiles[i].alias(name) for i, name in enumerate(levels))
        )
    )
