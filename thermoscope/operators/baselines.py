"""Per-sensor temperature baselines."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.temperature import is_finite
from thermoscope.operators.skew import SaltingPlan
from thermoscope.workspace import cached, to_small_dataframe

_CLIPPED_SCHEMA = (
    "sensor_id STRING, n_readings BIGINT, n_kept BIGINT, n_rounds INT, "
    "min_temperature DOUBLE, mean_temperature DOUBLE, max_temperature DOUBLE"
)


def compute_unflagged_baselines(
    results: DataFrame, min_readings: int = 30
) -> DataFrame:
    """Compute the mean and standard deviation of each sensor's unflagged finite temperatures.

    Sensors with fewer than ``min_readings`` such readings, or a constant value, have no baseline.
    """
    has_variance = (F.col("min_temperature") < F.col("max_temperature")) & is_finite(
        "spread"
    )
    return (
        _compute_sensor_stats(results.filter(~F.col("is_anomaly") & is_finite()))
        .filter((F.col("n_kept") >= min_readings) & has_variance)
        .select("sensor_id", "mean_temperature", "spread")
    )


def compute_clipped_baselines(
    results: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each sensor's mean and range after sigma clipping, without using stored flags.

    Each iteration permanently drops the finite temperatures more than ``sigmas`` sample standard
    deviations from the mean of the remaining values. ``n_rounds`` counts the iterations that
    dropped at least one value.

    A sensor that fits in one shard runs all iterations in one task, after a single shuffle. The
    few skewed sensors are never loaded into one task: each iteration is a distributed aggregation.
    """
    readings = results.filter(is_finite()).select("sensor_id", "temperature")
    salting_plan = SaltingPlan(readings, ["sensor_id"])
    if not salting_plan.has_heavy_keys:
        return _clip_with_arrow(readings, sigmas, max_iterations)
    unskewed, skewed = salting_plan.light_and_heavy(readings)
    with cached(skewed):
        skewed_baselines = _clip_with_aggregates(skewed, sigmas, max_iterations)
    return _clip_with_arrow(unskewed, sigmas, max_iterations).unionByName(
        skewed_baselines
    )


def _clip_with_arrow(
    readings: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    def sigma_clip(sensor_readings: pa.Table) -> pa.Table:
        inliers = np.sort(sensor_readings["temperature"].to_numpy())
        n_rounds = 0
        while n_rounds < max_iterations and inliers[0] < inliers[-1]:
            mean = inliers.mean()
            max_deviation = sigmas * inliers.std(ddof=1)
            is_outlier = (inliers < mean - max_deviation) | (
                inliers > mean + max_deviation
            )
            if not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        return pa.table(
            {
                "sensor_id": sensor_readings["sensor_id"][:1],
                "n_readings": [sensor_readings.num_rows],
                "n_kept": [len(inliers)],
                "n_rounds": pa.array([n_rounds], pa.int32()),
                "min_temperature": inliers[:1],
                "mean_temperature": [inliers.mean()],
                "max_temperature": inliers[-1:],
            }
        )

    return readings.groupBy("sensor_id").applyInArrow(sigma_clip, _CLIPPED_SCHEMA)


def _clip_with_aggregates(
    readings: DataFrame, sigmas: float, max_iterations: int
) -> DataFrame:
    """Sigma-clip skewed sensors with one distributed aggregation per iteration.

    The inliers always form an interval, so the state is one small row per sensor.
    """
    min_temperature = F.col("min_temperature")
    max_temperature = F.col("max_temperature")
    max_deviation = F.nanvl(sigmas * F.col("spread"), F.lit(math.inf))
    low = F.greatest(min_temperature, F.col("mean_temperature") - max_deviation)
    high = F.least(max_temperature, F.col("mean_temperature") + max_deviation)
    has_outliers = (min_temperature < max_temperature) & (
        (min_temperature < low) | (max_temperature > high)
    )

    def collect_stats(inliers: DataFrame, n_rounds: int) -> pa.Table:
        next_state = {
            "low": low,
            "high": high,
            "goes_on": has_outliers & F.lit(n_rounds < max_iterations),
        }
        return (
            _compute_sensor_stats(inliers)
            .withColumns({"n_rounds": F.lit(n_rounds), **next_state})
            .toArrow()
        )

    spark = readings.sparkSession
    iteration_stats = [collect_stats(readings, 0)]
    while (pending := iteration_stats[-1].filter(pc.field("goes_on"))).num_rows:
        bounds = to_small_dataframe(spark, pending.select(["sensor_id", "low", "high"]))
        inlier_or_null = F.expr(
            "CASE WHEN temperature BETWEEN low AND high THEN temperature END"
        )
        inliers = readings.join(F.broadcast(bounds), "sensor_id").withColumn(
            "temperature", inlier_or_null
        )
        iteration_stats.append(collect_stats(inliers, len(iteration_stats)))
    final_stats = pa.concat_tables(iteration_stats).filter(~pc.field("goes_on"))
    return to_small_dataframe(
        spark, final_stats.drop_columns(["spread", "low", "high", "goes_on"])
    )


def _compute_sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute each sensor's row count and the statistics of its non-null temperatures."""
    return readings.groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"),
        F.count("temperature").alias("n_kept"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.stddev_samp("temperature").alias("spread"),
    )
