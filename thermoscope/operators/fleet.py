"""Fleet summaries by sensor and by day. All use partial aggregation before the shuffle."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from thermoscope.functions.clock import (
    EPOCH_LIMIT_S,
    HOUR_S,
    event_date,
    is_valid_epoch,
)
from thermoscope.functions.temperature import finite_or_null, result_count_aggs

# 2^14 registers give a sketch of at most 16 KB with a standard error of 0.8%.
_HLL_PRECISION = 14


def rollup_by_sensor_and_date(results: DataFrame) -> DataFrame:
    """Aggregate by sensor and UTC date, with subtotals per sensor and per date and a grand total.

    The cube runs on sensor-day aggregates to avoid expanding the input rows fourfold.
    """
    daily_stats = _group_by_sensor_and_date(results).agg(
        *result_count_aggs(),
        F.count(finite_or_null()).alias("n_finite"),
        F.sum(finite_or_null()).alias("sum_temperature"),
        F.min(finite_or_null()).alias("min_temperature"),
        F.max(finite_or_null()).alias("max_temperature"),
    )
    grain = F.get(
        F.lit(["sensor_day", "sensor", "day", "total"]), F.grouping_id().cast("int")
    )
    measures = {
        "n_readings": F.sum("n_readings"),
        "n_anomalies": F.sum("n_anomalies"),
        "anomaly_rate": F.sum("n_anomalies") / F.sum("n_readings"),
        "min_temperature": F.min("min_temperature"),
        "mean_temperature": F.try_divide(F.sum("sum_temperature"), F.sum("n_finite")),
        "max_temperature": F.max("max_temperature"),
    }
    return (
        daily_stats.cube("sensor_id", "event_date")
        .agg(
            grain.alias("grain"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("grain", "sensor_id", "event_date", *measures)
    )


def get_top_anomalous_sensors(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each UTC date's ``top_n`` sensors by anomaly count, breaking ties by sensor id."""
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("n_anomalies"), "sensor_id"
    )
    return (
        _group_by_sensor_and_date(results)
        .agg(*result_count_aggs())
        .filter(F.col("n_anomalies") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        # Spark also applies this limit within each task, before shuffling by date.
        .filter(F.col("rank_no") <= top_n)
        .select("event_date", "rank_no", "sensor_id", "n_anomalies", "n_readings")
    )


def get_sensor_status(
    results: DataFrame, now: float, silent_after_s: float = HOUR_S
) -> DataFrame:
    """Return each sensor's latest result, latest anomaly time and whether it stopped reporting.

    Results after ``now`` are ignored so that clock skew cannot make a silent sensor look active.
    """
    epoch = F.when(F.col("epoch_s").between(-EPOCH_LIMIT_S, now), F.col("epoch_s"))
    return results.groupBy("sensor_id").agg(
        F.max(epoch).alias("last_epoch_s"),
        F.max_by("temperature", epoch).alias("temperature"),
        F.max_by("is_anomaly", epoch).alias("is_anomaly"),
        F.max(F.when(F.col("is_anomaly"), epoch)).alias("last_anomaly_epoch_s"),
        F.coalesce(F.max(epoch) < now - silent_after_s, F.lit(True)).alias("is_silent"),
    )


def build_daily_sketches(results: DataFrame) -> DataFrame:
    """Return the result count and a HyperLogLog sketch of sensor ids for each UTC date."""
    # Hash the ids first because the sketch ignores empty strings.
    sensor_sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_PRECISION)
    return (
        results.filter(is_valid_epoch())
        .groupBy(event_date().alias("event_date"))
        .agg(F.count("*").alias("n_readings"), sensor_sketch.alias("sensors"))
    )


def estimate_active_sensors(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct sensors for each date and for the trailing window ending on that date.

    Only the output of ``build_daily_sketches`` is needed.
    """
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_readings"))).alias("n_readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sensors"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors_span"),
        )
        .filter(F.col("n_readings").isNotNull())
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return sensors that sent at least ``min_share`` of readings with a non-empty sensor id."""
    readings_with_id = readings.filter(F.col("sensor_id") != "")
    counts = readings_with_id.groupBy("sensor_id").agg(F.count("*").alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.filter(F.col("n_rows") / total >= min_share)


def _group_by_sensor_and_date(results: DataFrame) -> GroupedData:
    return results.filter(is_valid_epoch()).groupBy(
        "sensor_id", event_date().alias("event_date")
    )
