"""Time series operations on each sensor's results. Rows with invalid timestamps are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.clock import MINUTE_S, bucket_index, is_valid_epoch
from thermoscope.functions.temperature import finite_or_null, is_finite
from thermoscope.operators.ordered import (
    Series,
    following,
    previous,
    running_max,
    running_sum,
)
from thermoscope.operators.spans import find_runs
from thermoscope.schemas import RESULT_COLUMNS, RESULT_KEY


def find_reporting_gaps(results: DataFrame, threshold_s: float = 300) -> DataFrame:
    """Find gaps longer than ``threshold_s`` between a sensor's consecutive reports.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last
    reports are shuffled. A sensor's window partition has one row per bucket, regardless of volume.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("first")
    return (
        results.filter(is_valid_epoch())
        .groupBy("sensor_id", bucket_index(threshold_s))
        .agg(F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"))
        .select(
            "sensor_id",
            F.lag("last").over(sensor_window).alias("start_epoch_s"),
            F.col("first").alias("end_epoch_s"),
        )
        .filter(F.col("end_epoch_s") - F.col("start_epoch_s") > threshold_s)
    )


def find_normal_neighbours(results: DataFrame) -> DataFrame:
    """Return each anomaly with its sensor's previous and next finite, non-anomalous readings."""
    normal_reading = F.when(
        ~F.col("is_anomaly") & is_finite(), F.struct("epoch_s", "temperature")
    )
    neighbour_cols = [
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("before", "after")
        for field in ("epoch_s", "temperature")
    ]
    return (
        _build_sensor_series(results)
        .accumulate(before=previous(normal_reading), after=following(normal_reading))
        .filter("is_anomaly")
        .select(*RESULT_KEY, "temperature", *neighbour_cols)
    )


def find_anomaly_episodes(results: DataFrame, max_gap_s: float = 300) -> DataFrame:
    """Find each sensor's runs of anomalies at most ``max_gap_s`` apart, with peak temperatures."""
    readings = results.filter(is_valid_epoch()).select(
        *RESULT_KEY,
        F.col("is_anomaly").alias("state"),
        F.lit(1).alias("n_readings"),
        finite_or_null().alias("peak_temperature"),
    )
    measures = {"n_readings": F.sum, "peak_temperature": F.max}
    return find_runs(readings, measures, F.col("state"), max_gap_s).drop("state")


def find_stuck_runs(results: DataFrame, min_readings: int = 10) -> DataFrame:
    """Find each sensor's runs of at least ``min_readings`` identical finite temperatures."""
    readings = results.filter(is_valid_epoch()).select(
        *RESULT_KEY,
        finite_or_null().alias("state"),
        F.lit(1).alias("n_readings"),
        F.col("is_anomaly").cast("int").alias("n_anomalies"),
    )
    measures = {"n_readings": F.sum, "n_anomalies": F.sum}
    is_stuck = F.col("state").isNotNull() & (F.col("n_readings") >= min_readings)
    return find_runs(readings, measures, is_stuck).select(
        "sensor_id",
        "start_epoch_s",
        "end_epoch_s",
        F.col("state").alias("temperature"),
        *measures,
    )


def compute_rolling_measures(results: DataFrame, window_s: float = 300) -> DataFrame:
    """Compute per-sensor aggregates over each result's trailing ``window_s``, inclusive.

    A sliding frame would re-aggregate the whole window for every row, which is quadratic for a
    high-frequency sensor. Instead, time is bucketed into blocks of ``window_s``, so each window is
    the tail of one block plus the head of the next: a backward and a forward running aggregate.
    Each result appears in its own block, ordered by its window start, and is copied to the next.
    """
    is_copy = F.col("is_lent")
    epoch = F.col("epoch_s")
    blocks = (
        results.filter(is_valid_epoch())
        .select(*RESULT_COLUMNS, F.explode(F.lit([False, True])).alias("is_lent"))
        .withColumn("block", bucket_index(window_s) + is_copy.cast("int"))
        .withColumn("place", F.when(is_copy, epoch).otherwise(epoch - window_s))
    )
    measures = {
        "n_readings": (running_sum, F.lit(1)),
        "n_anomalies": (running_sum, F.col("is_anomaly").cast("int")),
        "n_finite": (running_sum, F.when(is_finite(), 1)),
        "sum_temperature": (running_sum, finite_or_null()),
        "max_temperature": (running_max, finite_or_null()),
    }
    running_aggs = {}
    for name, (agg_fn, values) in measures.items():
        running_aggs[f"head_{name}"] = agg_fn(F.when(~is_copy, values))
        running_aggs[f"tail_{name}"] = agg_fn(F.when(is_copy, values), backward=True)
    window_aggs = {
        name: running_aggs[f"head_{name}"].combine(
            F.col(f"head_{name}"), F.col(f"tail_{name}")
        )
        for name in measures
    }
    mean = (F.col("sum_temperature") / F.col("n_finite")).alias("mean_temperature")
    return (
        Series(blocks, ["sensor_id", "block"], ["place", "is_lent", "epoch_s"])
        .accumulate(**running_aggs)
        .filter(~is_copy)
        .withColumns(window_aggs)
        .select(*RESULT_KEY, "n_readings", "n_anomalies", mean, "max_temperature")
    )


def resample(
    results: DataFrame, step_s: int = MINUTE_S, max_gap_s: float = 300
) -> DataFrame:
    """Resample each sensor's finite temperatures, interpolating across gaps up to ``max_gap_s``."""
    epoch = F.col("epoch_s")
    temperature = F.col("temperature")
    grid_epoch = F.col("tick") * step_s
    gap_s = epoch - F.col("before.epoch_s")
    can_interpolate = gap_s <= max_gap_s
    # Each reading generates the grid points after the previous reading, up to its own timestamp.
    first_tick = F.when(
        can_interpolate, bucket_index(step_s, "before.epoch_s") + 1
    ).otherwise(F.ceil(epoch / step_s))
    last_tick = bucket_index(step_s)
    weight = (grid_epoch - F.col("before.epoch_s")) / gap_s
    interpolated = (
        F.col("before.temperature")
        + (temperature - F.col("before.temperature")) * weight
    )
    return (
        _build_sensor_series(results.filter(is_finite()))
        .accumulate(before=previous(F.struct(epoch, temperature)))
        .filter(first_tick <= last_tick)
        .withColumn("tick", F.explode(F.sequence(first_tick, last_tick)))
        .select(
            "sensor_id",
            F.timestamp_seconds(grid_epoch).alias("grid_time"),
            F.when(grid_epoch == epoch, temperature)
            .otherwise(interpolated)
            .alias("temperature"),
            (grid_epoch != epoch).alias("interpolated"),
        )
    )


def downsample_m4(results: DataFrame, bucket_s: float = 600) -> DataFrame:
    """Keep the first, last, minimum and maximum finite readings per sensor and time bucket.

    A line chart of these four looks like one of the full series (M4; Jugel et al., VLDB 2014).
    Temperature ties are broken by earliest timestamp.
    """
    epoch = F.col("epoch_s")
    temperature = F.col("temperature")
    reading = F.struct(epoch, temperature, "is_anomaly")
    sort_keys = [
        epoch,
        -epoch,
        F.struct(temperature, epoch),
        F.struct(-temperature, epoch),
    ]
    return (
        results.filter(is_valid_epoch() & is_finite())
        .groupBy("sensor_id", bucket_index(bucket_s))
        .agg(
            F.array(*(F.min_by(reading, sort_key) for sort_key in sort_keys)).alias(
                "kept"
            )
        )
        .select("sensor_id", F.inline(F.array_distinct("kept")))
    )


def _build_sensor_series(results: DataFrame) -> Series:
    return Series(results.filter(is_valid_epoch()), ["sensor_id"], ["epoch_s"])
