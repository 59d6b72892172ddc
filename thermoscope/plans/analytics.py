"""Historical analytics over the stored results: per-sensor time series and fleet-wide metrics."""

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import distributions, fleet, timelines
from thermoscope.operators.baselines import compute_clipped_baselines
from thermoscope.operators.drift import compute_daily_drift
from thermoscope.operators.regimes import find_regimes
from thermoscope.operators.trends import compute_median_trends
from thermoscope.plans.context import (
    EXPORT_TIME_S,
    stored_results,
    load_training_samples,
)
from thermoscope.sources.inputs import read_table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import new_work_folder


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive anomalies into episodes with a start, end and peak.

    An episode ends at a non-anomalous result or a gap of more than five minutes. A single anomaly
    also counts as an episode.
    """
    return timelines.find_anomaly_episodes(stored_results(spark, data_dir))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with its sensor's previous and next normal readings.

    Normal means non-anomalous and finite, with no time limit. A missing neighbour is null.
    """
    return timelines.find_normal_neighbours(stored_results(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a sensor reported nothing for more than five minutes.

    Gaps are measured between consecutive reports, regardless of temperature. The time before a
    sensor's first report and after its last does not count as a gap.
    """
    return timelines.find_reporting_gaps(stored_results(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck on one value, a fault that temperature outlier detection misses.

    Returns one row per run of at least ten consecutive results with an identical finite
    temperature, regardless of the gaps between them.
    """
    return timelines.find_stuck_runs(stored_results(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each reading's trailing five minutes to distinguish sustained heat from a spike.

    The window is per sensor and includes both bounds. Returns the reading and anomaly counts,
    and the mean and maximum of the finite temperatures.
    """
    return timelines.compute_rolling_measures(stored_results(spark, data_dir))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every sensor to a common one-minute grid, without interpolating across outages.

    Each grid point uses the finite reading at that exact time, or is ``interpolated`` between its
    two neighbours if they are at most five minutes apart. Other grid points are omitted.
    """
    return timelines.resample(stored_results(spark, data_dir))


def downsample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor's series for charting, preserving peaks and dips.

    Keeps the first, last, minimum and maximum finite readings per sensor in each ten-minute
    bucket.
    """
    return timelines.downsample_m4(stored_results(spark, data_dir))


def latest_sensor_status(
    spark: SparkSession, data_dir: str, now: float = EXPORT_TIME_S
) -> DataFrame:
    """Return each sensor's latest reading, its last anomaly and whether it has gone silent.

    Silent means no result in the hour before ``now``. Future-dated results are ignored so that
    clock skew cannot mask an outage.
    """
    return fleet.get_sensor_status(stored_results(spark, data_dir), now)


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings and anomalies per sensor and day, per sensor, per day and overall.

    ``grain`` is the aggregation level: ``sensor_day``, ``sensor``, ``day`` or ``total``. Days are
    UTC, and the temperature measures cover finite values only.
    """
    return fleet.rollup_by_sensor_and_date(stored_results(spark, data_dir))


def top_anomalous_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by anomaly count for each day.

    Ties are broken by sensor id. Sensors with no anomalies on that UTC date are not ranked.
    """
    return fleet.get_top_anomalous_sensors(stored_results(spark, data_dir))


def approx_active_sensors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a compact sketch per day and use them to estimate daily and weekly active sensors.

    A week is the date plus the previous six days. The estimates have a standard error below 1%,
    and the sketches in ``folder`` can be merged for any other date range without a rescan.
    """
    sketches = VersionedFolder(
        spark, folder or new_work_folder(spark, "sketches")
    ).write(fleet.build_daily_sketches(stored_results(spark, data_dir)))
    return fleet.estimate_active_sensors(sketches, 7).withColumnRenamed(
        "sensors_span", "sensors_week"
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sensors that produce at least 1% of the raw readings.

    An estimate would suffice, but map-side aggregation makes exact counts just as cheap.
    """
    heavy_hitters = fleet.find_heavy_hitters(
        read_table(spark, data_dir, "sensor_readings")
    )
    return heavy_hitters.withColumnRenamed("n_rows", "est_rows")


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's typical temperature range and median.

    ``p05``, ``p50`` and ``p95`` are finite temperatures observed by the sensor, with a rank error
    of at most 0.4%.
    """
    return distributions.compute_sensor_percentiles(stored_results(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the stored temperatures and their anomaly flags.

    Returns one row per non-empty one-degree bin starting at ``bin_low``, with counts of readings,
    anomalies and distinct sensors. Fault codes get their own bins.
    """
    return distributions.compute_histogram(stored_results(spark, data_dir))


def temperature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily temperature drift from the training samples, to indicate when to retrain.

    ``distance`` is the exact two-sample Kolmogorov-Smirnov statistic: 0 for equal distributions, 1
    for ones that do not overlap.
    """
    return compute_daily_drift(
        stored_results(spark, data_dir), load_training_samples(spark, data_dir)
    )


def temperature_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster temperatures into cold, normal and hot regimes to check the ranges training assumes.

    Runs k-means over the fleet's temperatures within a working probe's range, with initial
    centroids of 10, 30 and 55 °C, for at most 20 iterations.
    """
    return find_regimes(stored_results(spark, data_dir))


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline and normal range after sigma-clipping spikes and fault codes.

    Temperatures more than three standard deviations from the mean are dropped, for up to ten
    iterations. Stored anomaly flags are ignored, so a poor detector cannot bias the result.
    """
    return compute_clipped_baselines(stored_results(spark, data_dir))


def sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's long-term trend, which detectors miss while readings stay in range.

    A sensor's level on a UTC date is the median of its finite temperatures. ``slope_per_day`` is
    the median slope over all pairs of dates, in °C per day, or null given only one date.
    """
    return compute_median_trends(stored_results(spark, data_dir))
