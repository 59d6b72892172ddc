"""Measure daily temperature drift from the training samples with the Kolmogorov-Smirnov distance.

The distance is exact but shuffles few rows. Counts in narrow bins give both CDFs at every bin
edge, which bounds their difference within each bin. Individual values are compared only in bins
where the difference could reach that date's maximum over the bin edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.clock import event_date, is_valid_epoch
from thermoscope.functions.temperature import is_finite
from thermoscope.operators.skew import SkewAwareLookup, SplitSample
from thermoscope.operators.steps import evaluate_step_function
from thermoscope.workspace import checkpoint

# Every sampled temperature becomes a bin edge, so this allows about 65,000 equal-frequency bins.
_MAX_SPLITS = 1 << 11


def compute_daily_drift(results: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each UTC date's finite ``n_readings`` and KS ``distance`` (null without samples)."""
    readings = results.filter(is_valid_epoch() & is_finite()).select(
        event_date().alias("event_date"), "temperature"
    )
    samples = samples.filter(is_finite()).select("temperature")
    edge_sample = SplitSample(
        readings.select("temperature").unionByName(samples), _MAX_SPLITS
    )
    edges = np.unique(edge_sample.rows.toArrow()["temperature"])
    bins = np.arange(len(edges) + 1)
    readings = evaluate_step_function(readings, "temperature", edges, bins, "bin")
    samples = evaluate_step_function(samples, "temperature", edges, bins, "bin")

    counts = samples.groupBy("bin").count().toArrow()
    bin_counts = np.bincount(counts["bin"], counts["count"], len(bins)).astype(np.int64)
    sample_bins = results.sparkSession.createDataFrame(
        pa.table(
            {
                "bin": bins,
                "samples_before": bin_counts.cumsum() - bin_counts,
                "samples_in": bin_counts,
            }
        )
    )
    sample_bins = sample_bins.withColumn("n_samples", F.lit(int(bin_counts.sum())))
    return _compute_max_cdf_distances(
        readings, samples, checkpoint(_find_candidate_bins(readings, sample_bins))
    )


def _find_candidate_bins(readings: DataFrame, sample_bins: DataFrame) -> DataFrame:
    """Find the bins that may contain each date's maximum CDF difference.

    Each row includes the number of readings and samples in all preceding bins.
    """
    date_window = Window.partitionBy("event_date")
    reading_count = F.col("count")
    sample_count = F.col("samples_in")
    edge_distance = F.greatest(
        F.abs(_cdf_difference(0, 0)),
        F.abs(_cdf_difference(reading_count, sample_count)),
    )
    upper_bound = F.greatest(
        _cdf_difference(reading_count, 0), -_cdf_difference(0, sample_count)
    )
    return (
        readings.groupBy("event_date", "bin")
        .count()
        .join(F.broadcast(sample_bins), "bin")
        .withColumn("n_readings", F.sum(reading_count).over(date_window))
        .withColumn(
            "readings_before",
            F.sum(reading_count).over(date_window.orderBy("bin")) - reading_count,
        )
        .withColumn("best_edge", F.max(edge_distance).over(date_window))
        .filter(F.coalesce(upper_bound >= F.col("best_edge"), F.lit(True)))
        .drop("count", "samples_in", "best_edge")
    )


def _compute_max_cdf_distances(
    readings: DataFrame, samples: DataFrame, candidate_bins: DataFrame
) -> DataFrame:
    """Compute each date's maximum absolute CDF difference within the candidate bins.

    A date's CDF is constant between its readings, so the maximum is at or just below a reading.
    """
    is_sample = F.col("event_date").isNull()
    row_count = F.col("count")
    sample_count = F.sum(F.when(is_sample, row_count).otherwise(0))
    bin_date_window = Window.partitionBy("bin", "event_date")
    window_counts = {
        "samples_up_to": sample_count.over(
            Window.partitionBy("bin").orderBy("temperature")
        ),
        "samples_equal": sample_count.over(Window.partitionBy("bin", "temperature")),
        "own_up_to": F.sum(row_count).over(bin_date_window.orderBy("temperature")),
    }
    cumulative_readings = F.col("own_up_to")
    cumulative_samples = F.col("samples_up_to")
    diff_at_value = _cdf_difference(cumulative_readings, cumulative_samples)
    diff_below_value = _cdf_difference(
        cumulative_readings - row_count, cumulative_samples - F.col("samples_equal")
    )
    candidate_samples = samples.join(
        F.broadcast(candidate_bins.select("bin").distinct()), "bin"
    )
    return (
        SkewAwareLookup(candidate_bins, ["event_date", "bin"])
        .join(readings)
        .unionByName(candidate_samples, allowMissingColumns=True)
        .groupBy(*candidate_bins.columns, "temperature")
        .count()
        .withColumns(window_counts)
        .filter(~is_sample)
        .groupBy("event_date", "n_readings")
        .agg(
            F.max(F.greatest(F.abs(diff_at_value), F.abs(diff_below_value))).alias(
                "distance"
            )
        )
    )


def _cdf_difference(reading_count: Column | int, sample_count: Column | int) -> Column:
    """Return the date's CDF minus the samples' CDF, given cumulative counts within a bin."""
    date_cdf = (F.col("readings_before") + reading_count) / F.col("n_readings")
    return date_cdf - F.try_divide(F.col("samples_before") + sample_count, "n_samples")
