"""Cluster fleet temperatures into regimes with exact k-means, without a scan per iteration.

In one dimension each cluster is an interval, so k-means can run on a histogram and is exact
unless a bin's values straddle a cluster boundary. Spark subdivides only those bins and recomputes
the histogram until none remain. The histogram's size does not grow with the table.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measurement range of a working probe, in °C.
PROBE_RANGE = (-55.0, 125.0)

# Powers of two, so that bin assignment has no floating-point rounding error.
_BINS_PER_DEGREE = 16.0
_BIN_SPLIT_FACTOR = 256

_SCHEMA = (
    "regime_no INT, centre DOUBLE, n_readings BIGINT, min_temperature DOUBLE, "
    "max_temperature DOUBLE"
)


def find_regimes(
    results: DataFrame,
    initial_centroids: Sequence[float] = (10.0, 30.0, 55.0),
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster the temperatures within ``PROBE_RANGE``, starting from ``initial_centroids``.

    Ties go to the first centroid, and an empty cluster keeps its centroid.
    Iteration stops when the assignments no longer change.
    """
    readings = results.filter(F.col("temperature").between(*PROBE_RANGE))
    split_bins: dict[float, set[int]] = defaultdict(set)
    while True:
        bins = _compute_histogram(readings, split_bins)
        regimes, needs_split = _run_binned_kmeans(
            bins, np.array(initial_centroids, dtype=float), max_iterations
        )
        if not needs_split.any():
            return results.sparkSession.createDataFrame(
                pa.Table.from_pylist(regimes), _SCHEMA
            )
        for scale, bin_no in zip(
            bins["scale"][needs_split].tolist(), bins["bin_no"][needs_split].tolist()
        ):
            split_bins[scale].add(bin_no)


def _compute_histogram(
    readings: DataFrame, split_bins: dict[float, set[int]]
) -> dict[str, np.ndarray]:
    """Compute the count, sum, min and max per bin. A bin is 1 / ``scale`` degrees wide."""
    scale = F.lit(_BINS_PER_DEGREE * _BIN_SPLIT_FACTOR ** len(split_bins))
    for parent_scale in sorted(split_bins, reverse=True):
        is_split = F.floor(F.col("temperature") * parent_scale).isin(
            split_bins[parent_scale]
        )
        scale = F.when(is_split, scale).otherwise(parent_scale)
    bins = (
        readings.withColumn("scale", scale)
        .groupBy("scale", F.expr("floor(temperature * scale) AS bin_no"))
        .agg(
            F.count("*").alias("count"),
            F.sum("temperature").alias("sum"),
            F.min("temperature").alias("min"),
            F.max("temperature").alias("max"),
        )
        .toArrow()
    )
    return {name: bins[name].to_numpy() for name in bins.column_names}


def _run_binned_kmeans(
    bins: dict[str, np.ndarray], centroids: np.ndarray, max_iterations: int
) -> tuple[list[dict], np.ndarray]:
    """Run Lloyd's algorithm on whole bins.

    Returns the regimes and a mask of the bins that straddled a cluster boundary in any iteration.
    """
    needs_split, labels = np.zeros(len(bins["count"]), dtype=bool), None
    for _ in range(max_iterations):
        min_labels = abs(bins["min"][:, None] - centroids).argmin(axis=1)
        max_labels = abs(bins["max"][:, None] - centroids).argmin(axis=1)
        needs_split |= min_labels != max_labels
        if np.array_equal(labels, min_labels):
            break
        labels = min_labels
        counts, sums = (
            np.bincount(labels, bins[stat], len(centroids)) for stat in ("count", "sum")
        )
        centroids = np.divide(sums, counts, out=centroids, where=counts > 0)

    regimes = [
        {
            "regime_no": index + 1,
            "centre": centroid,
            "n_readings": bins["count"][labels == index].sum(),
            "min_temperature": min(bins["min"][labels == index], default=None),
            "max_temperature": max(bins["max"][labels == index], default=None),
        }
        for index, centroid in enumerate(centroids)
    ]
    return regimes, needs_split
