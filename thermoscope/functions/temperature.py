"""Checks for non-finite temperatures (probe faults) and shared summary aggregations."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOUBLE = sys.float_info.max


def is_finite(column: str = "temperature") -> Column:
    """Check whether the value is finite, using a range to allow Parquet predicate pushdown."""
    return F.col(column).between(-MAX_DOUBLE, MAX_DOUBLE)


def finite_or_null(column: str = "temperature") -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def result_count_aggs() -> list[Column]:
    """Return aggregate expressions for ``n_readings`` and ``n_anomalies``."""
    return [
        F.count("*").alias("n_readings"),
        F.count_if("is_anomaly").alias("n_anomalies"),
    ]


def result_summary_aggs() -> list[Column]:
    """Return the count aggregates plus the mean and maximum of the finite temperatures."""
    return [
        *result_count_aggs(),
        F.avg(finite_or_null()).alias("mean_temperature"),
        F.max(finite_or_null()).alias("max_temperature"),
    ]
