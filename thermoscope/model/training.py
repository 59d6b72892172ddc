"""Train a single detector for the whole fleet."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.temperature import is_finite
from thermoscope.model.calibration import (
    compute_quantile_thresholds,
    compute_score_histogram,
)
from thermoscope.model.detector import DEPLOYED, Detector
from thermoscope.model.forest import ForestSettings, score_curve_from_forest
from thermoscope.model.sampling import (
    POOL_COLUMNS,
    sample_training_pool,
    fit_forest_from_pool,
)

_log = logging.getLogger(__name__)

SAMPLE_KEY = ("population", "sample_id")

_NODE_SCHEMA = (
    "tree_no INT, node_no INT, n_samples INT, low_value DOUBLE, high_value DOUBLE, "
    "split_value DOUBLE, left_row BIGINT"
)


def union_populations(normal_samples: DataFrame, hot_samples: DataFrame) -> DataFrame:
    """Union the finite samples of both inputs, labeled by ``population``. Duplicates are kept."""
    return (
        normal_samples.select(F.lit("normal").alias("population"), "*")
        .unionByName(hot_samples.select(F.lit("hot").alias("population"), "*"))
        .filter(is_finite())
    )


def fit_forest(
    rows: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key: Sequence[str] = (),
) -> DataFrame:
    """Fit a forest on the finite temperatures and return its nodes.

    Node k has children 2k and 2k + 1. The result does not depend on row order or partitioning.
    ``key`` lists the columns that uniquely identify a row. Providing it avoids a shuffle, since
    rows must otherwise be counted by temperature first.

    Raises:
        ValueError: if there are fewer than two finite temperatures.
    """
    rows = rows.filter(is_finite())
    return _fit_forest(rows, _count_training_rows(rows), settings, key).drop("left_row")


def train(
    rows: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key: Sequence[str] = (),
    name: str = DEPLOYED,
) -> Detector:
    """Fit a forest as in ``fit_forest`` and compute its exact threshold over all training rows."""
    rows = rows.filter(is_finite())
    n_train = _count_training_rows(rows)
    curve = score_curve_from_forest(_fit_forest(rows, n_train, settings, key).toArrow())
    uncalibrated = Detector(name, curve, math.inf, settings, n_train)
    histogram = compute_score_histogram(
        rows.select("temperature"), [uncalibrated], n_rows=F.count("*")
    )
    histogram = histogram.withColumn("contamination", F.lit(settings.contamination))
    threshold = compute_quantile_thresholds(histogram, "detector").first()["new_cut"]
    _log.info(
        "Trained %s on %d rows; it flags scores above %f.", name, n_train, threshold
    )
    return replace(uncalibrated, score_cut=threshold)


def _count_training_rows(rows: DataFrame) -> int:
    n_train = rows.count()
    if n_train < 2:
        raise ValueError(
            f"Training needs at least two finite temperatures, but got {n_train}."
        )
    return n_train


def _fit_forest(
    rows: DataFrame, n_train: int, settings: ForestSettings, key: Sequence[str]
) -> DataFrame:
    if key:
        weighted_rows = rows.withColumn("n_copies", F.lit(1))
    else:
        key = ["temperature"]
        weighted_rows = rows.groupBy(*key).agg(F.count("*").alias("n_copies"))
    pool = sample_training_pool(
        weighted_rows.withColumn("n_train", F.lit(n_train)), key, settings
    )

    def fit(pool_table: pa.Table) -> pa.Table:
        return fit_forest_from_pool(pool_table, settings)

    return pool.select(*POOL_COLUMNS).groupBy("n_train").applyInArrow(fit, _NODE_SCHEMA)
