"""Train and apply one detector per sensor or per day.

There can be millions of these detectors, so they are stored in a model table and never collected
or broadcast. Rows are cogrouped with their models. Skewed groups are salted into shards, and the
group's model is replicated to each shard.
"""

from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermoscope.functions.clock import event_date, is_valid_epoch
from thermoscope.functions.temperature import is_finite
from thermoscope.model.calibration import compute_quantile_thresholds
from thermoscope.model.detector import Detector, flagged_ranges, with_anomaly_flag
from thermoscope.model.forest import (
    ForestSettings,
    ScoreCurve,
    score_curve_from_forest,
    build_forest,
)
from thermoscope.model.sampling import (
    POOL_COLUMNS,
    sample_training_pool,
    fit_forest_from_pool,
    expected_pool_size,
)
from thermoscope.model.store import (
    CURVE_SCHEMA,
    MODEL_FILE_OPTIONS,
    MODEL_SCHEMA,
    save_models,
)
from thermoscope.operators.skew import SkewAwareLookup, SaltingPlan, task_count
from thermoscope.schemas import RESULT_KEY
from thermoscope.workspace import materialize

_NULL_MODEL_COLUMNS = {
    "n_train": pa.nulls(1, pa.int64()),
    "score_cut": pa.nulls(1, pa.float64()),
    "edges": pa.nulls(1, pa.list_(pa.float64())),
    "scores": pa.nulls(1, pa.list_(pa.float64())),
}


def train_per_sensor(
    results: DataFrame, model_location: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a detector on each sensor's finite temperatures, then save and return the models.

    Models are named by sensor id. Sensors with fewer than ``sample_size`` rows get no model.
    """
    readings = results.where(is_finite()).select(*RESULT_KEY, "temperature")
    models = GroupedReadings(readings, "sensor_id").train(
        F.array("sensor_id"), settings
    )
    return save_models(models, model_location)


def train_and_score_per_sensor(
    results: DataFrame,
    fallback: Detector,
    model_location: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save models as in ``train_per_sensor``, then score and flag the training rows.

    Sensors without a model are scored by ``fallback`` and have ``own_model`` set to false.
    """
    readings = results.where(is_finite()).select(*RESULT_KEY, "temperature")
    models, scored = GroupedReadings(readings, "sensor_id").train_and_score(settings)
    save_models(models, model_location)
    return with_anomaly_flag(
        _apply_fallback_detector(scored, readings.columns, fallback)
    )


def score_walk_forward(
    results: DataFrame,
    model_location: str,
    history_days: int = 7,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score and flag each UTC date's finite temperatures with a detector trained on prior dates.

    Models are saved under their ISO dates. Dates with insufficient history are excluded.
    """
    readings = results.where(is_valid_epoch() & is_finite()).select(
        *RESULT_KEY, "temperature", event_date().alias("event_date")
    )
    target_dates = F.array(
        *(F.date_add("event_date", day + 1) for day in range(history_days))
    )
    by_date = GroupedReadings(readings, "event_date")
    models = save_models(by_date.train(target_dates, settings), model_location)
    return with_anomaly_flag(
        by_date.score(models).where(F.col("score_cut").isNotNull())
    )


class SensorDetectors:
    """Applies the models from ``train_per_sensor`` to new readings in the scoring stream.

    Sensors without a model use ``fallback``. Labeling needs only each model's few flagged ranges.
    These are precomputed, so a batch requires one lookup by sensor and no Python UDFs.
    """

    def __init__(self, models: DataFrame, fallback: Detector):
        self.models = models
        self.fallback = fallback
        ranges = models.select(
            F.col("detector").alias("sensor_id"), flagged_ranges().alias("own")
        )
        self._ranges = SkewAwareLookup(materialize(ranges), ["sensor_id"])

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and ``detector``, which is the sensor's id if it has a model."""
        temperature = F.col("temperature")
        has_model = F.col("own").isNotNull()

        def contains_temperature(interval: Column) -> Column:
            is_outside = (temperature <= interval["above"]) | (
                temperature > interval["up_to"]
            )
            return ~F.coalesce(is_outside, F.lit(False))

        is_sensor_anomaly = F.when(
            is_finite(), F.exists("own", contains_temperature)
        ).otherwise(False)
        labels = {
            "is_anomaly": F.when(has_model, is_sensor_anomaly).otherwise(
                F.col("is_anomaly")
            ),
            "detector": F.when(has_model, F.col("sensor_id")).otherwise(
                F.col("detector")
            ),
        }
        return (
            self._ranges.join(self.fallback.label(rows), "left")
            .withColumns(labels)
            .drop("own")
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``. Unlike ``label``, this needs the full model of each sensor in ``rows``."""
        by_sensor = GroupedReadings(rows, "sensor_id")
        batch_sensors = SkewAwareLookup(
            rows.select(F.col("sensor_id").alias("detector")).distinct(), ["detector"]
        )
        scored = by_sensor.score(
            batch_sensors.join(self.models, "semi"), SaltingPlan(rows, ["sensor_id"])
        )
        return _apply_fallback_detector(scored, rows.columns, self.fallback).select(
            *rows.columns, "score"
        )


class GroupedReadings:
    """Finite readings grouped by ``key``, for training and applying one detector per group."""

    def __init__(self, readings: DataFrame, key: str):
        self.readings = readings
        self.key = key
        self.key_type = readings.schema[key].dataType.simpleString()

    @cached_property
    def counts(self) -> DataFrame:
        """The ``count`` of readings per key, computed on first access."""
        return materialize(self.readings.groupBy(self.key).count())

    @cached_property
    def shards(self) -> SaltingPlan:
        """The salting plan that splits skewed keys into shards."""
        return SaltingPlan(self.counts, [self.key], is_counted=True)

    def train(self, targets: Column, settings: ForestSettings) -> DataFrame:
        """Return a model table with one detector, named by key, per key with enough training data.

        ``targets`` maps a reading's key to the few keys whose detectors train on that reading,
        such as its own sensor or the next seven dates. A small target, whose row count is at most
        the pool size, is trained in one task. A large target's forest is fitted on a sampled pool,
        then applied to all of its rows to compute the score threshold.
        """
        routes = self._routes_to_large_targets(targets, settings)
        small_targets = F.explode(F.coalesce("small_targets", targets)).alias("target")
        models = self._per_target(
            routes.join(self.readings, "left").select(small_targets, "temperature"),
            lambda rows: _train_group_model(rows, settings),
            f"n_train BIGINT, score_cut DOUBLE, {CURVE_SCHEMA}",
        )
        if not routes.is_empty:
            forests = materialize(self._grow_large(routes, settings))
            thresholds = self._cut_large(routes, forests, settings.contamination)
            models = models.unionByName(forests.join(thresholds, "target"))
        return _to_model_table(models, settings)

    def train_and_score(self, settings: ForestSettings) -> tuple[DataFrame, DataFrame]:
        """Train each key's detector on its own rows and return the models and the scored rows.

        This is cheaper than ``train`` followed by ``score``. A small key is trained and scored in
        the same task. A large key's rows are scored once, and its threshold is derived from those
        scores. The readings are scanned at most four times.
        """
        value_columns = [name for name in self.readings.columns if name != self.key]
        routes = self._routes_to_large_targets(F.array(self.key), settings)
        small_groups = routes.join(self.readings, "anti").select(
            F.col(self.key).alias("target"), *value_columns
        )
        row_type = small_groups.select(
            *value_columns, F.lit(0.0).alias("score")
        ).schema.simpleString()
        schema = (
            f"n_train BIGINT, score_cut DOUBLE, {CURVE_SCHEMA}, rows ARRAY<{row_type}>"
        )
        fitted = self._per_target(
            small_groups, lambda rows: _train_and_score(rows, settings), schema
        )
        fitted = materialize(fitted, **MODEL_FILE_OPTIONS)
        models = fitted.where(F.col("score_cut").isNotNull()).drop("rows")
        scored = fitted.select(
            F.col("target").alias(self.key), "score_cut", F.inline("rows")
        )
        if not routes.is_empty:
            large_models, large_scored = self._train_and_score_large(routes, settings)
            models = models.unionByName(large_models)
            scored = scored.unionByName(large_scored.select(*scored.columns))
        return _to_model_table(models, settings), scored

    def score(
        self, models: DataFrame, salting_plan: SaltingPlan | None = None
    ) -> DataFrame:
        """Add ``n_train``, ``score`` and ``score_cut``, which are null for rows with no model."""
        keyed_models = models.withColumn(
            self.key, F.col("detector").cast(self.key_type)
        )
        score_fields = StructType.fromDDL(
            "n_train BIGINT, score DOUBLE, score_cut DOUBLE"
        )
        schema = StructType([*self.readings.schema, *score_fields])
        # Spark passes timestamps in the session time zone but requires the UDF to return UTC.
        arrow_schema = to_arrow_schema(schema)
        cogrouped = (salting_plan or self.shards).cogroup(self.readings, keyed_models)
        return cogrouped.applyInArrow(
            lambda rows, model: _score_shard(rows, model).cast(arrow_schema), schema
        )

    def _train_and_score_large(
        self, routes: SkewAwareLookup, settings: ForestSettings
    ) -> tuple[DataFrame, DataFrame]:
        forests = materialize(self._grow_large(routes, settings))
        uncalibrated = _to_model_table(forests, settings)
        large_groups = GroupedReadings(routes.join(self.readings, "semi"), self.key)
        scored = materialize(
            large_groups.score(uncalibrated, self.shards).drop("n_train", "score_cut")
        )
        histogram = scored.groupBy(self.key, "score").agg(F.count("*").alias("n_rows"))
        thresholds = materialize(
            _compute_score_thresholds(histogram, self.key, settings.contamination)
        )
        models = forests.join(
            thresholds.withColumnRenamed(self.key, "target"), "target"
        )
        return models, self.shards.join(scored, thresholds)

    def _routes_to_large_targets(
        self, targets: Column, settings: ForestSettings
    ) -> SkewAwareLookup:
        """Build a lookup of small and large targets for each key with at least one large target."""
        is_large = F.col("n_train") > expected_pool_size(settings)
        routes = (
            self.counts.withColumn("target", F.explode(targets))
            .withColumn("n_train", F.sum("count").over(Window.partitionBy("target")))
            .groupBy(self.key)
            .agg(
                F.array_agg(F.when(~is_large, F.col("target"))).alias("small_targets"),
                F.array_agg(F.when(is_large, F.struct("target", "n_train"))).alias(
                    "large_targets"
                ),
            )
            .where(F.size("large_targets") > 0)
        )
        return SkewAwareLookup(materialize(routes), [self.key])

    def _grow_large(
        self, routes: SkewAwareLookup, settings: ForestSettings
    ) -> DataFrame:
        """Fit a forest for each large target, without computing its score threshold."""
        # A row excluded from its smallest target's pool is excluded from all of its pools, so
        # sampling first drops most rows before they are exploded per target.
        training_rows = routes.join(self.readings).withColumns(
            {"n_copies": F.lit(1), "n_train": F.array_min("large_targets.n_train")}
        )
        sampled = sample_training_pool(training_rows, RESULT_KEY, settings).drop(
            "n_train"
        )
        pools = sample_training_pool(
            sampled.select("*", F.inline("large_targets")), RESULT_KEY, settings
        )
        return self._per_target(
            pools.select("target", *POOL_COLUMNS),
            lambda pool: _fit_pool_model(pool, settings),
            f"n_train BIGINT, {CURVE_SCHEMA}",
        )

    def _cut_large(
        self, routes: SkewAwareLookup, forests: DataFrame, contamination: float
    ) -> DataFrame:
        """Compute each large target's exact threshold from its per-shard score histograms."""
        key_targets = routes.table.select(
            self.key, F.explode("large_targets.target").alias("target")
        )
        training_rows = routes.join(self.readings, "semi")
        histogram = (
            self.shards.cogroup(
                training_rows, key_targets.join(forests, "target"), keep=["temperature"]
            )
            .applyInArrow(
                _compute_score_histograms,
                f"target {self.key_type}, score DOUBLE, n_rows BIGINT",
            )
            .groupBy("target", "score")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return _compute_score_thresholds(histogram, "target", contamination)

    def _per_target(
        self, pools: DataFrame, fit: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        # Pools are small but expensive to fit, so Spark must not coalesce their partitions by size.
        repartitioned = pools.repartition(task_count(pools.sparkSession), "target")
        return repartitioned.groupBy("target").applyInArrow(
            fit, f"target {self.key_type}, {schema}"
        )


def _to_model_table(models: DataFrame, settings: ForestSettings) -> DataFrame:
    settings_columns = {name: F.lit(value) for name, value in asdict(settings).items()}
    named_models = models.withColumns(
        {"detector": F.col("target").cast("string"), **settings_columns}
    )
    return named_models.to(StructType.fromDDL(MODEL_SCHEMA))


def _compute_score_thresholds(
    histogram: DataFrame, group_column: str, contamination: float
) -> DataFrame:
    thresholds = compute_quantile_thresholds(
        histogram.withColumn("contamination", F.lit(contamination)), group_column
    )
    return thresholds.select(group_column, F.col("new_cut").alias("score_cut"))


def _apply_fallback_detector(
    scored: DataFrame, columns: list[str], fallback: Detector
) -> DataFrame:
    return fallback.score(scored, result="fallback_score").select(
        *columns,
        F.col("score_cut").isNotNull().alias("own_model"),
        F.when(is_finite(), F.coalesce("score", "fallback_score")).alias("score"),
        F.coalesce("score_cut", F.lit(fallback.score_cut)).alias("score_cut"),
    )


def _train_group_model(rows: pa.Table, settings: ForestSettings) -> pa.Table:
    if rows.num_rows < settings.sample_size:
        return pa.table({})
    temperatures = np.sort(rows["temperature"].to_numpy())
    curve = score_curve_from_forest(
        build_forest(temperatures, settings, np.random.default_rng(settings.seed))
    )
    threshold = np.quantile(curve.at(temperatures), 1 - settings.contamination)
    metadata = {
        "target": rows["target"][:1],
        "n_train": [len(temperatures)],
        "score_cut": [threshold],
    }
    return pa.table(metadata | curve.as_row())


def _train_and_score(rows: pa.Table, settings: ForestSettings) -> pa.Table:
    """Return one row with the model (null if there are too few readings) and scored readings."""
    model = _train_group_model(rows, settings)
    readings = rows.drop_columns("target")
    if model.num_rows:
        scores = ScoreCurve.from_row(model).at(rows["temperature"].to_numpy())
    else:
        model = pa.table({"target": rows["target"][:1], **_NULL_MODEL_COLUMNS})
        scores = pa.nulls(rows.num_rows, pa.float64())
    scored = (
        readings.append_column("score", [scores]).to_struct_array().combine_chunks()
    )
    return model.append_column(
        "rows", pa.ListArray.from_arrays([0, len(scored)], scored)
    )


def _fit_pool_model(pool: pa.Table, settings: ForestSettings) -> pa.Table:
    curve = score_curve_from_forest(fit_forest_from_pool(pool, settings))
    return pa.table(
        {name: pool[name][:1] for name in ("target", "n_train")} | curve.as_row()
    )


def _compute_score_histograms(rows: pa.Table, forests: pa.Table) -> pa.Table:
    temperatures = np.sort(rows["temperature"].to_numpy())
    histograms = []
    for row_index, target in enumerate(forests["target"]):
        curve = ScoreCurve.from_row(forests, row_index)
        cumulative_counts = np.searchsorted(temperatures, curve.edges, side="right")
        counts = np.diff(cumulative_counts, prepend=0, append=len(temperatures))
        columns = {
            "target": pa.repeat(target, len(counts)),
            "score": curve.scores,
            "n_rows": counts,
        }
        histograms.append(pa.table(columns).filter(counts > 0))
    return pa.concat_tables(histograms)


def _score_shard(rows: pa.Table, model: pa.Table) -> pa.Table:
    if model.num_rows:
        scores = ScoreCurve.from_row(model).at(rows["temperature"].to_numpy())
        n_train = model["n_train"][0]
        threshold = model["score_cut"][0]
    else:
        scores = pa.nulls(rows.num_rows, pa.float64())
        n_train = pa.scalar(None, pa.int64())
        threshold = pa.scalar(None, pa.float64())
    return (
        rows.drop_columns("shard_no")
        .append_column("n_train", pa.repeat(n_train, rows.num_rows))
        .append_column("score", [scores])
        .append_column("score_cut", pa.repeat(threshold, rows.num_rows))
    )
