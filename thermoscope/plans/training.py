"""Plans that train fleet-wide, per-sensor and daily detectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S
from thermoscope.functions.temperature import is_finite
from thermoscope.model.grouped import train_and_score_per_sensor, score_walk_forward
from thermoscope.model.store import load_detector
from thermoscope.model.training import SAMPLE_KEY, fit_forest
from thermoscope.plans.context import (
    EXPORT_TIME_S,
    stored_results,
    load_training_samples,
)
from thermoscope.schemas import RESULT_KEY
from thermoscope.sources.inputs import read_table
from thermoscope.workflows.deployment import run_pipeline, train_and_save
from thermoscope.workspace import new_work_folder


def train_detector(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on the normal and hot samples, save the model, and score the samples with it.

    All finite samples are used, including duplicates, and the threshold is set to flag 10% of them.
    ``folder`` is the model location, where the new model supersedes any previous one. Returns each
    sample with the score and prediction from the reloaded model.
    """
    samples = load_training_samples(spark, data_dir)
    detector = train_and_save(
        samples, folder or new_work_folder(spark, "model"), key=SAMPLE_KEY
    )
    return detector.judge(samples)


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the raw readings and return its nodes for inspection.

    Each of the 100 trees samples 256 finite temperatures. Each row has a node's sample count,
    minimum, maximum and split value (null for a leaf); node k has children 2k and 2k + 1.
    Raises ``ValueError`` if there are fewer than two valid readings.
    """
    return fit_forest(read_table(spark, data_dir, "sensor_readings"))


def retrain_on_history(
    spark: SparkSession,
    data_dir: str,
    history_days: int = 30,
    now: float = EXPORT_TIME_S,
    folder: str | None = None,
) -> DataFrame:
    """Train on recent stored readings, save the model, and score those readings with it.

    Uses real readings instead of the prepared samples so the detector adapts to drift in the fleet.
    Flagged readings are included, but readings after ``now`` are not. The scoring stream can load
    the model from ``folder``.
    """
    is_recent = F.col("epoch_s").between(now - history_days * DAY_S, now)
    readings = (
        stored_results(spark, data_dir)
        .filter(is_recent & is_finite())
        .drop("is_anomaly")
    )
    detector = train_and_save(
        readings, folder or new_work_folder(spark, "model"), key=RESULT_KEY
    )
    return detector.judge(readings)


def per_sensor_detectors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each sensor against its own history, so one in a cold room is not always flagged.

    A sensor with at least 256 finite temperatures gets its own forest and threshold, saved in
    ``folder`` under its ID. The others fall back to the deployed detector and have ``own_model``
    set to false. Returns each finite reading with its score and prediction.
    """
    return train_and_score_per_sensor(
        stored_results(spark, data_dir),
        load_detector(spark, data_dir),
        folder or new_work_folder(spark, "sensor_models"),
    )


def walk_forward_retrain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backtest nightly retraining: score each day with a detector trained on the previous week.

    This shows what nightly retraining would have flagged, without leaking a day's readings into its
    training set. UTC dates with fewer than 256 finite training temperatures (``n_train``) are
    skipped. The models are saved in ``folder`` by date.
    """
    folder = folder or new_work_folder(spark, "daily_models")
    return score_walk_forward(stored_results(spark, data_dir), folder).drop(
        "temperature"
    )


def train_publish_score(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: train, publish raw readings, score the stream, read the results.

    ``folder`` stores the model, the topic, the results table, the quarantine and the streaming
    checkpoint. Returns one result per sensor and event time, with its score and the threshold.
    """
    return run_pipeline(
        load_training_samples(spark, data_dir),
        read_table(spark, data_dir, "sensor_readings"),
        folder or new_work_folder(spark, "system"),
    )
