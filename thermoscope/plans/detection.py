"""Jobs that apply, explain, calibrate and evaluate the detectors in a data directory's catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S
from thermoscope.functions.temperature import finite_or_null, is_finite
from thermoscope.model import evaluation
from thermoscope.model.calibration import calibrate, sweep_contamination
from thermoscope.model.detector import CANDIDATE, DEPLOYED
from thermoscope.model.store import (
    compile_catalog,
    map_catalog_detectors,
    load_catalog,
    load_detector,
    save_detector,
)
from thermoscope.plans.context import (
    EXPORT_TIME_S,
    stored_results,
    load_training_samples,
)
from thermoscope.sources.inputs import read_table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workflows.deployment import PromotionPolicy, promote
from thermoscope.workspace import new_work_folder

_DETECTIONS_PER_SENSOR_SQL = """
SELECT sensor_id,
       count(*) AS n_readings,
       count_if(detect_anomaly(temperature)) AS n_detected,
       max(measured) FILTER (WHERE NOT detect_anomaly(temperature)) AS hottest_normal
FROM {results}
GROUP BY sensor_id
"""


def anomaly_score(
    spark: SparkSession, data_dir: str, detector: str = DEPLOYED
) -> DataFrame:
    """Return every stored reading with an anomaly score for ranking.

    Scores are in (0, 1], and higher is more anomalous. Non-finite temperatures get a null score.
    """
    readings = stored_results(spark, data_dir).drop("is_anomaly")
    return load_detector(spark, data_dir, detector).score(readings)


def flag_readings(
    spark: SparkSession, data_dir: str, detector: str = DEPLOYED
) -> DataFrame:
    """Return every raw reading, valid or not, with the detector's anomaly flag.

    The flag matches the streaming prediction and is never null: non-finite temperatures are not
    flagged. Raises ``FileNotFoundError`` if the detector is missing.
    """
    model = load_detector(spark, data_dir, detector)
    return model.flag(read_table(spark, data_dir, "sensor_readings"))


def detect_anomaly_sql(
    spark: SparkSession, data_dir: str, detector: str = DEPLOYED
) -> DataFrame:
    """Register ``detect_anomaly`` as a session SQL function, and count detections per sensor.

    The function takes a double, works in batch and streaming queries, and replaces any function of
    the same name. ``hottest_normal`` is the sensor's highest unflagged finite temperature.
    """
    load_detector(spark, data_dir, detector).register(spark)
    results = stored_results(spark, data_dir).withColumn("measured", finite_or_null())
    return spark.sql(_DETECTIONS_PER_SENSOR_SQL, results=results)


def detector_anomaly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature ranges that each detector flags as anomalous.

    Each range is from ``above`` (exclusive) to ``up_to`` (inclusive); null means unbounded.
    Besides both tails, a forest usually flags a few narrow interior intervals.
    """
    models = compile_catalog(
        read_table(spark, data_dir, "detectors"),
        read_table(spark, data_dir, "detector_trees"),
    )
    return evaluation.anomaly_ranges(models)


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily agreement between the candidate and deployed detectors on the raw readings.

    Each reading with a valid timestamp is counted once on its UTC date, as flagged by both
    detectors, by only one, or by neither.
    """
    deployed, candidate = load_catalog(spark, data_dir, [DEPLOYED, CANDIDATE])
    readings = read_table(spark, data_dir, "sensor_readings")
    return evaluation.compare_daily(readings, deployed, candidate)


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold that matches each detector's contamination rate on the training set.

    ``new_cut`` is the exact, interpolated quantile of the finite samples' scores. ``n_flagged``
    counts scores strictly above it, so ties at the threshold lower the flagged fraction.
    """
    thresholds = map_catalog_detectors(
        spark, data_dir, partial(calibrate, load_training_samples(spark, data_dir))
    )
    return thresholds.withColumnRenamed("n_scored", "n_samples")


def approx_calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold that matches each detector's contamination rate on the stored results.

    An approximation would suffice, but the exact score histogram is as small as a quantile sketch.
    """
    thresholds = map_catalog_detectors(
        spark, data_dir, partial(calibrate, stored_results(spark, data_dir))
    )
    return thresholds.withColumnRenamed("n_scored", "n_readings").drop("n_flagged")


def contamination_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Count the stored readings and sensors that the deployed forest flags per contamination rate.

    For each rate, the threshold is calibrated to flag that percentage of the training samples. The
    counts show its effect on the historical data.
    """
    return sweep_contamination(
        load_training_samples(spark, data_dir),
        stored_results(spark, data_dir),
        load_detector(spark, data_dir),
        percents,
    )


def evaluate_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion counts, precision, recall and ROC AUC on technician labels.

    Undecided reviews are excluded. A reading without a finite temperature counts as not flagged and
    is excluded from the AUC. Ratios with a zero denominator are null.
    """
    labeled = read_table(spark, data_dir, "labeled_readings")
    return map_catalog_detectors(spark, data_dir, partial(evaluation.evaluate, labeled))


def tune_threshold(
    spark: SparkSession, data_dir: str, now: float = EXPORT_TIME_S
) -> DataFrame:
    """Tune each detector's threshold on older labels, and evaluate it on the last week's labels.

    The threshold maximizes F1, with ties broken by the higher threshold. The last week is held out
    from tuning, so ``test_f1`` shows how well the threshold generalizes.
    """
    labeled = read_table(spark, data_dir, "labeled_readings")
    tune = partial(evaluation.tune_cuts, labeled, test_from_s=now - 7 * DAY_S)
    return map_catalog_detectors(spark, data_dir, tune)


def promote_detector(
    spark: SparkSession,
    data_dir: str,
    policy: PromotionPolicy = PromotionPolicy(),
    folder: str | None = None,
) -> DataFrame:
    """Deploy the candidate only if it outperforms the deployed detector on the labeled readings.

    ``folder`` is a model location, initialized with the catalog's deployed detector. Promotion
    requires a clearly lower error cost, with a false negative weighted as ten false positives, and
    at most a marginal increase in false negatives. Returns the recorded decision with its counts.
    """
    folder = folder or new_work_folder(spark, "promotion")
    deployed, candidate = load_catalog(spark, data_dir, [DEPLOYED, CANDIDATE])
    if VersionedFolder(spark, folder).latest() is None:
        save_detector(spark, deployed, folder)
    return promote(
        candidate, read_table(spark, data_dir, "labeled_readings"), folder, policy
    )


def inject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings with labeled random spikes injected, for backtesting a detector.

    Raises 10% of the finite temperatures by 10 to 20 °C in ``new_temperature`` and marks them
    with ``is_spike``. The spikes are deterministic for the same input rows.
    """
    return evaluation.add_spikes(stored_results(spark, data_dir).drop("is_anomaly"))


def spike_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each detector on spikes injected into the unflagged stored readings.

    All detectors score the same spiked temperatures. Returns the number of spikes detected and
    ``n_false_alarms``, the number of flagged rows without an injected spike.
    """
    normal_readings = stored_results(spark, data_dir).filter(
        ~F.col("is_anomaly") & is_finite()
    )
    backtest = partial(evaluation.backtest, evaluation.add_spikes(normal_readings))
    return map_catalog_detectors(spark, data_dir, backtest)
