"""Evaluate detectors against labels, injected spikes and each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.clock import event_date, is_valid_epoch
from thermoscope.functions.randomness import deterministic_uniform
from thermoscope.functions.temperature import is_finite
from thermoscope.model.calibration import build_detectors_df, compute_score_histogram
from thermoscope.model.detector import Detector, flagged_ranges, with_anomaly_flag
from thermoscope.schemas import RESULT_KEY


def evaluate(labeled: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute each detector's confusion matrix, precision, recall and ROC AUC against ``is_spike``.

    The AUC is the Mann-Whitney statistic of the score histogram, which avoids pairwise comparisons.
    """
    histogram_df = compute_score_histogram(
        labeled.filter(F.col("is_spike").isNotNull()),
        detectors,
        spikes=F.count_if("is_spike"),
        others=F.count_if(~F.col("is_spike")),
    )
    detectors_df = build_detectors_df(labeled.sparkSession, detectors)
    predictions_df = with_anomaly_flag(
        detectors_df.join(histogram_df, "detector", "left")
    )

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    is_flagged = F.col("is_anomaly")
    has_score = F.col("score").isNotNull()
    score_window = Window.partitionBy("detector").orderBy("score")
    negatives_below = (
        F.sum(F.when(has_score, F.col("others"))).over(score_window)
        - F.col("others") / 2
    )
    n_pairs = sum_if("spikes", has_score).cast("double") * sum_if("others", has_score)
    true_positives = sum_if("spikes", is_flagged)
    false_negatives = sum_if("spikes", ~is_flagged)
    false_positives = sum_if("others", is_flagged)
    return (
        predictions_df.withColumn("wins", F.col("spikes") * negatives_below)
        .groupBy("detector")
        .agg(
            true_positives.alias("n_caught"),
            false_negatives.alias("n_missed"),
            false_positives.alias("n_false_alarms"),
            sum_if("others", ~is_flagged).alias("n_quiet"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, true_positives + false_negatives).alias(
                "recall_rate"
            ),
            F.try_divide(F.sum("wins"), n_pairs).alias("roc_auc"),
        )
    )


def tune_cuts(
    labeled: DataFrame, detectors: Sequence[Detector], test_from_s: float
) -> DataFrame:
    """Find each detector's threshold with the best training F1, and report its test F1.

    Rows before ``test_from_s`` form the training set and the rest form the test set. Every
    training score is a candidate threshold, and ties go to the highest.
    """
    is_train = F.col("epoch_s") < test_from_s
    is_spike = F.col("is_spike")
    histogram_df = compute_score_histogram(
        labeled.filter(is_spike.isNotNull() & is_finite() & is_valid_epoch()),
        detectors,
        train_rows=F.count_if(is_train),
        train_spikes=F.count_if(is_train & is_spike),
        test_rows=F.count_if(~is_train),
        test_spikes=F.count_if(~is_train & is_spike),
    )
    detector_window = Window.partitionBy("detector")
    higher_scores_window = detector_window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_f1(split: str) -> Column:
        true_positives, actual_positives = (
            F.sum(f"{split}_spikes").over(window)
            for window in (higher_scores_window, detector_window)
        )
        predicted_positives = F.sum(f"{split}_rows").over(higher_scores_window)
        return F.coalesce(
            F.try_divide(2 * true_positives, predicted_positives + actual_positives),
            F.lit(0.0),
        )

    trial = F.struct(
        compute_f1("train").alias("train_f1"),
        F.col("score").alias("learned_cut"),
        compute_f1("test").alias("test_f1"),
    )
    tuned_df = (
        histogram_df.withColumn("trial", F.when(F.col("train_rows") > 0, trial))
        .groupBy("detector")
        .agg(
            F.sum("train_rows").alias("n_train"),
            F.sum("test_rows").alias("n_test"),
            *(
                F.max("trial")[name].alias(name)
                for name in ("learned_cut", "train_f1", "test_f1")
            ),
        )
    )
    return (
        build_detectors_df(labeled.sparkSession, detectors)
        .select("detector")
        .join(tuned_df, "detector", "left")
        .fillna(0, ["n_train", "n_test"])
    )


def compare_daily(
    readings: DataFrame, current: Detector, candidate: Detector
) -> DataFrame:
    """Count the readings flagged by both detectors, only one, or neither, per UTC date."""
    predictions_df = current.flag(
        readings.filter(is_valid_epoch()), result="by_current"
    )
    predictions_df = candidate.flag(predictions_df, result="by_candidate")
    current_flag = F.col("by_current")
    candidate_flag = F.col("by_candidate")
    return predictions_df.groupBy(event_date().alias("event_date")).agg(
        F.count_if(current_flag & candidate_flag).alias("n_both"),
        F.count_if(current_flag & ~candidate_flag).alias("n_current_only"),
        F.count_if(~current_flag & candidate_flag).alias("n_candidate_only"),
        F.count_if(~current_flag & ~candidate_flag).alias("n_neither"),
    )


def compare_on_labels(
    labeled: DataFrame, current: Detector, candidate: Detector, miss_cost: float = 1.0
) -> DataFrame:
    """Return a one-row paired comparison of two detectors on the same labelled readings.

    ``n_fixed`` counts the readings that only the candidate classifies correctly, ``n_broken``
    those that only the current detector does. ``evidence`` is McNemar's statistic, with each false
    negative weighted as ``miss_cost`` false positives. It measures the candidate's reduction in
    error cost in standard deviations, under the null hypothesis that both perform equally well.
    """
    is_spike = F.col("is_spike")
    predictions_df = current.flag(
        labeled.filter(is_spike.isNotNull()), result="by_current"
    )
    predictions_df = candidate.flag(predictions_df, result="by_candidate")
    current_flag = F.col("by_current")
    candidate_flag = F.col("by_candidate")
    gain = (candidate_flag == is_spike).cast("int") - (current_flag == is_spike).cast(
        "int"
    )
    weighted_gain = gain * F.when(is_spike, float(miss_cost)).otherwise(1.0)

    def compute_recall(is_flagged: Column) -> Column:
        return F.try_divide(F.count_if(is_flagged & is_spike), F.count_if(is_spike))

    return predictions_df.agg(
        F.count("*").alias("n_labeled"),
        F.count_if(gain > 0).alias("n_fixed"),
        F.count_if(gain < 0).alias("n_broken"),
        F.try_divide(
            F.sum(weighted_gain), F.sqrt(F.sum(weighted_gain * weighted_gain))
        ).alias("evidence"),
        compute_recall(current_flag).alias("current_recall"),
        compute_recall(candidate_flag).alias("candidate_recall"),
    )


def add_spikes(
    results: DataFrame,
    rate: float = 0.1,
    size_range: tuple[float, float] = (10.0, 20.0),
    seed: int = 42,
) -> DataFrame:
    """Spike a random fraction of the finite rows, adding ``new_temperature`` and ``is_spike``.

    Random values are derived from each row's key, so the same rows always get the same spikes.
    """
    min_size, max_size = size_range
    is_spike = is_finite() & (deterministic_uniform(seed, "spike", *RESULT_KEY) < rate)
    size = min_size + deterministic_uniform(seed, "spike size", *RESULT_KEY) * (
        max_size - min_size
    )
    temperature = F.col("temperature")
    return results.withColumns(
        {
            "new_temperature": F.when(is_spike, temperature + size).otherwise(
                temperature
            ),
            "is_spike": F.coalesce(is_spike, F.lit(False)),
        }
    )


def backtest(spiked: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Count each detector's true and false positives on the output of ``add_spikes``."""
    is_spike = F.col("is_spike")
    metrics = []
    for index, detector in enumerate(detectors):
        spiked = detector.flag(spiked, "new_temperature", f"flag_{index}")
        is_flagged = F.col(f"flag_{index}")
        metrics.append(
            F.struct(
                F.lit(detector.name).alias("detector"),
                F.count("*").alias("n_rows"),
                F.count_if(is_spike).alias("n_spiked"),
                F.count_if(is_flagged & is_spike).alias("n_caught"),
                F.count_if(is_flagged & ~is_spike).alias("n_false_alarms"),
            )
        )
    return spiked.agg(F.array(*metrics).alias("outcomes")).select(F.inline("outcomes"))


def anomaly_ranges(models: DataFrame) -> DataFrame:
    """Return the maximal intervals (``above``, ``up_to``] flagged by each detector in ``models``.

    Unbounded endpoints are null. ``range_no`` numbers each detector's intervals in ascending
    order, starting at 1.
    """
    return models.select("detector", F.posexplode(flagged_ranges())).select(
        "detector", (F.col("pos") + 1).alias("range_no"), "col.above", "col.up_to"
    )
