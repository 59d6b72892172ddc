"""Calibrate a detector's score threshold from the fraction of rows it should flag.

A detector has only as many distinct scores as its curve has steps. The scores of any table
therefore aggregate to a small histogram before the shuffle, which makes exact quantiles cheap.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.functions.temperature import is_finite
from thermoscope.model.detector import Detector


def build_detectors_df(spark: SparkSession, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per detector with its ``contamination`` and ``score_cut``."""
    columns = {
        "detector": [detector.name for detector in detectors],
        "contamination": [detector.settings.contamination for detector in detectors],
        "score_cut": [detector.score_cut for detector in detectors],
    }
    schema = "detector STRING, contamination DOUBLE, score_cut DOUBLE"
    return spark.createDataFrame(pa.table(columns), schema)


def compute_score_histogram(
    rows: DataFrame, detectors: Sequence[Detector], **counts: Column
) -> DataFrame:
    """Compute the given aggregates per ``detector`` and ``score`` in a single scan."""
    detector_scores = []
    for index, detector in enumerate(detectors):
        rows = detector.score(rows, result=f"score_{index}")
        detector_scores.append(
            F.struct(F.lit(detector.name), F.col(f"score_{index}").alias("score"))
        )
    detector_scores = F.array(*detector_scores).cast(
        "ARRAY<STRUCT<detector: STRING, score: DOUBLE>>"
    )
    aggregates = (aggregate.alias(name) for name, aggregate in counts.items())
    return (
        rows.select("*", F.inline(detector_scores))
        .groupBy("detector", "score")
        .agg(*aggregates)
    )


def compute_quantile_thresholds(histogram_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the linearly interpolated (1 - ``contamination``) score quantile for each group.

    ``histogram_df`` has ``n_rows`` per ``score``. The result has ``n_scored``, ``new_cut`` and
    ``n_flagged``, the number of rows strictly above the threshold.
    """
    group_window = Window.partitionBy(group_col)
    position = (F.sum("n_rows").over(group_window) - 1) * (1 - F.col("contamination"))
    ranked_df = histogram_df.withColumns(
        {
            "position": position,
            "n_up_to": F.sum("n_rows").over(group_window.orderBy("score")),
        }
    )

    def get_score_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("n_up_to") > rank, F.col("score"))).over(group_window)

    lower = get_score_at_rank(F.floor("position"))
    upper = get_score_at_rank(F.ceil("position"))
    threshold = lower + (F.col("position") - F.floor("position")) * (upper - lower)
    flagged_count = F.when(
        F.col("score") > F.col("new_cut"), F.col("n_rows")
    ).otherwise(0)
    return (
        ranked_df.withColumn("new_cut", threshold)
        .groupBy(group_col)
        .agg(
            F.sum("n_rows").alias("n_scored"),
            F.max("new_cut").alias("new_cut"),
            F.sum(flagged_count).alias("n_flagged"),
        )
    )


def calibrate(rows: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute each detector's ``new_cut`` to flag finite temperatures at its contamination rate."""
    detectors_df = build_detectors_df(rows.sparkSession, detectors)
    temperatures_df = rows.filter(is_finite()).select("temperature")
    histogram_df = compute_score_histogram(
        temperatures_df, detectors, n_rows=F.count("*")
    )
    thresholds_df = compute_quantile_thresholds(
        histogram_df.join(detectors_df, "detector"), "detector"
    )
    calibrated_df = detectors_df.select("detector").join(
        thresholds_df, "detector", "left"
    )
    return calibrated_df.fillna(0, ["n_scored", "n_flagged"])


def sweep_contamination(
    samples: DataFrame, results: DataFrame, detector: Detector, percents: Sequence[int]
) -> DataFrame:
    """Count the flagged results and sensors at each contamination percentage.

    Thresholds are calibrated on ``samples``. Each table is scanned once, regardless of the number
    of percentages.
    """
    histogram_df = (
        compute_score_histogram(
            samples.filter(is_finite()), [detector], n_rows=F.count("*")
        )
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("contamination", F.col("percent") / 100)
    )
    quantiles = dict(
        compute_quantile_thresholds(histogram_df, "percent")
        .select("percent", "new_cut")
        .collect()
    )
    thresholds = {
        percent: F.lit(quantiles.get(percent)).cast("double") for percent in percents
    }

    sensor_counts_df = (
        detector.score(results)
        .groupBy("sensor_id")
        .agg(
            *(
                F.count_if(F.col("score") > threshold).alias(f"at_{p}")
                for p, threshold in thresholds.items()
            )
        )
    )
    metrics = [
        F.struct(
            F.lit(percent).alias("contamination_pct"),
            threshold.alias("new_cut"),
            F.coalesce(F.sum(f"at_{percent}"), F.lit(0)).alias("n_flagged"),
            F.count_if(F.col(f"at_{percent}") > 0).alias("n_sensors"),
        )
        for percent, threshold in thresholds.items()
    ]
    return sensor_counts_df.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
