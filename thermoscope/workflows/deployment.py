"""Detector deployment workflows: training, model promotion and the end-to-end pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.model.detector import Detector
from thermoscope.model.evaluation import compare_on_labels
from thermoscope.model.forest import ForestSettings
from thermoscope.model.store import load_detector, save_detector
from thermoscope.model.training import SAMPLE_KEY, train
from thermoscope.schemas import RESULT_KEY
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.topics import FolderTopic
from thermoscope.sources.versions import VersionedFolder
from thermoscope.streaming.feeds import publish
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import ScoringSink, start_scoring
from thermoscope.workspace import to_small_dataframe


@dataclass(frozen=True)
class PromotionPolicy:
    """Criteria that a candidate must meet on labelled readings to be deployed.

    Attributes:
        min_evidence: minimum reduction in misclassification cost, in standard deviations. With the
            default, a candidate that is only as good as the current model passes 1% of the time.
        max_recall_loss: maximum allowed drop in recall on real spikes, regardless of cost savings.
        miss_cost: cost of a false negative relative to a false positive. Spikes are rare, so a
            detector that flags nothing would be hard to beat on unweighted accuracy.
    """

    min_evidence: float = 2.33
    max_recall_loss: float = 0.02
    miss_cost: float = 10.0


def train_and_save(
    rows: DataFrame,
    model_location: str,
    settings: ForestSettings = ForestSettings(),
    key: Sequence[str] = (),
) -> Detector:
    """Train a detector, save it to ``model_location``, and return the reloaded model."""
    save_detector(rows.sparkSession, train(rows, settings, key), model_location)
    return load_detector(rows.sparkSession, model_location)


def promote(
    candidate: Detector,
    labeled: DataFrame,
    model_location: str,
    policy: PromotionPolicy = PromotionPolicy(),
) -> DataFrame:
    """Deploy the candidate to ``model_location`` if it outperforms the current model on labelled data.

    Returns the decision: the single row from ``compare_on_labels`` plus both detector names and
    ``promoted``. It is also saved as a new version under ``decisions`` in ``model_location``. That
    write happens last, so a crash cannot leave a record of a promotion that never completed.
    """
    spark = labeled.sparkSession
    if VersionedFolder(spark, model_location).latest() is None:
        raise FileNotFoundError(
            f"{model_location} holds no saved model that could be replaced."
        )
    current = load_detector(spark, model_location)
    is_better = F.col("evidence") >= policy.min_evidence
    has_acceptable_recall = (
        F.col("current_recall") - F.col("candidate_recall") <= policy.max_recall_loss
    )
    comparison = compare_on_labels(labeled, current, candidate, policy.miss_cost)
    decision = comparison.select(
        F.lit(current.name).alias("current_detector"),
        F.lit(candidate.name).alias("candidate_detector"),
        "*",
        F.coalesce(is_better & has_acceptable_recall, F.lit(False)).alias("promoted"),
    ).toArrow()
    if decision["promoted"][0].as_py():
        save_detector(spark, candidate, model_location)
    return VersionedFolder(spark, f"{model_location}/decisions").write(
        to_small_dataframe(spark, decision)
    )


def run_pipeline(
    samples: DataFrame,
    readings: DataFrame,
    folder: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train on pooled samples, publish the readings, score them as a stream, and return the results.

    Writes ``model``, ``topic``, ``results``, ``quarantine`` and ``progress`` under ``folder``.
    """
    spark = readings.sparkSession
    model_location = f"{folder}/model"
    detector = train_and_save(samples, model_location, settings, SAMPLE_KEY)

    topic = FolderTopic(spark, f"{folder}/topic")
    publish(readings, topic)

    results = ResultsTable(spark, f"{folder}/results")
    sink = ScoringSink(results, f"{folder}/quarantine", keep_scores=True)
    start_scoring(
        topic, model_location, sink, StreamRun(f"{folder}/progress")
    ).awaitTermination()

    score_threshold = F.lit(detector.score_cut).alias("score_cut")
    return results.read().select(
        *RESULT_KEY, "temperature", "score", score_threshold, "is_anomaly"
    )
