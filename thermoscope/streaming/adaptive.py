"""Streaming scoring that retrains the detector in the background when the anomaly rate drifts."""

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.functions.clock import DAY_S, MICROS_PER_SECOND
from thermoscope.functions.temperature import is_finite
from thermoscope.model.detector import Detector
from thermoscope.model.store import load_detector, save_detector
from thermoscope.model.training import train
from thermoscope.schemas import RESULT_KEY
from thermoscope.sources.topics import Topic
from thermoscope.sources.versions import VersionedFolder
from thermoscope.streaming.runner import StreamRun
from thermoscope.streaming.scoring import MessageCounts, ScoringSink, subscribe
from thermoscope.workspace import cached

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftPolicy:
    """Settings for drift detection and retraining.

    Attributes:
        tolerance: maximum difference between the anomaly rate and the detector's contamination.
        min_readings: minimum number of readings needed to measure the rate, and to retrain.
        history_s: lookback window for training data, ending at the latest message's ingest time.
        seed: random seed for retrained forests. Other settings come from the previous detector.
    """

    tolerance: float = 0.03
    min_readings: int = 1_000
    history_s: int = 2 * DAY_S
    seed: int = 42

    def has_drifted(self, counts: MessageCounts, detector: Detector) -> bool:
        """Return whether the anomaly rate is more than ``tolerance`` from the expected rate."""
        anomaly_rate = counts.flagged / counts.judged
        return abs(anomaly_rate - detector.settings.contamination) > self.tolerance


class AdaptiveScorer:
    """A scoring stream that hot-swaps its detector without restarting.

    Each batch is scored with the latest version at the model location, including versions saved by
    other jobs. Retraining runs as background Spark jobs, one run at a time; on failure, the current
    detector is kept. Training data comes from the sink's results, which must be a ``ResultsTable``.
    Training has its own scheduler pool, so with ``spark.scheduler.mode=FAIR`` it does not block
    micro-batches.

    Attributes:
        training: the future for the latest retraining run, or None if none has started.
    """

    def __init__(
        self,
        model_location: str,
        sink: ScoringSink,
        policy: DriftPolicy = DriftPolicy(),
    ):
        self.spark = sink.results.spark
        self.model_location = model_location
        self.sink = sink
        self.policy = policy
        self._version: str | None = None
        self._detector: Detector | None = None
        self._observed = MessageCounts()
        self.training: Future | None = None

    def start(
        self, topic: Topic, run: StreamRun, latest_at_s: float | None = None
    ) -> StreamingQuery:
        """Start the stream as in ``start_scoring``. Requires a saved initial detector."""
        self._adopt_newest_detector()
        self.sink.ensure()
        return run.for_each_batch(subscribe(topic, run, latest_at_s), self._score_batch)

    def await_training(self) -> None:
        """Wait for the latest retraining run, and re-raise its exception if it failed."""
        if self.training is not None:
            self.training.result()

    def _score_batch(self, messages: DataFrame, batch_id: int) -> None:
        # Check before reloading, so a detector replaced during this batch is not retrained twice.
        can_retrain = self.training is None or self.training.done()
        self._adopt_newest_detector()
        self._observed += self.sink.write(messages, self._detector)
        if self._observed.judged < self.policy.min_readings:
            return
        observed, self._observed = self._observed, MessageCounts()
        if can_retrain and self.policy.has_drifted(observed, self._detector):
            _log.info(
                "Retraining, as %s has drifted: %s", self._detector.name, observed
            )
            max_ingest_us = messages.agg(F.unix_micros(F.max("ingest_ts"))).first()[0]
            executor = ThreadPoolExecutor(max_workers=1, thread_name_prefix="retrain")
            self.training = executor.submit(
                self._retrain, self._detector, max_ingest_us, batch_id
            )
            self.training.add_done_callback(_log_failure)
            executor.shutdown(wait=False)

    def _adopt_newest_detector(self) -> None:
        version = VersionedFolder(self.spark, self.model_location).latest()
        if self._detector is None or version != self._version:
            self._detector = load_detector(self.spark, self.model_location)
            self._version, self._observed = version, MessageCounts()

    def _retrain(
        self, drifted_detector: Detector, max_ingest_us: int, batch_id: int
    ) -> None:
        self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
        min_ingest_us = max_ingest_us - self.policy.history_s * MICROS_PER_SECOND
        recent = self.sink.results.arrived_between(min_ingest_us, max_ingest_us)
        settings = replace(drifted_detector.settings, seed=self.policy.seed)
        with cached(
            recent.filter(is_finite()).select(*RESULT_KEY, "temperature")
        ) as train_df:
            if train_df.count() < self.policy.min_readings:
                _log.warning(
                    "Too few recent readings to retrain; the stream keeps its detector."
                )
                return
            detector = train(
                train_df, settings, RESULT_KEY, name=f"after_batch_{batch_id}"
            )
        save_detector(self.spark, detector, self.model_location)


def _log_failure(training: Future) -> None:
    if error := training.exception():
        _log.error("Retraining failed; the stream keeps its detector.", exc_info=error)
