"""The main job: parse a topic's messages, flag anomalies and keep one result per sensor and time.

The stream is stateless and has no watermark. The results table resolves late, corrected and
redelivered readings by keeping the most recently ingested message for each key.
"""

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.model.detector import AnomalyClassifier
from thermoscope.model.grouped import SensorDetectors
from thermoscope.model.store import load_detector, load_models
from thermoscope.operators.messages import accepted, rejected, validate_messages
from thermoscope.operators.skew import ensure_parallelism
from thermoscope.schemas import MESSAGE_KEY
from thermoscope.sources.results import message_quarantine
from thermoscope.sources.tables import Table
from thermoscope.sources.topics import Topic
from thermoscope.streaming.backlog import Backlog
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached, session_defaults

_log = logging.getLogger(__name__)

# Most rows in a batch share one date, for which Spark would use only one write task per 64 MB.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


@dataclass(frozen=True)
class MessageCounts:
    """Counts of messages consumed, rejected, stored with a temperature, and flagged as anomalies."""

    consumed: int = 0
    rejected: int = 0
    judged: int = 0
    flagged: int = 0

    def __add__(self, other: "MessageCounts") -> "MessageCounts":
        return MessageCounts(*map(sum, zip(astuple(self), astuple(other))))


class ScoringSink:
    """A sink that writes scored readings to the results table and quarantines invalid messages.

    Attributes:
        counts: running totals for all batches written through this sink.
    """

    def __init__(
        self, results: Table, quarantine_location: str, keep_scores: bool = False
    ):
        self.results = results
        self.quarantine = message_quarantine(results.spark, quarantine_location)
        self.keep_scores = keep_scores
        self.counts = MessageCounts()

    def ensure(self) -> None:
        """Create the results and quarantine tables if they do not exist."""
        self.results.ensure()
        self.quarantine.ensure()

    def write(self, messages: DataFrame, scorer: AnomalyClassifier) -> MessageCounts:
        """Score and write one batch. The write is idempotent from a reader's perspective."""
        is_invalid = F.col("reject_reason").isNotNull()
        with cached(
            validate_messages(ensure_parallelism(messages, MESSAGE_KEY))
        ) as batch:
            labeled = scorer.label(batch)
            totals = labeled.agg(
                F.count("*"),
                F.count_if(is_invalid),
                F.count_if(~is_invalid & F.col("temperature").isNotNull()),
                F.count_if(~is_invalid & F.col("is_anomaly")),
            )
            counts = MessageCounts(*totals.first())
            readings = accepted(labeled)
            with session_defaults(messages.sparkSession, _PARALLEL_WRITE_CONF):
                self.results.append(
                    scorer.score(readings) if self.keep_scores else readings
                )
            if counts.rejected:
                self.quarantine.append(rejected(batch))
        _log.info("Stored a batch: %s", counts)
        self.counts += counts
        return counts


def load_scorer(
    spark: SparkSession,
    model_location: str,
    detector_name: str | None = None,
    sensor_models_location: str | None = None,
) -> AnomalyClassifier:
    """Load the saved detector, using it as the fallback if per-sensor models are provided."""
    detector = load_detector(spark, model_location, detector_name)
    if sensor_models_location is None:
        return detector
    return SensorDetectors(
        load_models(spark, sensor_models_location), fallback=detector
    )


def start_scoring(
    topic: Topic,
    model_location: str,
    sink: ScoringSink,
    run: StreamRun,
    detector_name: str | None = None,
    sensor_models_location: str | None = None,
    latest_at_s: float | None = None,
) -> StreamingQuery:
    """Score the topic with the detector loaded from ``model_location`` at startup.

    Sensors with a model at ``sensor_models_location`` are scored with that model instead.
    If ``latest_at_s`` is set, usually to the current time, a new stream starts at the latest offsets
    as of that time and leaves the backlog to ``catch_up``. A restart resumes from the checkpoint.

    Raises:
        FileNotFoundError: if the detector does not exist. Raised before anything is created.
    """
    scorer = load_scorer(
        sink.results.spark, model_location, detector_name, sensor_models_location
    )
    sink.ensure()
    messages = subscribe(topic, run, latest_at_s)
    return run.for_each_batch(messages, lambda batch, _: sink.write(batch, scorer))


def subscribe(
    topic: Topic, run: StreamRun, latest_at_s: float | None = None
) -> DataFrame:
    """Read the topic as a stream, skipping any backlog recorded on the run's first start."""
    messages = topic.subscribe()
    backlog = Backlog.recorded(messages.sparkSession, run)
    if (
        backlog is None
        and latest_at_s is not None
        and not run.has_begun(messages.sparkSession)
    ):
        backlog = Backlog.at(topic, latest_at_s, run)
    return messages if backlog is None else backlog.skip(messages)


def catch_up(
    topic: Topic, scorer: AnomalyClassifier, sink: ScoringSink, run: StreamRun
) -> MessageCounts:
    """Backfill results for the backlog that this run's stream skipped. Stop that stream first.

    Messages keep their ingest time, so the backfill is idempotent and never overwrites newer results.

    Raises:
        FileNotFoundError: if the stream has no recorded backlog.
    """
    backlog = Backlog.recorded(sink.results.spark, run)
    if backlog is None:
        raise FileNotFoundError(f"The stream at {run.progress} has skipped no backlog.")
    sink.ensure()
    return sink.write(backlog.only(topic.read()), scorer)
