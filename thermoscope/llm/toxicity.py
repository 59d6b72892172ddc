"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and a
document with conflicting labels counts as toxic. Scores depend only on the text.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.corpus import select_keyed_texts
from thermoscope.llm.tasks import (
    ensure_min_partitions,
    apply_text_udf,
    broadcast_with_code,
    slice_text_batches,
)
from thermoscope.llm.text_cnn import CnnSettings, TextCnn
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import materialize, to_small_dataframe

DEFAULT_THRESHOLD = 0.5
MIN_CALIBRATION_LABELS = 20

_THRESHOLD_STEPS = 100
_NO_FOLD = -1
_MODEL_SCHEMA = "settings string, thresholds string, weights binary"


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for the bounded sample used to train a model in one task, drawn by id hash.

    Attributes:
        max_toxic, max_clean: maximum number of documents per label.
        max_words: maximum total word count. Documents that would exceed it are skipped, not
            truncated.
        calibration_every: one in this many labelled ids is held out from training, so that
            thresholds are calibrated on scores that are not biased by overfitting.
        calibration_folds: number of additional models, each trained with one fold held out, that
            provide out-of-fold scores for the training texts.
    """

    max_toxic: int = 4_000
    max_clean: int = 8_000
    max_words: int = 10_000_000
    calibration_every: int = 10
    calibration_folds: int = 4

    def is_set_aside(self) -> Column:
        """Return whether ``doc_id`` is held out for calibration."""
        return F.pmod(F.hash("doc_id"), self.calibration_every) == 0


class ToxicityFilter:
    """A trained toxicity classifier with per-language rejection thresholds.

    A language that is null or has no threshold uses ``DEFAULT_THRESHOLD``, as do all rows of a
    table without a ``lang`` column. Null text is scored as an empty string, duplicate rows get
    equal scores, and an empty table returns no rows. Scoring requires no shuffle or join.
    """

    def __init__(self, model: TextCnn, thresholds: Mapping[str, float]):
        self.model = model
        self.thresholds = dict(thresholds)

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sampling: SamplingSettings = SamplingSettings(),
        settings: CnnSettings = CnnSettings(),
    ) -> "ToxicityFilter":
        """Train the model on a sample and calibrate the thresholds on all labels."""
        cross_fit = _cross_fit(
            docs, labels, sampling, settings, sampling.calibration_folds
        )
        label_lookup = SkewAwareLookup(materialize(_clean_labels(labels)), ["doc_id"])
        labeled_df = label_lookup.join(
            select_keyed_texts(docs, _lang_column(docs).alias("lang"))
        )
        score = _score_column(docs.sparkSession, cross_fit).alias("score")
        model = cross_fit.model
        scores = labeled_df.select("lang", "toxic", score)
        return cls(model, dict(calibrate_thresholds(scores).collect()))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model, its settings and the thresholds as a new version at ``location``."""
        row = {
            "settings": [json.dumps(asdict(self.model.settings))],
            "thresholds": [json.dumps(self.thresholds)],
            "weights": [self.model.to_bytes()],
        }
        VersionedFolder(spark, location).write(to_small_dataframe(spark, pa.table(row)))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityFilter":
        """Load the latest filter saved at ``location``, for use on unlabelled corpora."""
        row = VersionedFolder(spark, location).read(_MODEL_SCHEMA).first()
        settings = json.loads(row.settings)
        settings = CnnSettings(**settings | {"widths": tuple(settings["widths"])})
        return cls(
            TextCnn.from_bytes(settings, row.weights), json.loads(row.thresholds)
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the full-text ``score``, ``threshold`` and ``rejected`` per row."""
        texts_df = ensure_min_partitions(
            select_keyed_texts(docs, self._threshold(docs).alias("threshold"))
        )
        score = _score_column(docs.sparkSession, self.model).alias("score")
        scored_df = texts_df.select("doc_id", score, "threshold")
        return scored_df.withColumn("rejected", F.col("score") >= F.col("threshold"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        is_below_threshold = _score_column(
            docs.sparkSession, self.model
        ) < self._threshold(docs)
        return ensure_min_partitions(docs).filter(is_below_threshold)

    def _threshold(self, docs: DataFrame) -> Column:
        threshold_map = F.create_map(
            *map(F.lit, chain.from_iterable(self.thresholds.items()))
        )
        lang_threshold = F.try_element_at(
            threshold_map.cast("map<string, double>"), _lang_column(docs)
        )
        return F.coalesce(lang_threshold, F.lit(DEFAULT_THRESHOLD))


@dataclass(frozen=True)
class _CrossFitResult:
    """The full-sample model, the hashes of the sampled texts, and one model per held-out fold."""

    model: TextCnn
    sampled: np.ndarray
    without_fold: list[TextCnn]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score sampled texts with their out-of-fold model and all other texts with ``model``."""
        hashes = _hash_texts(texts)
        scores = np.zeros(len(texts))
        folds = np.where(
            np.isin(hashes, self.sampled), hashes % len(self.without_fold), _NO_FOLD
        )
        for fold, fold_model in enumerate([self.model, *self.without_fold], _NO_FOLD):
            if len(indices := np.flatnonzero(folds == fold)):
                scores[indices] = fold_model.score(texts.take(indices))
        return scores


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingSettings = SamplingSettings(),
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train the model on a sample of the labelled documents, deduplicated by text.

    The bias term is then corrected for the different sampling rates of the two classes.
    With no toxic examples, the model gives every text a low score.
    """
    return _cross_fit(docs, labels, sampling, settings, n_folds=0).model


def _cross_fit(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingSettings,
    settings: CnnSettings,
    n_folds: int,
) -> _CrossFitResult:
    ids_df = select_keyed_texts(docs).select("doc_id").distinct()
    eligible_df = materialize(
        _clean_labels(labels).filter(~sampling.is_set_aside()).join(ids_df, "doc_id")
    )
    label_counts = dict(eligible_df.groupBy("toxic").count().collect())
    limits = {0: sampling.max_clean, 1: sampling.max_toxic}
    weights = {
        label: max(label_counts.get(label, 0) / limit, 1)
        for label, limit in limits.items()
    }
    clean_df, toxic_df = (
        eligible_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
        for label, limit in limits.items()
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        holdout_fold = first_batch["left_out"][0].as_py()
        sampled_hashes = []

        def select_training_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            sampled_hashes.extend(hashes := _hash_texts(batch["text"]))
            return (
                batch
                if holdout_fold == _NO_FOLD
                else batch.filter(hashes % n_folds != holdout_fold)
            )

        examples = _build_training_examples(
            map(select_training_rows, chain([first_batch], batches)),
            settings,
            sampling.max_words,
        )
        model = TextCnn(settings).fit(*examples)
        model.bias += np.log(weights[1] / weights[0])
        result = {
            "left_out": [holdout_fold],
            "model": [model.to_bytes()],
            "sampled": [sampled_hashes],
        }
        yield pa.record_batch(result)

    sample_df = select_keyed_texts(docs).join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    deduplicated_df = sample_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    folds = list(range(_NO_FOLD, n_folds))
    replicated_df = deduplicated_df.withColumn("left_out", F.explode(F.lit(folds)))
    partitioned_df = replicated_df.repartitionById(
        len(folds), F.col("left_out") - _NO_FOLD
    )
    sorted_df = partitioned_df.sortWithinPartitions(F.xxhash64("text"))
    models_df = sorted_df.mapInArrow(
        fit_partition, "left_out long, model binary, sampled array<long>"
    )
    results_by_fold = {row.left_out: row for row in models_df.collect()}
    if not results_by_fold:
        fallback_model = TextCnn(settings).fit([], np.zeros(0))
        return _CrossFitResult(
            fallback_model, np.zeros(0, np.int64), [fallback_model] * n_folds
        )
    model, *fold_models = (
        TextCnn.from_bytes(settings, results_by_fold[fold].model) for fold in folds
    )
    return _CrossFitResult(
        model, np.array(results_by_fold[_NO_FOLD].sampled, np.int64), fold_models
    )


def calibrate_thresholds(
    scores: DataFrame, min_labels: int = MIN_CALIBRATION_LABELS
) -> DataFrame:
    """Return ``lang, threshold`` for each language in ``scores`` (``lang, toxic, score``).

    Each language's threshold is the multiple of 0.01 that maximizes F1 over its rows, with ties
    broken by distance to ``DEFAULT_THRESHOLD``. With fewer than ``min_labels`` of either class, it
    is shrunk proportionally towards the pooled threshold of all rows, which is likewise shrunk
    towards the default. Thresholds are computed from a histogram, so each language needs at most
    100 rows regardless of its document count.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    # Also count every row under a null language, which represents all languages pooled.
    lang_group = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    binned_df = scores.select(
        "toxic", score_bin.alias("step"), lang_group.alias("lang")
    )
    histogram_df = binned_df.groupBy("lang", "step").agg(
        F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean")
    )
    threshold_bins = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    is_rejected = (F.col("step") >= F.col("cut")).cast("int")
    true_positives, false_positives = (
        F.sum(is_rejected * F.col(name)) for name in ("n_toxic", "n_clean")
    )
    metrics_df = (
        histogram_df.withColumn("cut", threshold_bins)
        .groupBy("lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(
                2 * true_positives, true_positives + false_positives + F.sum("n_toxic")
            ).alias("f1"),
            F.least(F.sum("n_toxic"), F.sum("n_clean")).alias("n_rarer"),
        )
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    best_thresholds_df = metrics_df.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("own"),
        F.least(F.max("n_rarer") / max(min_labels, 1), F.lit(1.0)).alias("trust"),
    )

    def shrink_towards(prior: Column) -> Column:
        return F.round(prior + F.col("trust") * (F.col("own") - prior), 9)

    is_pooled = F.col("lang").isNull()
    pooled_threshold = F.max(
        F.when(is_pooled, shrink_towards(F.lit(DEFAULT_THRESHOLD)))
    ).over(Window.partitionBy())
    return best_thresholds_df.select(
        "lang", shrink_towards(pooled_threshold).alias("threshold")
    ).filter(~is_pooled)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    digests = (
        blake2b((text.as_py() or "").encode(), digest_size=8).digest() for text in texts
    )
    return np.frombuffer(b"".join(digests), "<i8")


def _score_column(spark: SparkSession, model: TextCnn | _CrossFitResult) -> Column:
    broadcast_model = broadcast_with_code(spark, model)
    return apply_text_udf(lambda texts: broadcast_model.value.score(texts), "double")


def _lang_column(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def _clean_labels(labels: DataFrame) -> DataFrame:
    toxic = (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    valid_df = labels.select(F.col("doc_id").cast("long"), toxic).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], settings: CnnSettings, max_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    examples, labels, n_words = [], [], 0
    for batch in slice_text_batches(batches):
        features, bounds = settings.features(batch["text"])
        for example, label in zip(
            np.split(features, bounds[1:-1]), batch["toxic"].to_pylist()
        ):
            if n_words + len(example) <= max_words:
                examples.append(example.copy())
                labels.append(label)
                n_words += len(example)
    return examples, np.array(labels)
