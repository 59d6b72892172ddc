"""Tests for the CNN toxicity classifier and threshold calibration. The insults are synthetic."""

import pickle
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, read_stored_rows
from thermoscope.llm import jobs, toxicity
from thermoscope.llm.text_cnn import CnnSettings, TextCnn
from thermoscope.llm.toxicity import (
    ToxicityFilter,
    SamplingSettings,
    calibrate_thresholds,
)

SMALL_CNN_SETTINGS = CnnSettings(hash_bits=14)


def fit_cnn(
    texts: list[str], labels: list[int], settings: CnnSettings = SMALL_CNN_SETTINGS
):
    features, bounds = settings.features(pa.array(texts))
    examples = np.split(features, bounds[1:-1])
    return TextCnn(settings).fit(examples, np.array(labels)), examples


def make_labels_df(spark, rows: list[tuple]):
    columns = {"doc_id": [row[0] for row in rows], "toxic": [row[1] for row in rows]}
    return spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, "int64")))
    )


def make_rows_with_insults(n_rows: int) -> list[tuple]:
    rng = random.Random(1)
    insults = [
        rng.choice(["Grumbleworm!", "dunderfluff,"]) * (i % 4 == 0)
        for i in range(n_rows)
    ]
    return [
        (i, f"{random_text(rng, 20)} {word} {random_text(rng, 20)}")
        for i, word in enumerate(insults)
    ]


def test_gradients_match_finite_differences():
    texts = ["a b c d", "b e", "f g a c c"]
    labels = np.array([1, 0, 1])
    model, examples = fit_cnn(
        texts, labels, CnnSettings(hash_bits=6, epochs=1, min_steps=0)
    )
    param_names = ["embeddings", "filters", "filter_bias", "weights", "bias"]
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(float))
    model.embeddings[1:] = np.random.default_rng(0).normal(
        size=model.embeddings[1:].shape
    )

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.score(pa.array(texts)))).sum()

    for name, (rows, gradient) in zip(param_names, model.gradients(examples, labels)):
        loss_before = compute_loss()
        step = 1e-6 * np.sign(gradient)
        getattr(model, name)[rows] += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * step), rel=1e-2
        )


def test_wider_filters_learn_word_order():
    rng = random.Random(2)
    phrases = ["hound mangy", "mangy hound"]
    labels = [i % 2 for i in range(1_200)]
    texts = [
        f"{random_text(rng, 3, 20)} {phrases[label]} {random_text(rng, 3, 20)}"
        for label in labels
    ]
    model, _ = fit_cnn(texts[:1_000], labels[:1_000])
    assert (
        np.mean((model.score(pa.array(texts[1_000:])) >= 0.5) == labels[1_000:]) > 0.95
    )


def test_filter_handles_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    rows = [
        *make_rows_with_insults(400),
        (5_000, "w1 w2 " * 60_000 + "grumbleworm"),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [
        *((i, int(i % 4 == 0)) for i in range(300)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(spark, label_rows)
    trained_filter = ToxicityFilter.train(
        docs, labels, SamplingSettings(max_clean=150), SMALL_CNN_SETTINGS
    )
    filtered_df = trained_filter.drop_toxic(docs)
    model = trained_filter.model
    assert filtered_df.dtypes == docs.dtypes
    clean_rows = [row for row in rows[:400] if row[0] % 4] + EDGE_CASE_ROWS
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    single_scores, batch_scores = (
        model.score(pa.array([*other_texts, rows[8][1]]))
        for other_texts in ([], ["x", None])
    )
    assert single_scores[0] == batch_scores[-1]


def test_per_language_thresholds_separate_labels(spark):
    scores_by_lang = {
        "low": (0.05, 0.305),
        "high": (0.795, 1.0),
        "usual": (0.1, 0.9),
        None: (0.7, 0.9),
    }
    rows = [
        (lang, pair[label], label)
        for lang, pair in scores_by_lang.items()
        for label in (0, 1)
    ] * 3
    rows += [("rare", 0.1, 1), ("rare", 0.0, 0)]
    langs, scores, labels = zip(*rows)
    scores_df = spark.createDataFrame(
        pa.table({"lang": langs, "score": scores, "toxic": labels})
    )
    thresholds = dict(calibrate_thresholds(scores_df, min_labels=3).collect())
    shrunk_threshold = pytest.approx(0.1 / 3 + 0.8 * 2 / 3)
    assert thresholds == {
        "low": 0.3,
        "high": 0.8,
        "usual": 0.5,
        "rare": shrunk_threshold,
    }

    # An untrained model gives every text a score of 0.5.
    untrained_filter = ToxicityFilter(TextCnn(SMALL_CNN_SETTINGS), thresholds)
    docs = documents(
        spark, [(i, "text", lang) for i, lang in enumerate(scores_by_lang)], "lang"
    )
    predictions = sorted(
        row[:1] + row[2:] for row in untrained_filter.judge(docs).collect()
    )
    assert predictions == [
        (0, 0.3, True),
        (1, 0.8, False),
        (2, 0.5, True),
        (3, 0.5, True),
    ]
    assert [row.lang for row in untrained_filter.drop_toxic(docs).collect()] == ["high"]


def test_calibration_uses_out_of_sample_scores_for_all_labels(spark, monkeypatch):
    scores = []

    def calibrate_spy(scores_df):
        scores.extend(scores_df.collect())
        return calibrate_thresholds(scores_df)

    monkeypatch.setattr(toxicity, "calibrate_thresholds", calibrate_spy)
    rng = random.Random(3)
    rows = [(i, random_text(rng, 30), "en" if i > 5 else "fr") for i in range(200)]
    # The labels are independent of the texts, so high accuracy would indicate label leakage.
    labels = make_labels_df(spark, [(i, i % 2) for i in range(200)])
    trained_filter = ToxicityFilter.train(
        documents(spark, rows, "lang"), labels, settings=SMALL_CNN_SETTINGS
    )
    assert len(scores) == 200 and set(trained_filter.thresholds) == {"en", "fr"}
    assert np.mean([(row.score >= 0.5) == row.toxic for row in scores]) < 0.65


def test_pickled_model_is_small_and_preserves_scores():
    texts = [text for _, text in make_rows_with_insults(100)]
    model, _ = fit_cnn(texts, [int(i % 4 == 0) for i in range(100)], CnnSettings())
    serialized = pickle.dumps(model)
    assert len(serialized) < model.embeddings.nbytes / 20
    assert (
        pickle.loads(serialized).score(pa.array(texts)) == model.score(pa.array(texts))
    ).all()


def test_load_restores_latest_filter_with_settings_and_thresholds(spark, tmp_path):
    texts = [text for _, text in make_rows_with_insults(100)]
    path = str(tmp_path / "filter")
    with pytest.raises(FileNotFoundError):
        ToxicityFilter.load(spark, path)
    model, _ = fit_cnn(texts, [int(i % 4 == 0) for i in range(100)])
    ToxicityFilter(TextCnn(SMALL_CNN_SETTINGS), {}).save(spark, path)
    ToxicityFilter(model, {"en": 0.37}).save(spark, path)
    loaded = ToxicityFilter.load(spark, path)
    assert (loaded.model.settings, loaded.thresholds) == (
        SMALL_CNN_SETTINGS,
        {"en": 0.37},
    )
    assert (loaded.model.score(pa.array(texts)) == model.score(pa.array(texts))).all()


def test_scores_are_independent_of_held_out_labels_and_language(spark, tmp_path):
    ids, texts = zip(*make_rows_with_insults(200))
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in ids]
    results = []
    for lang, is_flipped in [("en", False), ("fr", True)]:
        labels = [
            int((i % 4 == 0) != (is_flipped and is_held_out))
            for i, is_held_out in zip(ids, held_out)
        ]
        (data_dir := tmp_path / lang).mkdir()
        docs = pa.table({"doc_id": ids, "text": texts, "lang": [lang] * len(ids)})
        pq.write_table(docs, data_dir / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": ids, "toxic": labels}), data_dir / "labels.parquet"
        )
        results.append(sorted(jobs.toxicity_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1]
    assert [row.held_out for row in results[0]] == held_out


def test_held_out_f1_score_on_largest_export(spark, export_dir):
    data_dir = str(Path(export_dir).with_name("sf0.1"))
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    scored_rows = jobs.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.88
    )


def test_filter_without_labels_rejects_nothing_and_handles_empty_input(spark):
    empty_labels = make_labels_df(spark, [])
    untrained_filter = ToxicityFilter.train(
        documents(spark, EDGE_CASE_ROWS), empty_labels, settings=SMALL_CNN_SETTINGS
    )
    predictions = untrained_filter.judge(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and not any(
        row.rejected for row in predictions
    )
    assert untrained_filter.judge(documents(spark, [])).isEmpty()
