"""End-to-end tests for the CLI, from training to reporting."""

import re
import time

import pytest

from tests.fleet import NOW, make_message, make_step_detector, write_tables
from thermoscope.cli import main
from thermoscope.model.store import load_detector, save_detector
from thermoscope.sources.inputs import read_table, table_path
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.versions import VersionedFolder


def test_runbook_end_to_end(spark, awkward_dir, tmp_path, capsys):
    def make_path_args(*names):
        return [arg for name in names for arg in (f"--{name}", str(tmp_path / name))]

    inputs = ("normal_samples", "hot_samples", "sensor_readings")
    normal_path, hot_path, readings_path = (
        table_path(awkward_dir, name) for name in inputs
    )
    main(
        [
            "train",
            "--normal",
            normal_path,
            "--hot",
            hot_path,
            "--n-trees",
            "20",
            *make_path_args("model"),
        ]
    )
    main(["publish", "--readings", readings_path, *make_path_args("log")])
    main(
        ["score", *make_path_args("log", "model", "results", "quarantine", "progress")]
    )
    assert "Read 3000 messages" in capsys.readouterr().out

    main(["compact", *make_path_args("results", "into")])
    results = ResultsTable(spark, str(tmp_path / "into")).scan()
    outputs = VersionedFolder(spark, str(tmp_path / "output"))

    main(
        [
            "dashboard",
            *make_path_args("results", "output"),
            "--time-range",
            "Last Hour",
            "--now",
            str(NOW),
        ]
    )
    summary = spark.read.parquet(f"{outputs.latest()}/summary").first()
    assert summary.n_readings == results.filter(f"epoch_s >= {NOW - 3600}").count() > 0

    main(["report", *make_path_args("results", "output")])
    assert (
        spark.read.text(outputs.latest()).count()
        == results.filter("is_anomaly").count()
        > 0
    )


def test_sensor_models_recovery_and_promotion(spark, export_dir, tmp_path, capsys):
    def make_path_args(*names):
        return [arg for name in names for arg in (f"--{name}", str(tmp_path / name))]

    results = ResultsTable(spark, str(tmp_path / "results"))
    results.append(read_table(spark, export_dir, "stored_results"))
    save_detector(
        spark, make_step_detector([], [0.1], "blind"), str(tmp_path / "model")
    )
    labels_path = table_path(export_dir, "labeled_readings")
    log_path = table_path(export_dir, "sensor_messages")

    # The catalog's candidate has many false positives, but outperforms a model that flags nothing.
    for candidate_name, expected_name in [
        ("candidate",) * 2,
        ("current",) * 2,
        ("candidate", "current"),
    ]:
        candidate_args = ["--candidate", export_dir, "--detector", candidate_name]
        main(
            [
                "promote",
                *make_path_args("model"),
                *candidate_args,
                "--labels",
                labels_path,
            ]
        )
        assert load_detector(spark, str(tmp_path / "model")).name == expected_name
    main(
        [
            "train-sensors",
            *make_path_args("results"),
            "--model",
            str(tmp_path / "sensor-models"),
        ]
    )
    scoring_args = make_path_args("model", "sensor-models", "results", "quarantine")
    main(["score", "--log", log_path, *scoring_args, *make_path_args("progress")])
    main(["recover", *scoring_args])
    assert re.search(r"Recovered [1-9]\d* readings", capsys.readouterr().out)
    detector_names = {
        row.detector for row in results.read().select("detector").distinct().collect()
    }
    assert {"current", "sensor_1"} <= detector_names and "blind" not in detector_names


def test_lists_and_runs_built_in_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert "time_range_summaries" in capsys.readouterr().out
    main(["jobs", "recover_quarantined"])
    assert "reject_reason" in capsys.readouterr().out
    main(
        [
            "run",
            "time_range_summaries",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_run_defaults_to_current_time_and_accepts_supported_filters(
    spark, tmp_path, capsys
):
    rows = [
        ("a", time.time(), 25.0, False),
        ("b", time.time(), 35.0, True),
        ("b", NOW, 35.0, True),
    ]
    data_args = ["--data", write_tables(tmp_path, {"stored_results": rows})]
    args_by_row_count = {
        2: ["filter_time_range"],
        3: ["filter_time_range", "--time-range", "Last Hour", "--now", str(NOW)],
        1: ["query_results", "--sensor", "b", "--temp-filter", "Above 30°C"],
    }
    for n_rows, job_args in args_by_row_count.items():
        main(["run", *job_args, *data_args, "--output", f"{tmp_path}/{n_rows}"])
        assert spark.read.parquet(f"{tmp_path}/{n_rows}").count() == n_rows
    with pytest.raises(SystemExit, match="1"):
        main(["run", "filter_above", *data_args, "--sensor", "b"])
    assert "takes no sensor ids" in capsys.readouterr().err


def test_score_from_latest_offset_then_catch_up_and_archive(spark, tmp_path, capsys):
    def make_path_args(*names):
        return [arg for name in names for arg in (f"--{name}", str(tmp_path / name))]

    messages = [make_message(offset, NOW, ("a", offset, 25.0)) for offset in range(3)]
    data_dir = write_tables(tmp_path, {"sensor_messages": messages})
    log_args = ["--log", table_path(data_dir, "sensor_messages")]
    save_detector(spark, make_step_detector([40], [0.1, 0.9]), str(tmp_path / "model"))
    main(
        [
            "score",
            "--latest",
            *log_args,
            *make_path_args("model", "results", "quarantine", "progress"),
        ]
    )
    main(
        [
            "catch-up",
            *log_args,
            *make_path_args("model", "results", "quarantine", "progress"),
        ]
    )
    assert re.search(
        "Read 0 messages.*\nCaught up on 3 messages", capsys.readouterr().out
    )
    main(
        [
            "archive",
            *log_args,
            *make_path_args("archive"),
            "--progress",
            str(tmp_path / "archived"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 3


def test_missing_model_exits_with_clear_error(spark, tmp_path, capsys):
    path_args = [
        f"--{name}={tmp_path}" for name in ("log", "model", "results", "quarantine")
    ]
    with pytest.raises(SystemExit, match="1"):
        main(["score", *path_args, f"--progress={tmp_path}"])
    assert "Train one first" in capsys.readouterr().err


def test_missing_table_exits_with_clear_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "filter_above", "--data", str(tmp_path)])
    assert "stored_results.parquet" in capsys.readouterr().err
