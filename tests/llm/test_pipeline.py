"""Tests for the five pipeline stages and the CLI. The insult and the secret are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text
from tests.llm.test_tokens import reference_token_ids
from tests.test_workspace import list_intermediate_paths
from thermoscope.llm.__main__ import main


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(
        rows: list[tuple], labels: dict[int, int], benchmark_texts: list[str]
    ) -> str:
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        tables = {
            "labels": {
                "doc_id": pa.array(labels.keys(), "int64"),
                "toxic": pa.array(labels.values(), "int8"),
            },
            "benchmark": {
                "item_id": pa.array(range(len(benchmark_texts)), "int64"),
                "text": pa.array(benchmark_texts, "string"),
            },
        }
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    labelled_rows = [
        (i, random_text(rng, 40) + " grumbleworm" * (i % 4 == 0)) for i in range(200)
    ]
    duplicate_row = (300, labelled_rows[1][1].upper())
    contaminated_row = (301, f"{random_text(rng, 50)} {benchmark_text}")
    secret_row = (302, "its password: madeup123 stays out")
    rows = [
        *labelled_rows,
        duplicate_row,
        contaminated_row,
        secret_row,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(
        rows, {i: int(i % 4 == 0) for i in range(200)}, [benchmark_text]
    )
    paths_before = list_intermediate_paths(spark)
    packed_rows = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "stages")
    ).collect()
    assert list_intermediate_paths(spark) == paths_before

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs[:4])
    stage_rows = [
        Counter(rows),
        *(Counter(row[:2] for row in df.collect()) for df in stage_dfs[:4]),
    ]
    assert [before - after for before, after in zip(stage_rows, stage_rows[1:])] == [
        Counter(labelled_rows[::4]),
        Counter(
            [duplicate_row, *EDGE_CASE_ROWS[1:3], *EDGE_CASE_ROWS[6:8], (None, None)]
        ),
        Counter([contaminated_row]),
        Counter([secret_row]),
    ]
    assert stage_rows[4] - stage_rows[3] == Counter(
        [(302, "its password: <REDACTED> stays out")]
    )
    expected = Counter(
        (doc_id, len(reference_token_ids(text, 0))) for doc_id, text in stage_rows[4]
    )
    assert Counter((row.doc_id, row.length) for row in packed_rows) == expected


def test_empty_tables_pass_through_every_stage(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], {}, [])).isEmpty()


def test_job_runs_from_cli(spark, tmp_path):
    rows = [
        (1, "Released under the MIT License.", "a", "LICENSE"),
        (2, "", "a", "src/x.py"),
    ]
    documents(spark, rows, "repo", "path").write.parquet(
        str(tmp_path / "files.parquet")
    )
    main(["file_licenses", "--data", str(tmp_path), "--output", str(tmp_path / "out")])
    assert [row.license for row in spark.read.parquet(f"{tmp_path}/out").collect()] == [
        "MIT"
    ] * 2
