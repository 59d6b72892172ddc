"""Helpers for comparing Spark results with DuckDB results or a test's expected rows."""

import datetime
import json
import math
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import plain_forest
from thermoscope.plans.sql import load_statements
from thermoscope.sources.inputs import TABLE_SCHEMAS, table_path
from thermoscope.workspace import new_work_folder

# Computed doubles may differ in their last digits. Every other column must match exactly.
APPROX_COLUMNS = {
    "anomaly_rate",
    "centre",
    "deviation",
    "distance",
    "learned_cut",
    "mean_temperature",
    "new_cut",
    "roc_auc",
    "score",
    "score_cut",
    "slope_per_day",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(table_path(str(data_dir), table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows the action's tasks read from files and caches, using a dedicated event log."""
    counts = re.findall(
        r'"Input Metrics":{[^}]*"Records Read":(\d+)', _capture_event_log(spark, action)
    )
    return sum(map(int, counts))


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written by the action's tasks."""
    return sum(
        map(
            int,
            re.findall(
                r'"Shuffle Records Written":(\d+)', _capture_event_log(spark, action)
            ),
        )
    )


def max_shuffle_rows_per_task(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum number of shuffle records read by any one of the action's tasks."""
    events = map(json.loads, _capture_event_log(spark, action).splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def _capture_event_log(spark: SparkSession, action: Callable[[], object]) -> str:
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(new_work_folder(spark, "log"))
    log_dir.mkdir()
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", attempt_id, log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return (log_dir / "log").read_text()


def epoch_to_utc(epoch_s: float) -> datetime.datetime:
    """Convert epoch seconds to a naive UTC datetime, as returned by ``collect_rows``."""
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=epoch_s)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and treating NaNs as equal."""
    approx_columns = APPROX_COLUMNS | (
        {"temperature"} if "interpolated" in actual.columns else set()
    )
    approx_mask = [name in approx_columns for name in actual.columns]

    def sort_key(row: tuple) -> list:
        cells = sorted(zip(approx_mask, row), key=lambda cell: cell[0])
        return [(0,) if v is None else (2,) if v != v else (1, v) for _, v in cells]

    def values_match(left, right, is_approx: bool) -> bool:
        if left == right or (left != left and right != right):
            return True
        if not is_approx or left is None or right is None:
            return False
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right, approx_mask)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: DataFrame, job: str, data_dir: str) -> None:
    """Assert that the result matches the job's SQL statement run in DuckDB on the same tables."""
    expected = connect_duckdb(data_dir).sql(load_statements()[job]).to_arrow_table()
    assert actual.columns == expected.column_names, (
        actual.columns,
        expected.column_names,
    )
    assert_rows_equal(actual, collect_rows(expected))


def assert_matches_reference_forest(scored) -> None:
    """Assert that scores are close to the reference forest's, thresholded at their 90th percentile."""
    expected_scores = plain_forest.estimate_expected_scores(
        scored.temperature, scored.temperature
    )
    assert np.mean(abs(scored.score - expected_scores) < 0.05) >= 0.99
    assert scored.groupby("temperature").score.nunique().max() == 1
    assert list(scored.score_cut.unique()) == [
        pytest.approx(np.quantile(scored.score, 0.9), 1e-12)
    ]
    assert (scored.is_anomaly == (scored.score > scored.score_cut)).all()
