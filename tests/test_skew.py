"""Tests that skew handling splits hot keys without changing the results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import fleet
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    max_shuffle_rows_per_task,
    collect_rows,
)
from tests.fleet import NOW, make_df
from thermoscope.operators import ordered, saved_selections, skew, throttling
from thermoscope.operators.baselines import compute_clipped_baselines
from thermoscope.operators.ordered import Series, following, previous, running_sum
from thermoscope.operators.regimes import find_regimes
from thermoscope.operators.skew import SkewAwareLookup, SaltingPlan, ensure_parallelism
from thermoscope.operators.timelines import find_anomaly_episodes, find_stuck_runs
from thermoscope.plans import jobs

N_ROWS = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows split in thirds: a null key, one hot key and uniformly distributed keys."""
    key_expr = "CASE WHEN id < 30000 THEN NULL WHEN id < 60000 THEN 'hot' ELSE string(id DIV 10) END"
    return spark.range(N_ROWS).selectExpr(f"{key_expr} AS key", "id")


@pytest.fixture(scope="module")
def crowded_dir(skewed, tmp_path_factory) -> str:
    """Write results skewed toward two sensors, with each temperature repeated for 12 readings."""
    data_dir = tmp_path_factory.mktemp("crowded")
    skewed.selectExpr(
        "coalesce(key, 'busy') AS sensor_id",
        "double(id) AS epoch_s",
        "double(id DIV 12 % 50) AS temperature",
        "id % 1000 < 300 AS is_anomaly",
    ).write.parquet(str(data_dir / "stored_results.parquet"))
    return str(data_dir)


def assert_correct_without_skew(spark, job: str, data_dir: str, monkeypatch) -> None:
    monkeypatch.setattr(ordered, "TASK_ROWS", 3_000)
    result_df = jobs()[job](spark, data_dir)
    assert (
        max_shuffle_rows_per_task(
            spark, lambda: assert_matches_sql(result_df, job, data_dir)
        )
        < 9_000
    )


def max_group_size(df, *group_cols) -> int:
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def test_slicing_and_salting_bound_group_size(skewed):
    assert (
        max_group_size(Series(skewed, ["key"], ["id"]).rows, "key", "slice_no")
        < N_ROWS / 15
    )
    assert max_group_size(Series(skewed, [], ["id"]).rows, "slice_no") < N_ROWS / 15
    assert (
        max_group_size(SaltingPlan(skewed, ["key"]).salt(skewed), "key", "shard_no")
        < N_ROWS / 15
    )


@pytest.mark.parametrize("job", ["stuck_sensor_runs", "anomaly_episodes"])
def test_run_detection_splits_large_table_across_tasks(
    spark, crowded_dir, monkeypatch, job
):
    assert_correct_without_skew(spark, job, crowded_dir, monkeypatch)


@pytest.mark.parametrize("job", ["anomaly_context", "sensor_history"])
def test_running_aggregates_split_large_table_across_tasks(
    spark, crowded_dir, monkeypatch, job
):
    assert_correct_without_skew(spark, job, crowded_dir, monkeypatch)


def test_equal_floating_point_keys_stay_colocated_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 100)
    edge_case_keys = (
        "array(0D, double('-0.0'), double('NaN'), -double('NaN'), NULL, NULL)"
    )
    key_expr = f"if(id < 6, get({edge_case_keys}, int(id)), id DIV 2) AS key"
    numbered_df = Series(
        spark.range(3_000).selectExpr(key_expr, "id"), ["key"], ["id"]
    ).numbered("seq_no")

    def assert_row_numbers() -> None:
        assert_rows_equal(
            numbered_df.select("id", "seq_no"), [(i, i % 2 + 1) for i in range(3_000)]
        )

    assert max_shuffle_rows_per_task(spark, assert_row_numbers) < 300


def test_table_at_twice_min_split_size_is_not_split(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", N_ROWS // 2)
    series = Series(skewed, [], ["id"])
    assert not series.has_cuts and not SaltingPlan(skewed, ["key"]).has_heavy_keys
    assert series.numbered("seq_no").filter("seq_no = id + 1").count() == N_ROWS


def test_repartitions_only_sources_with_few_partitions(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 16)

    def count_output_partitions(n_partitions: int) -> int:
        df = ensure_parallelism(spark.range(0, 1_000, 1, n_partitions), ["id"])
        return df.select(F.spark_partition_id()).distinct().count()

    assert [count_output_partitions(n) for n in (1, 3, 5, 20)] == [8, 16, 5, 20]


@pytest.mark.parametrize("tasks", [8, 500])
def test_running_aggregates_span_slices_in_both_directions(skewed, monkeypatch, tasks):
    monkeypatch.setattr(skew, "task_count", lambda _: tasks)
    marker_col = F.when(F.col("id").isin(5, 29_000, 45_000), F.col("id"))
    result_df = Series(skewed, ["key"], ["id"]).accumulate(
        from_start=running_sum(F.lit(1)),
        from_end=running_sum(F.lit(1), backward=True),
        before=previous(marker_col),
        after=following(marker_col),
    )
    expected = []
    for i in range(N_ROWS):
        group_size = 30_000 if i < 60_000 else 10
        markers = [
            marker
            for marker in (5, 29_000, 45_000)
            if marker // group_size == i // group_size
        ]
        prev_marker = max((marker for marker in markers if marker < i), default=None)
        next_marker = min((marker for marker in markers if marker > i), default=None)
        expected.append(
            (
                i,
                i % group_size + 1,
                group_size - i % group_size,
                prev_marker,
                next_marker,
            )
        )
    assert_rows_equal(result_df.drop("key", "slice_no"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_standard_join(
    spark, skewed, monkeypatch, how
):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('6000', 3), ('absent', 4) AS t(key, n)"
    )
    assert SkewAwareLookup(lookup_df, ["key"]).is_small
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    lookup = SkewAwareLookup(lookup_df, ["key"])
    assert not lookup.is_small
    assert_rows_equal(
        lookup.join(skewed, how), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize(
    "job",
    [
        "read_message_stream",
        "refresh_hourly_rollup",
        "saved_filter_summaries",
        "stream_baseline_deviation",
    ],
)
def test_jobs_match_sql_with_broadcast_disabled(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert_matches_sql(jobs()[job](spark, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize(
    "job, table",
    [
        ("stream_throttled_alerts", "stored_results"),
        ("stream_window_stats", "sensor_messages"),
    ],
)
def test_second_batch_joins_history_with_broadcast_disabled(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    rows = fleet.make_edge_case_tables()[table]
    data_dir = fleet.write_tables(tmp_path, fleet.make_catalog_tables())
    for batch_rows in (rows[::2], rows[1::2]):
        fleet.write_tables(tmp_path, {table: batch_rows})
        assert_matches_sql(
            jobs()[job](spark, data_dir, str(tmp_path / "job")), job, data_dir
        )


def test_saved_selections_match_sql_when_bounds_exceed_rounding_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(saved_selections, "MAX_ROUNDING_ENDS", 3)
    job = "saved_filter_summaries"
    assert_matches_sql(jobs()[job](spark, awkward_dir), job, awkward_dir)


def test_single_run_can_span_all_slices(spark):
    stuck_sensor_df = spark.range(20_000).selectExpr(
        "'a' AS sensor_id",
        "id * 300D AS epoch_s",
        "85D AS temperature",
        "true AS is_anomaly",
    )
    assert collect_rows(find_anomaly_episodes(stuck_sensor_df)) == [
        ("a", 0, 19_999 * 300, 20_000, 85)
    ]
    assert collect_rows(find_stuck_runs(stuck_sensor_df)) == [
        ("a", 0, 19_999 * 300, 85, 20_000, 20_000)
    ]


@pytest.mark.parametrize("longest_pause", [0.5, 12, 900])
def test_throttling_is_exact_with_few_candidate_entry_points_per_slice(
    spark, monkeypatch, longest_pause
):
    monkeypatch.setattr(throttling, "WAYS_AROUND_GUESS", 8)
    rng = random.Random(6)
    timestamps = list(
        accumulate(
            (rng.uniform(0.01, longest_pause) for _ in range(9_000)), initial=NOW
        )
    )
    expected_alerts = []
    for timestamp in timestamps:
        if not expected_alerts or timestamp >= expected_alerts[-1][1] + 600:
            expected_alerts.append(["a", timestamp, 50.0, 0])
        else:
            expected_alerts[-1][3] += 1
    anomalies_df = make_df(
        spark, "sensor_readings", [("a", timestamp, 50.0) for timestamp in timestamps]
    )
    assert_rows_equal(throttling.throttle(anomalies_df), map(tuple, expected_alerts))


def test_clipping_converges_independently_for_high_volume_sensors(spark):
    rows = [
        (f"needs_{n_iterations}", float(i), value, False)
        for n_iterations in (0, 3, 12)
        for i, value in enumerate(
            [20.0, 21.0] * 500 + [30.0**k for k in range(2, n_iterations + 2)]
        )
    ]
    baselines_df = compute_clipped_baselines(make_df(spark, "stored_results", rows))
    assert_rows_equal(
        baselines_df.select("sensor_id", "n_readings", "n_kept", "n_rounds"),
        [
            ("needs_0", 1000, 1000, 0),
            ("needs_3", 1003, 1000, 3),
            ("needs_12", 1012, 1002, 10),
        ],
    )


def test_regimes_are_exact_with_dense_values_near_cluster_boundaries(spark):
    rng = np.random.default_rng(8)
    values = np.concatenate(
        [rng.normal(30, 9, 60_000), rng.normal(20, 1e-9, 9_000), [20.0] * 900]
    )
    centroids = np.array([10.0, 30.0, 55.0])
    for _ in range(20):
        assignments = abs(values[:, None] - centroids).argmin(axis=1)
        clusters = [values[assignments == regime] for regime in range(3)]
        centroids = np.array([cluster.mean() for cluster in clusters])
    assert_rows_equal(
        find_regimes(make_df(spark, "normal_samples", list(enumerate(values)))),
        [
            (i + 1, cluster.mean(), len(cluster), cluster.min(), cluster.max())
            for i, cluster in enumerate(clusters)
        ],
    )
