"""Tests for the keyed results table and its selection filters."""

import pytest

from tests import fleet
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    epoch_to_utc,
)
from tests.fleet import NAN, NOW, make_df
from thermoscope.model.store import load_detector
from thermoscope.operators.selection import Selection
from thermoscope.plans import storage
from thermoscope.schemas import RESULT_COLUMNS
from thermoscope.sources.inputs import read_table
from thermoscope.sources.results import ResultsTable, get_write_quarantine_table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workflows.hourly import HourlySummary
from thermoscope.workflows.maintenance import apply_writes, rescore
from thermoscope.workflows.serving import refresh_dashboard, write_anomaly_report

# Write ID, sensor ID, age in seconds, temperature and anomaly flag. Write 10 replaces write 9.
HISTORY = [
    (1, "sensor_1", 3_600, 30.0, False),
    (2, "sensor_1", 3_600.5, 30.5, False),
    (3, "sensor_1", 86_400, 20.0, True),
    (4, "sensor_2", 604_800, 19.5, True),
    (5, "sensor_2", 2_592_000, 40.0, True),
    (6, "sensor_10", 2_592_001, 55.0, True),
    (7, "sensor_10", -60, 25.0, False),
    (8, "sensor_2", 10, None, False),
    (9, "sensor_1", 30, 58.0, True),
    (10, "sensor_1", 30, 26.0, False),
    (11, "sensor_2", -999 * NOW, NAN, False),
]
WRITES = [
    (i, 0, sensor, NOW - age, value, flag) for i, sensor, age, value, flag in HISTORY
]
ALL_WRITE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 11]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    results = ResultsTable(spark, str(tmp_path_factory.mktemp("results")))
    for out_of_order_batch in (WRITES[9:], WRITES[:9]):
        results.append(make_df(spark, "result_writes", out_of_order_batch))
    return results


@pytest.mark.parametrize(
    "choices, writes",
    [
        ({}, ALL_WRITE_IDS),
        ({"sensor_ids": []}, ALL_WRITE_IDS),
        ({"sensor_ids": ["All", "sensor_1"]}, ALL_WRITE_IDS),
        (
            {"sensor_ids": ["sensor_2", "sensor_2", "unknown", "sensor_1 "]},
            [4, 5, 8, 11],
        ),
        ({"time_range": "Last Hour"}, [1, 7, 8, 10, 11]),
        ({"time_range": "Last 24 Hours"}, [1, 2, 3, 7, 8, 10, 11]),
        ({"time_range": "Last 7 Days"}, [1, 2, 3, 4, 7, 8, 10, 11]),
        ({"time_range": "Last 30 Days"}, [1, 2, 3, 4, 5, 7, 8, 10, 11]),
        ({"temp_filter": "Above 30°C"}, [2, 5, 6]),
        ({"temp_filter": "Below 20°C"}, [4]),
        ({"temp_filter": "Custom Range"}, [1, 2, 3, 5, 7, 10]),
        ({"temp_filter": "Custom Range", "temp_min": 40, "temp_max": 20}, []),
        ({"temp_filter": "Custom Range", "temp_max": NAN}, []),
        ({"temp_filter": "Custom Range", "temp_max": None}, ALL_WRITE_IDS),
        ({"anomaly_filter": "Anomalies Only"}, [3, 4, 5, 6]),
        ({"anomaly_filter": "Normal Only"}, [1, 2, 7, 8, 10, 11]),
    ],
)
def test_selection_uses_only_latest_write_per_key(table, choices, writes):
    filtered_df = Selection(**{"time_range": "All Time"} | choices).apply(
        table.read(), NOW
    )
    assert (
        sorted(row.position for row in filtered_df.select("position").collect())
        == writes
    )


@pytest.mark.parametrize("choice", ["time_range", "temp_filter", "anomaly_filter"])
def test_unknown_filter_values_are_rejected(choice):
    with pytest.raises(ValueError, match="Unknown .* 'last hour'"):
        Selection(**{choice: "last hour"})


def test_dashboard_returns_all_four_tables(table, tmp_path):
    selection = Selection("Last 24 Hours", ["sensor_1"], "Custom Range", 20, 30)
    page = refresh_dashboard(table, str(tmp_path), selection, NOW)
    assert collect_rows(page.summary) == [
        (3, 1, epoch_to_utc(NOW - 86_400), epoch_to_utc(NOW - 30), 3)
    ]
    assert_rows_equal(
        page.temperature_series.select("is_anomaly", "seq_no", "temperature"),
        [(False, 1, 30.0), (False, 2, 26.0), (True, 1, 20.0)],
    )
    assert_rows_equal(
        page.anomaly_series, [(1, epoch_to_utc(NOW - 86_400), 20.0, "sensor_1")]
    )
    assert_rows_equal(
        page.sensors, [("sensor_1", 1), ("sensor_10", 2), ("sensor_2", 3)]
    )


def test_report_is_written_as_text(spark, table, tmp_path):
    anomalies_df = write_anomaly_report(table, str(tmp_path))
    report_df = spark.read.text(VersionedFolder(spark, str(tmp_path)).latest())
    assert_rows_equal(report_df, collect_rows(anomalies_df.select("report_line")))
    expected_line = (
        "Anomaly: sensor_id=sensor_1, temp=20.000000, time=1706572800.000000"
    )
    assert len(collect_rows(report_df)) == 4 and (expected_line,) in collect_rows(
        report_df
    )


def test_report_creates_missing_table(spark, tmp_path):
    table = ResultsTable(spark, str(tmp_path / "it's new" / "results"), "fresh.results")
    assert write_anomaly_report(table, str(tmp_path / "report")).isEmpty()
    table.ensure()
    assert spark.table("fresh.results").columns[:4] == list(RESULT_COLUMNS)


def test_ensure_registers_existing_data_and_rejects_location_conflict(
    spark, table, tmp_path
):
    registered = ResultsTable(spark, table.location, "adopted.results")
    registered.ensure()
    assert registered.read().count() == len(ALL_WRITE_IDS)
    assert_rows_equal(
        spark.table("adopted.results_current"), collect_rows(table.read())
    )
    with pytest.raises(ValueError, match="lies at"):
        ResultsTable(spark, str(tmp_path), "adopted.results").ensure()


def test_compaction_preserves_results_and_write_precedence(spark, table, tmp_path):
    compacted = ResultsTable(spark, str(tmp_path))
    table.compact_into(compacted)
    assert_rows_equal(compacted.scan(), collect_rows(table.read()))
    compacted.append(make_df(spark, "result_writes", WRITES[:9]))
    assert_rows_equal(compacted.read(), collect_rows(table.read()))


def test_apply_writes_is_idempotent_for_table_and_quarantine(spark, tmp_path):
    table = ResultsTable(spark, str(tmp_path / "results"))
    quarantine_dir = str(tmp_path / "rejects")
    writes_df = make_df(spark, "result_writes", [*WRITES, (12, 0, "", NOW, 1.0, False)])
    for _ in range(2):
        apply_writes(table, writes_df, quarantine_dir)
        assert_rows_equal(
            table.read().select("position"),
            [(write_id,) for write_id in ALL_WRITE_IDS[:-1]],
        )
        rejected_df = (
            get_write_quarantine_table(spark, quarantine_dir)
            .read()
            .select("write_id", "reject_reason")
        )
        assert_rows_equal(rejected_df, [(11, "bad_timestamp"), (12, "missing_sensor")])


def test_incremental_and_repeated_refreshes_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    stored_df = read_table(spark, awkward_dir, "stored_results")
    writes_df = read_table(spark, awkward_dir, "result_writes")
    summary = HourlySummary(spark, str(tmp_path))
    summary.build(stored_df)
    for available_writes_df in (
        writes_df.filter("write_id < 500"),
        writes_df,
        writes_df,
    ):
        summary.refresh(stored_df, available_writes_df)
    assert_matches_sql(summary.read(), "refresh_hourly_rollup", awkward_dir)


def test_rerun_replaces_output_and_keeps_previous_version_readable(spark, tmp_path):
    outputs = []
    for writes in (WRITES[8:9], WRITES[9:10]):
        data_dir = fleet.write_tables(tmp_path, {"result_writes": writes})
        outputs.append(storage.latest_per_key(spark, data_dir, str(tmp_path / "out")))
    outputs.append(
        VersionedFolder(spark, str(tmp_path / "out")).read("write_id BIGINT")
    )
    assert [collect_rows(df.select("write_id")) for df in outputs] == [
        [(9,)],
        [(10,)],
        [(10,)],
    ]


def test_rescoring_is_idempotent(spark, awkward_dir, tmp_path):
    detector = load_detector(spark, awkward_dir, "candidate")
    stored_df = read_table(spark, awkward_dir, "stored_results")
    rescored_twice_df = rescore(
        rescore(stored_df, detector, str(tmp_path)), detector, str(tmp_path)
    )
    assert (
        rescored_twice_df.filter("was_anomaly = is_anomaly").count()
        == stored_df.count()
    )
