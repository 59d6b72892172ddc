"""Tests that dashboard refreshes skip irrelevant rows without changing the results."""

import pytest

from tests.compare import (
    assert_rows_equal,
    collect_rows,
    count_scanned_rows,
    epoch_to_utc,
)
from tests.fleet import NAN, NOW, make_df
from thermoscope.operators.selection import ALL_TIME, Selection
from thermoscope.schemas import RESULT_COLUMNS
from thermoscope.sources.results import ResultsTable
from thermoscope.workflows.serving import refresh_dashboard, refresh_dashboards

N_ROWS = 20_000
ALL_RESULTS = Selection(ALL_TIME)
ANOMALIES_ONLY = Selection(ALL_TIME, anomaly_filter="Anomalies Only")


@pytest.fixture
def table(spark, tmp_path) -> ResultsTable:
    return ResultsTable(spark, str(tmp_path / "results"))


@pytest.fixture
def corrected(spark, table) -> ResultsTable:
    """Return a table loaded with one day of results, plus an update to its first row."""
    rows = [(f"s{i % 20}", NOW + i, 25.0, i % 101 == 0) for i in range(N_ROWS)]
    table.load(make_df(spark, "stored_results", rows))
    table.append(make_df(spark, "result_writes", [(1, 0, "s0", NOW, 26.0, False)]))
    return table


def test_loaded_table_is_scanned_once_after_correction(spark, corrected):
    assert (
        count_scanned_rows(spark, lambda: collect_rows(corrected.read())) < 1.1 * N_ROWS
    )


@pytest.mark.parametrize(
    "narrow", [ANOMALIES_ONLY, Selection(ALL_TIME, ["s7"])], ids=["flag", "sensor"]
)
def test_adding_filtered_page_costs_less_than_full_scan(
    spark, corrected, tmp_path, narrow
):
    def measure_scan_cost(**selections: Selection) -> int:
        output_dir = str(tmp_path / "dashboard")
        return count_scanned_rows(
            spark, lambda: refresh_dashboards(corrected, output_dir, selections, NOW)
        )

    assert (
        measure_scan_cost(wide=ALL_RESULTS, narrow=narrow)
        - measure_scan_cost(wide=ALL_RESULTS)
        < N_ROWS
    )


@pytest.mark.parametrize("arrival, winner", [(5, 20.0), (None, 30.0)])
def test_edge_case_base_rows_are_replaced_only_by_higher_precedence_writes(
    spark, table, arrival, winner
):
    unchanged_rows = [("twice", NOW, 30.0, True)] * 2 + [
        (None, NOW + 1, None, None),
        ("b", None, 1.0, True),
    ]
    keys = [("a", NOW), (None, NOW), ("a", None), ("a", NAN)]
    table.load(
        make_df(
            spark,
            "stored_results",
            unchanged_rows + [(*key, 30.0, True) for key in keys] * 2,
        )
    )
    table.append(
        make_df(
            spark, "result_writes", [(None, arrival, *key, 20.0, True) for key in keys]
        )
    )
    table.append(make_df(spark, "result_writes", [(1, 5, "new", NOW, 20.0, False)]))
    assert_rows_equal(
        table.read().select(*RESULT_COLUMNS),
        [
            *unchanged_rows,
            ("new", NOW, 20.0, False),
            *((*key, winner, True) for key in keys),
        ],
    )


def test_replayed_write_does_not_overwrite_newer_base_row(spark, table):
    base_rows = [(2, 9, "a", NOW, 30.0, True), (None, None, "b", NOW, 30.0, True)]
    table.load(make_df(spark, "result_writes", base_rows))
    table.append(
        make_df(
            spark,
            "result_writes",
            [(1, 5, sensor_id, NOW, 20.0, False) for sensor_id in "ab"],
        )
    )
    assert_rows_equal(
        table.read().select("sensor_id", "temperature"), [("a", 30.0), ("b", 20.0)]
    )


def test_combined_refresh_matches_individual_refreshes_on_edge_cases(
    spark, table, tmp_path
):
    edge_case_rows = [
        ("a", NOW, 55.0, True),
        (None, NOW + 1, 25.0, False),
        ("b", NOW + 2, None, None),
    ]
    table.load(
        make_df(
            spark,
            "stored_results",
            [*edge_case_rows, *edge_case_rows, ("", None, NAN, True)],
        )
    )
    selections = {"all": ALL_RESULTS, "anomalies": ANOMALIES_ONLY}
    pages = refresh_dashboards(table, str(tmp_path / "together"), selections, NOW)
    assert collect_rows(pages["all"].summary) == [
        (7, 3, epoch_to_utc(NOW), epoch_to_utc(NOW + 2), 4)
    ]
    for name, selection in selections.items():
        expected_page = refresh_dashboard(table, str(tmp_path / name), selection, NOW)
        for field, df in vars(pages[name]).items():
            assert_rows_equal(df, collect_rows(getattr(expected_page, field)))


def test_refresh_without_matches_returns_empty_page(spark, table, tmp_path):
    table.load(make_df(spark, "stored_results", [("a", NOW, 25.0, False)]))
    (page,) = refresh_dashboards(
        table, str(tmp_path / "out"), {"none": ANOMALIES_ONLY}, NOW
    ).values()
    assert collect_rows(page.summary) == [(0, 0, None, None, 1)]
    assert page.temperature_series.isEmpty() and page.anomaly_series.isEmpty()
