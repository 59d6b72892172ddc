"""Serving workflows that write the dashboard tables and the anomaly report."""

import operator
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators import panels
from thermoscope.operators.selection import Selection
from thermoscope.schemas import RESULT_COLUMNS
from thermoscope.sources.tables import PARQUET_PRUNING_CONF, Table
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import cached, session_defaults, temporary_intermediates

# Each page is a sequence of small Spark jobs, so up to this many pages are written concurrently.
_MAX_PAGES = 4
# A task sorts its rows before writing unless this limit exceeds the number of partition values
# (true, false and null).
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Dashboard:
    """The dashboard's datasets, read from the tables written by a single refresh."""

    summary: DataFrame
    temperature_series: DataFrame
    anomaly_series: DataFrame
    sensors: DataFrame


def refresh_dashboard(
    table: Table,
    location: str,
    selection: Selection = Selection(),
    now: float | None = None,
) -> Dashboard:
    """Write the four dashboard tables for a selection as a single new version.

    The sensor list covers the whole table, regardless of the selection. ``now`` is in epoch seconds
    and defaults to the current time.
    """
    matches = selection.apply(table.read(), now).select(*RESULT_COLUMNS)
    with VersionedFolder(table.spark, location).new() as folder, cached(matches):
        sensors = _write_sensor_options(table, folder)
        return _write_page(matches, sensors, sensors.count(), folder)


def refresh_dashboards(
    table: Table,
    location: str,
    selections: Mapping[str, Selection],
    now: float | None = None,
) -> dict[str, Dashboard]:
    """Write dashboard tables for several selections, with one named folder each and a shared sensor list.

    The table is merged only once, and the results matching any selection are stored in ``matches``.
    """
    results, now = table.read(), time.time() if now is None else now
    conditions = (
        selection.condition(results.columns, now) for selection in selections.values()
    )
    filtered = results.filter(reduce(operator.or_, conditions, F.lit(False))).select(
        *RESULT_COLUMNS
    )
    with VersionedFolder(table.spark, location).new() as folder, ThreadPoolExecutor(
        _MAX_PAGES
    ) as pool:
        sensors = _write_sensor_options(table, folder)
        n_sensors = sensors.count()
        matches = _write_matches(filtered, f"{folder}/matches")

        def refresh_page(name: str) -> Dashboard:
            page_matches = selections[name].apply(matches, now)
            return _write_page(
                page_matches, sensors, n_sensors, f"{folder}/pages/{name}"
            )

        return dict(zip(selections, pool.map(refresh_page, selections)))


def write_anomaly_report(table: Table, location: str) -> DataFrame:
    """Write a new report version with one line of text per stored anomaly, and return the anomalies.

    The table is created if missing, so a new installation gets an empty report rather than an error.
    """
    table.ensure()
    anomalies = panels.format_report_lines(table.read())
    with VersionedFolder(table.spark, location).new() as folder:
        anomalies.select("report_line").write.text(folder)
    return anomalies


def _write_sensor_options(table: Table, folder: str) -> DataFrame:
    # Superseded writes add no extra sensor IDs, so the table does not need to be deduplicated first.
    with temporary_intermediates(table.spark):
        return _write_and_read_back(
            panels.build_sensor_options(table.scan()), f"{folder}/sensors"
        )


def _write_matches(matches: DataFrame, location: str) -> DataFrame:
    """Write the results of all selections in a layout that lets each one skip unrelated data.

    The output is partitioned by ``is_anomaly``. Within a partition, rows keep the key order from the
    merge, so Parquet statistics can prune by time and sensor. A shuffle would lose that order.
    """
    with session_defaults(
        matches.sparkSession, PARQUET_PRUNING_CONF | _CONCURRENT_WRITERS_CONF
    ):
        return _write_and_read_back(matches, location, partition_by=["is_anomaly"])


def _write_page(
    matches: DataFrame, sensors: DataFrame, n_sensors: int, folder: str
) -> Dashboard:
    chart_lines = _write_and_read_back(
        panels.build_chart_lines(matches), f"{folder}/temperature_series"
    )
    anomalies = _write_and_read_back(
        panels.get_anomaly_points(chart_lines), f"{folder}/anomaly_series"
    )
    n_options = F.lit(n_sensors).cast("long")
    summary = panels.summarize(matches).withColumn("n_sensor_options", n_options)
    return Dashboard(
        _write_and_read_back(summary, f"{folder}/summary"),
        chart_lines,
        anomalies,
        sensors,
    )


def _write_and_read_back(
    df: DataFrame, location: str, partition_by: list[str] | None = None
) -> DataFrame:
    df.write.parquet(location, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)
