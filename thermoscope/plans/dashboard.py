"""Dashboard queries over the stored results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from thermoscope import schemas
from thermoscope.functions.clock import event_time, utc_date
from thermoscope.operators import panels
from thermoscope.operators.saved_selections import summarize_selections
from thermoscope.operators.selection import ALL_TIME, CUSTOM_RANGE, Selection
from thermoscope.plans.context import EXPORT_TIME_S, stored_results
from thermoscope.sources.inputs import read_table, table_path
from thermoscope.sources.tables import ParquetTable
from thermoscope.workflows.serving import refresh_dashboard, write_anomaly_report
from thermoscope.workspace import new_work_folder

WATCHED_SENSORS = ("sensor_1", "sensor_2", "sensor_10")
HOT_ANOMALIES_LAST_30_DAYS = Selection(
    "Last 30 Days", WATCHED_SENSORS, "Above 30°C", anomaly_filter="Anomalies Only"
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    now: float = EXPORT_TIME_S,
    folder: str | None = None,
) -> DataFrame:
    """Write the summary, both chart series and the sensor list, and return the summary.

    The four tables are published atomically as a new version in ``folder``. The summary has the
    selection's reading count, anomaly count and time span, plus the unfiltered sensor count.
    """
    folder = folder or new_work_folder(spark, "dashboard")
    return refresh_dashboard(
        _get_stored_table(spark, data_dir), folder, selection, now
    ).summary


def anomaly_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a text report of all stored anomalies, and return them with their report lines.

    No sensor or time filter is applied. A missing results table is created, which produces an empty
    report rather than an error.
    """
    folder = folder or new_work_folder(spark, "report")
    return write_anomaly_report(_get_stored_table(spark, data_dir), folder)


def query_results(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = HOT_ANOMALIES_LAST_30_DAYS,
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Return the results that match all four filters of a selection, with UTC event times.

    The filters are time range, sensors, temperature and anomaly status; see ``Selection``.
    """
    return _filter_stored_results(spark, data_dir, selection, now).withColumn(
        "event_time", event_time()
    )


def result_summary(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = HOT_ANOMALIES_LAST_30_DAYS,
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Return the result count, anomaly count and time span for a selection."""
    return panels.summarize(_filter_stored_results(spark, data_dir, selection, now))


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    time_range: str = "Last 24 Hours",
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Return the results in the given time range.

    The cutoff is inclusive and there is no upper bound, so future timestamps are included.
    """
    return _filter_stored_results(spark, data_dir, Selection(time_range), now)


def filter_sensors(
    spark: SparkSession,
    data_dir: str,
    sensor_ids: Sequence[str] | None = WATCHED_SENSORS,
) -> DataFrame:
    """Return all results for the given sensors.

    IDs must match exactly. Passing no IDs, or including ``All``, selects every sensor.
    """
    return _filter_stored_results(spark, data_dir, Selection(ALL_TIME, sensor_ids))


def filter_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results strictly above 30 °C."""
    return _filter_stored_results(
        spark, data_dir, Selection(ALL_TIME, temp_filter="Above 30°C")
    )


def filter_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results strictly below 20 °C."""
    return _filter_stored_results(
        spark, data_dir, Selection(ALL_TIME, temp_filter="Below 20°C")
    )


def filter_between(
    spark: SparkSession,
    data_dir: str,
    temp_min: float | None = 20.0,
    temp_max: float | None = 40.0,
) -> DataFrame:
    """Return all results in an inclusive temperature range.

    Reversed bounds match nothing. If either bound is ``None``, every row matches, including those
    with a null temperature.
    """
    return _filter_stored_results(
        spark, data_dir, Selection(ALL_TIME, None, CUSTOM_RANGE, temp_min, temp_max)
    )


def filter_anomalous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results flagged as anomalies."""
    return _filter_stored_results(
        spark, data_dir, Selection(ALL_TIME, anomaly_filter="Anomalies Only")
    )


def filter_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unflagged results, including those that could not be scored."""
    return _filter_stored_results(
        spark, data_dir, Selection(ALL_TIME, anomaly_filter="Normal Only")
    )


def time_range_summaries(
    spark: SparkSession, data_dir: str, now: float = EXPORT_TIME_S
) -> DataFrame:
    """Return the cutoff and summary for each of the five time ranges.

    Each summary counts the readings and anomalies at or after the cutoff, and has their earliest
    and latest valid timestamps. All five are computed in a single scan.
    """
    return panels.summarize_time_ranges(stored_results(spark, data_dir), now)


def saved_filter_summaries(
    spark: SparkSession, data_dir: str, now: float = EXPORT_TIME_S
) -> DataFrame:
    """Summarize every selection saved by users.

    Returns one row per ``filter_id``, with reading and anomaly counts and the earliest and latest
    valid timestamps. If the time range is unknown, ``is_valid`` is false and the metrics are null.
    """
    selections = read_table(spark, data_dir, "saved_filters")
    return summarize_selections(selections, stored_results(spark, data_dir), now)


def sorted_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor picker's options with their display order.

    ``seq_no`` ranks the distinct IDs by code point, so ``sensor_10`` sorts before ``sensor_2``.
    """
    return panels.build_sensor_options(stored_results(spark, data_dir))


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's results, numbered in ascending timestamp order.

    ``seq_no`` starts at 1 for each sensor. Invalid timestamps sort numerically, with NaN last.
    """
    return panels.build_sensor_histories(stored_results(spark, data_dir))


def temperature_series(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Return the ordered points of the temperature chart, one series per anomaly flag value.

    ``seq_no`` numbers the points in each series by timestamp, then by sensor. Results without a
    valid timestamp cannot be plotted and are excluded.
    """
    return panels.build_chart_lines(
        _filter_stored_results(spark, data_dir, selection, now)
    )


def anomaly_series(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    now: float = EXPORT_TIME_S,
) -> DataFrame:
    """Return the ordered points of the anomaly chart.

    These are the selection's anomalies with a valid timestamp, numbered by time, then by sensor.
    """
    anomalies = _filter_stored_results(spark, data_dir, selection, now).filter(
        "is_anomaly"
    )
    return panels.get_anomaly_points(panels.build_chart_lines(anomalies))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each result's epoch seconds to a UTC timestamp and date, both null if invalid.

    Timestamps are rounded to the microsecond. An epoch value in milliseconds falls beyond the year
    2262 and so converts to null.
    """
    results = stored_results(spark, data_dir).withColumn("event_time", event_time())
    event_date = utc_date("event_time").alias("event_date")
    return results.select(*schemas.RESULT_KEY, "event_time", event_date)


def _filter_stored_results(
    spark: SparkSession, data_dir: str, selection: Selection, now: float | None = None
) -> DataFrame:
    return selection.apply(stored_results(spark, data_dir), now)


def _get_stored_table(spark: SparkSession, data_dir: str) -> ParquetTable:
    return ParquetTable(
        spark, table_path(data_dir, "stored_results"), schemas.RESULT_SCHEMA
    )
