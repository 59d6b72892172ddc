"""Summaries, chart series and listings for the dashboard and the anomaly report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import event_time, is_valid_epoch, valid_epoch_or_null
from thermoscope.operators.ordered import Series
from thermoscope.operators.selection import TIME_RANGES, is_at_or_after, range_cutoff
from thermoscope.schemas import RESULT_COLUMNS, RESULT_KEY
from thermoscope.workspace import materialize

# One line of the anomaly report: sensor, temperature and device timestamp.
REPORT_LINE_FORMAT = "Anomaly: sensor_id=%s, temp=%.6f, time=%.6f"


def summarize(results: DataFrame) -> DataFrame:
    """Return one row with reading and anomaly counts and the first and last valid event time."""
    return _with_timestamps(results.agg(*_summary_aggregates(F.lit(True))))


def summarize_time_ranges(results: DataFrame, now: float) -> DataFrame:
    """Compute the cutoff and summary of every time range in a single scan."""
    summaries = []
    for time_range in TIME_RANGES:
        cutoff = range_cutoff(time_range, now)
        label_col = F.lit(time_range).alias("time_range")
        cutoff_col = F.lit(cutoff).cast("double").alias("cutoff_s")
        summaries.append(
            F.struct(
                label_col, cutoff_col, *_summary_aggregates(is_at_or_after(cutoff))
            )
        )
    return _with_timestamps(
        results.agg(F.array(*summaries).alias("ranges")).select(F.inline("ranges"))
    )


def build_sensor_options(results: DataFrame) -> DataFrame:
    """Return the distinct sensor ids, numbered from 1 in code point order."""
    sensors = materialize(results.select("sensor_id").distinct())
    return (
        Series(sensors, [], ["sensor_id"])
        .numbered("seq_no")
        .select("sensor_id", "seq_no")
    )


def build_sensor_histories(results: DataFrame) -> DataFrame:
    """Number each sensor's results from 1 by ascending ``epoch_s``, with NaN last."""
    histories = Series(results.select(*RESULT_COLUMNS), ["sensor_id"], ["epoch_s"])
    return histories.numbered("seq_no").select(*RESULT_COLUMNS, "seq_no")


def build_chart_lines(results: DataFrame) -> DataFrame:
    """Build one temperature line per ``is_anomaly`` value, numbered by event time, then sensor."""
    points = results.filter(is_valid_epoch()).select(*RESULT_COLUMNS)
    lines = Series(points, ["is_anomaly"], ["epoch_s", "sensor_id"]).numbered("seq_no")
    event_time_col = event_time().alias("event_time")
    return lines.select(
        "is_anomaly", "seq_no", event_time_col, "temperature", "sensor_id"
    )


def get_anomaly_points(lines: DataFrame) -> DataFrame:
    """Return the anomaly chart's points from the output of ``build_chart_lines``."""
    return lines.filter("is_anomaly").drop("is_anomaly")


def format_report_lines(results: DataFrame) -> DataFrame:
    """Return every anomaly with a formatted ``report_line``."""
    report_line = F.format_string(
        REPORT_LINE_FORMAT, "sensor_id", "temperature", "epoch_s"
    )
    return results.filter("is_anomaly").select(
        *RESULT_KEY, "temperature", report_line.alias("report_line")
    )


def _summary_aggregates(predicate: Column) -> list[Column]:
    return [
        F.count_if(predicate).alias("n_readings"),
        F.count_if(predicate & F.col("is_anomaly")).alias("n_anomalies"),
        F.min(F.when(predicate, valid_epoch_or_null())).alias("first_time"),
        F.max(F.when(predicate, valid_epoch_or_null())).alias("last_time"),
    ]


def _with_timestamps(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {name: event_time(name) for name in ("first_time", "last_time")}
    )
