"""Merge a sensor's consecutive readings into time spans: runs, episodes and sessions.

A span has ``sensor_id``, ``start_epoch_s``, ``end_epoch_s`` and measures. ``measures`` maps each
measure's column to the aggregate that combines it across spans, such as ``F.sum`` or ``F.max``.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermoscope.operators.ordered import Series

Measures = Mapping[str, Callable[[str], Column]]

_EDGE_GROUP = -1


def merge_close_spans(
    spans: DataFrame, measures: Measures, max_gap_s: float
) -> DataFrame:
    """Merge each sensor's spans that overlap or are at most ``max_gap_s`` apart.

    Each sensor is a single window partition, so pre-aggregate readings to one span per time bucket.
    """
    return _merge_spans(
        spans, ["sensor_id"], measures, lambda window: _is_within_gap(window, max_gap_s)
    )


def find_runs(
    readings: DataFrame,
    measures: Measures,
    run_filter: Column,
    max_gap_s: float = math.inf,
) -> DataFrame:
    """Find each sensor's maximal runs of consecutive readings with the same ``state``.

    A gap longer than ``max_gap_s`` starts a new run, and only runs matching ``run_filter`` are
    returned. Runs are first built within each slice of the series. Only a slice's first and last
    runs can cross a slice boundary, so only those are grouped together and merged.
    """
    measures = {**measures, "state": F.max}

    def continues_run(window: WindowSpec) -> Column:
        same_state = F.col("state").eqNullSafe(F.lag("state").over(window))
        return same_state & _is_within_gap(window, max_gap_s)

    def continues_across_slices(window: WindowSpec) -> Column:
        return continues_run(window) & (
            F.col("slice_no") != F.lag("slice_no").over(window)
        )

    series = Series(readings, ["sensor_id"], ["epoch_s"])
    sliced, slice_key = series.by_slice()
    by_slice = Window.partitionBy(*slice_key).orderBy("start_epoch_s")
    at_edge = (
        F.lag("epoch_s").over(by_slice).isNull()
        | F.lead("epoch_s").over(by_slice).isNull()
    )
    span_bounds = {"start_epoch_s": F.col("epoch_s"), "end_epoch_s": F.col("epoch_s")}
    point_spans = sliced.withColumns(span_bounds).withColumn("at_edge", at_edge)
    partial_runs = (
        _merge_spans(
            point_spans, slice_key, {**measures, "at_edge": F.max}, continues_run
        )
        .filter(F.col("at_edge") | run_filter)
        .withColumn(
            "stitch", F.when(F.col("at_edge"), _EDGE_GROUP).otherwise(F.col("slice_no"))
        )
    )
    key = ["sensor_id", "stitch"]
    runs = _merge_spans(
        series.spread(partial_runs, key), key, measures, continues_across_slices
    )
    return runs.filter(run_filter).drop("stitch")


def _is_within_gap(window: WindowSpec, max_gap_s: float) -> Column:
    max_prev_end = F.max("end_epoch_s").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("start_epoch_s") - max_prev_end <= max_gap_s


def _merge_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    measures: Measures,
    should_merge: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Within each group, merge every span that satisfies ``should_merge`` into the previous one."""
    window = Window.partitionBy(*group_cols).orderBy("start_epoch_s")
    return (
        spans.withColumn("opens", F.when(should_merge(window), 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(window))
        .groupBy(*group_cols, "span_no")
        .agg(
            F.min("start_epoch_s").alias("start_epoch_s"),
            F.max("end_epoch_s").alias("end_epoch_s"),
            *(agg_fn(name).alias(name) for name, agg_fn in measures.items()),
        )
        .drop("span_no")
    )
