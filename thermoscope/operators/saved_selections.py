"""Summarize saved selections in bulk, without joining selections directly to results.

Both tables grow, and most selections cover every sensor, so a join on their predicates would be
quadratic. Instead:

1. Each selection is exploded into one range query per *scope*: a listed sensor, or all sensors.
   Its temperature filter becomes a closed range.
2. A scope's range endpoints split the temperature axis into *cells*. Results are aggregated by
   cell, anomaly flag and *age*, the index of the narrowest time range that contains them.
3. Cells are rolled up into aligned *blocks* of 1, 2, 4, ... cells, as in a segment tree. A range
   is the union of at most two blocks of each size, which an equi-join looks up.

The results are scanned once and pre-aggregated before the first shuffle, regardless of the number
of selections.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import valid_epoch_or_null
from thermoscope.functions.temperature import MAX_DOUBLE, is_finite
from thermoscope.operators.ordered import Series, running_sum
from thermoscope.operators.selection import (
    ALL,
    CUSTOM_RANGE,
    STATUSES,
    TEMPERATURE_PRESETS,
    TIME_RANGES,
    is_at_or_after,
    range_cutoff,
)
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.operators.steps import evaluate_step_function
from thermoscope.workspace import checkpoint, materialize

_RANGE_KEY = ["scope", "low", "high"]
_CLASS_KEY = ["age", "is_anomaly"]
_BLOCK_KEY = ["scope", "level", "block"]

# Above this many distinct range endpoints, results are aggregated by exact temperature.
MAX_ROUNDING_ENDS = 50_000

# Tie-break order at equal temperatures, which makes both range endpoints inclusive.
_OPENS, _RESULT, _CLOSES = 0, 1, 2


def summarize_selections(
    selections: DataFrame, results: DataFrame, now: float
) -> DataFrame:
    """Compute the dashboard summary of each saved selection, keyed by ``filter_id``.

    A selection with an unknown time range is invalid and has null metrics. Unknown temperature
    and status options, which older selections may contain, are ignored.
    """
    selections = selections.withColumn(
        "max_age",
        _map_choice("time_range", {name: age for age, name in enumerate(TIME_RANGES)}),
    )
    is_valid = F.col("max_age").isNotNull()
    range_queries = _explode_selection_scopes(selections.filter(is_valid))
    points = _aggregate_points(_with_rounded_value(results, range_queries), now)
    cells = materialize(
        _aggregate_cells(range_queries.select(*_RANGE_KEY).distinct(), points)
    )
    blocks = _decompose_ranges(cells).join(_aggregate_blocks(cells), _BLOCK_KEY)
    range_totals = SkewAwareLookup(
        checkpoint(_merge_totals(blocks, *_RANGE_KEY, *_CLASS_KEY)), _RANGE_KEY
    )

    matches_status = F.coalesce("wanted_flag", "is_anomaly") == F.col("is_anomaly")
    matched_totals = range_totals.join(range_queries).filter(
        (F.col("age") <= F.col("max_age")) & matches_status
    )
    count_cols = ("n_readings", "n_anomalies")
    return selections.join(
        _merge_totals(matched_totals, "filter_id"), "filter_id", "left"
    ).select(
        "filter_id",
        is_valid.alias("is_valid"),
        *(
            F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
            for name in count_cols
        ),
        "first_epoch_s",
        "last_epoch_s",
    )


def _explode_selection_scopes(selections: DataFrame) -> DataFrame:
    """Return one row per selection and scope. NaN sorts last, so it stands for no upper bound."""
    sensor_ids = F.col("sensor_ids")
    low = F.col("temp_min")
    high = F.col("temp_max")
    is_all_sensors = (
        sensor_ids.isNull()
        | (F.size(sensor_ids) == 0)
        | F.array_contains(sensor_ids, ALL)
    )
    scopes = F.when(is_all_sensors, F.lit([ALL])).otherwise(
        F.array_distinct(F.array_compact(sensor_ids))
    )

    is_custom = (
        F.col("temp_filter").eqNullSafe(CUSTOM_RANGE)
        & low.isNotNull()
        & high.isNotNull()
    )
    is_empty_range = is_custom & ((low > high) | F.isnan(high))

    def resolve_bound(index: int, custom_bound: Column, default: float) -> Column:
        presets = {name: bounds[index] for name, bounds in TEMPERATURE_PRESETS.items()}
        preset_bound = _map_choice("temp_filter", presets)
        return F.coalesce(F.when(is_custom, custom_bound), preset_bound, F.lit(default))

    return selections.filter(~is_empty_range).select(
        "filter_id",
        "max_age",
        _map_choice("anomaly_filter", STATUSES).alias("wanted_flag"),
        resolve_bound(0, low, -math.inf).alias("low"),
        resolve_bound(1, high, math.nan).alias("high"),
        F.explode(scopes).alias("scope"),
    )


def _with_rounded_value(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``value``: the temperature rounded up as far as possible without crossing an endpoint.

    Users choose round bounds, so this keeps the grouping cardinality low. Null becomes NaN.
    """
    endpoints = ranges.select(F.explode(F.array("low", "high")).alias("end")).filter(
        is_finite("end")
    )
    endpoints = (
        endpoints.distinct().limit(MAX_ROUNDING_ENDS + 1).toArrow()["end"].to_numpy()
    )
    exact_value = F.coalesce("temperature", F.lit(math.nan))
    if len(endpoints) > MAX_ROUNDING_ENDS:
        return results.withColumn("value", exact_value)
    edges = np.union1d(endpoints, np.nextafter(endpoints, -MAX_DOUBLE))
    rounded = evaluate_step_function(
        results, "temperature", edges, np.append(edges, MAX_DOUBLE), "value"
    )
    return rounded.withColumn("value", F.coalesce("value", exact_value))


def _aggregate_points(results: DataFrame, now: float) -> DataFrame:
    """Aggregate results by scope, value, age and anomaly flag."""
    age_buckets = [
        F.when(is_at_or_after(range_cutoff(name, now)), age)
        for age, name in enumerate(TIME_RANGES)
    ]
    points = results.select(
        F.explode(F.array_distinct(F.array(F.lit(ALL), "sensor_id"))).alias("scope"),
        "value",
        F.coalesce(*age_buckets).alias("age"),
        "is_anomaly",
        F.lit(1).alias("n_readings"),
        F.col("is_anomaly").cast("int").alias("n_anomalies"),
        valid_epoch_or_null().alias("first_epoch_s"),
        valid_epoch_or_null().alias("last_epoch_s"),
    )
    return _merge_totals(points, "scope", "value", *_CLASS_KEY)


def _aggregate_cells(ranges: DataFrame, points: DataFrame) -> DataFrame:
    """Assign points to cells with a sweep line over the range endpoints, and aggregate per cell.

    Each endpoint also yields a row with its range's ``low`` and ``high`` in the cell it starts.
    """
    side = F.col("side")
    endpoints = ranges.withColumn(
        "side", F.explode(F.lit([_OPENS, _CLOSES]))
    ).withColumn("value", F.when(side == _OPENS, F.col("low")).otherwise(F.col("high")))
    events = points.withColumn("side", F.lit(_RESULT)).unionByName(
        endpoints, allowMissingColumns=True
    )
    events = materialize(events).withColumn("tiebreak", F.xxhash64("low", "high"))
    event_series = Series(events, ["scope"], ["value", "side", "tiebreak"])
    bucketed = event_series.accumulate(cell=running_sum((side != _RESULT).cast("int")))
    return _merge_totals(
        bucketed.filter(F.col("cell") > 0), *_RANGE_KEY, "slice_no", "cell", *_CLASS_KEY
    )


def _aggregate_blocks(cells: DataFrame) -> DataFrame:
    """Roll cells up into segment tree blocks. Cells are 1-based, so no range needs block 0."""
    blocks = (
        cells.filter(F.col("low").isNull())
        .withColumn("level", _explode_levels("cell"))
        .withColumn("block", F.expr("shiftright(cell, level)"))
    )
    return _merge_totals(blocks, *_BLOCK_KEY, *_CLASS_KEY)


def _decompose_ranges(cells: DataFrame) -> DataFrame:
    """Decompose each range into the largest segment tree blocks that it fully contains."""
    first = F.expr("shiftright(first - 1, level) + 1")
    stop = F.expr("shiftright(stop, level)")
    boundary_blocks = F.array(
        F.when(first.bitwiseAND(1) == 1, first),
        F.when(stop.bitwiseAND(1) == 1, stop - 1),
    )
    return (
        cells.filter(F.col("low").isNotNull())
        .groupBy(*_RANGE_KEY)
        .agg(F.min("cell").alias("first"), F.max("cell").alias("stop"))
        .withColumn("level", _explode_levels("stop"))
        .filter(first < stop)
        .select(*_RANGE_KEY, "level", F.explode(boundary_blocks).alias("block"))
    )


def _explode_levels(cell: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(cell)) - 1))


def _merge_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_anomalies").alias("n_anomalies"),
        F.min("first_epoch_s").alias("first_epoch_s"),
        F.max("last_epoch_s").alias("last_epoch_s"),
    )


def _map_choice(column: str, mapping: dict) -> Column:
    """Look up the column's value in ``mapping``, returning null for an unknown option."""
    return F.coalesce(
        *(F.when(F.col(column) == choice, value) for choice, value in mapping.items())
    )
