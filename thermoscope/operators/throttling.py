"""Throttle each sensor's anomalies into alerts separated by a minimum quiet period.

Each alert depends on the previous one, so a window function cannot express this. A long series can
still be processed in parallel, since the only state a slice needs is the previous alert time:

1. Each slice builds a transition table from every possible previous alert to its own last alert.
2. These small tables are applied in order, which gives the last alert before each slice.
3. Each slice is scanned independently, starting from that alert.

A very dense slice has too many transitions, so it emits only those near an estimate. If step 2
needs a missing one, it continues with an approximation, and steps 1 and 2 are repeated with its
output as the new estimates. Each iteration is exact for at least one more slice, usually for all.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.temperature import MAX_DOUBLE
from thermoscope.operators.ordered import Series
from thermoscope.schemas import READING_SCHEMA, RESULT_KEY
from thermoscope.workspace import materialize

ALERT_SCHEMA = f"{READING_SCHEMA}, n_suppressed BIGINT"
WAYS_AROUND_GUESS = 512

# Sentinel for a sensor with no previous alert: finite, but earlier than any valid timestamp.
_NO_ALERT_EPOCH_S = -MAX_DOUBLE
_SLICE_KEY = ["sensor_id", "slice_no"]
_SLICE_SCHEMA = "sensor_id STRING, slice_no INT"


def throttle(anomalies: DataFrame, quiet_s: float = 600) -> DataFrame:
    """Return throttled alerts, with ``n_suppressed`` counting the anomalies each one suppresses.

    A sensor's first anomaly raises an alert, as does the first one at least ``quiet_s`` after each
    alert. Suppressed anomalies do not extend the quiet period.
    """
    if quiet_s < 1:
        raise ValueError(f"The quiet time must be at least a second, not {quiet_s}.")

    def throttle_slice(rows: pa.Table) -> pa.Table:
        rows, prev_alert = rows.sort_by("epoch_s"), rows["alert_before"][0].as_py()
        times = rows["epoch_s"].to_numpy()
        alert_indices = [np.searchsorted(times, prev_alert + quiet_s)]
        while alert_indices[-1] < len(times):
            alert_indices.append(
                np.searchsorted(times, times[alert_indices[-1]] + quiet_s)
            )
        alerts = rows.take(np.array(alert_indices[:-1], dtype=np.int64))
        # The first row counts the anomalies suppressed here by the last alert before this slice.
        return pa.table(
            {
                "sensor_id": pa.repeat(rows["sensor_id"][0], len(alert_indices)),
                "epoch_s": np.append(prev_alert, alerts["epoch_s"]),
                "temperature": pa.array(
                    [None, *alerts["temperature"].to_pylist()], pa.float64()
                ),
                "n_suppressed": np.append(alert_indices[0], np.diff(alert_indices) - 1),
            }
        )

    series = Series(
        anomalies.select(*RESULT_KEY, "temperature"), ["sensor_id"], ["epoch_s"]
    )
    if series.has_cuts:
        prev_alerts = _get_last_alerts_before_slices(series.cut_rows(), quiet_s)
        with_state = series.rows.join(prev_alerts, _SLICE_KEY, "left").fillna(
            _NO_ALERT_EPOCH_S, ["alert_before"]
        )
    else:
        with_state = series.rows.withColumn("alert_before", F.lit(_NO_ALERT_EPOCH_S))
    return (
        with_state.groupBy(*_SLICE_KEY)
        .applyInArrow(throttle_slice, ALERT_SCHEMA)
        .filter(F.col("epoch_s") > _NO_ALERT_EPOCH_S)
        .groupBy(*RESULT_KEY)
        .agg(
            F.max("temperature").alias("temperature"),
            F.sum("n_suppressed").alias("n_suppressed"),
        )
    )


def _get_last_alerts_before_slices(sliced_rows: DataFrame, quiet_s: float) -> DataFrame:
    """Return ``alert_before`` for each slice. There are few slices, so the result is broadcast."""

    def build_transitions(rows: pa.Table) -> pa.Table:
        times = np.sort(rows["epoch_s"].to_numpy())
        bounds, exit_times = _compute_alert_transitions(times, quiet_s)
        estimated_idx = np.searchsorted(
            bounds, rows["alert_before"][0].as_py() + quiet_s
        )
        start = max(estimated_idx - WAYS_AROUND_GUESS, 0)
        stop = estimated_idx + WAYS_AROUND_GUESS
        transitions = {
            "bounds": [bounds[start : stop + 1]],
            "exits": [exit_times[start:stop]],
        }
        return pa.table(
            {name: rows[name][:1] for name in _SLICE_KEY}
            | {"end": times[-1:]}
            | transitions
        )

    def apply_transitions(slices: pa.Table) -> pa.Table:
        slices, last_alert, is_exact, states = (
            slices.sort_by("slice_no"),
            _NO_ALERT_EPOCH_S,
            True,
            [],
        )
        for end, bounds, exit_times in zip(
            slices["end"].to_numpy(), slices["bounds"], slices["exits"]
        ):
            states.append((last_alert, is_exact))
            quiet_until = last_alert + quiet_s
            transition_idx = np.searchsorted(bounds.values.to_numpy(), quiet_until) - 1
            if 0 <= transition_idx < len(exit_times):
                last_alert = exit_times[transition_idx].as_py()
            elif quiet_until <= end:
                last_alert = quiet_until + (end - quiet_until) // quiet_s * quiet_s
                is_exact = False
        state_cols = dict(zip(("alert_before", "is_exact"), zip(*states)))
        return pa.table({name: slices[name] for name in _SLICE_KEY} | state_cols)

    transition_schema = (
        f"{_SLICE_SCHEMA}, end DOUBLE, bounds ARRAY<DOUBLE>, exits ARRAY<DOUBLE>"
    )
    with_estimates = sliced_rows.withColumn("alert_before", F.lit(_NO_ALERT_EPOCH_S))
    while True:
        slice_states = materialize(
            with_estimates.drop("temperature")
            .groupBy(*_SLICE_KEY)
            .applyInArrow(build_transitions, transition_schema)
            .groupBy("sensor_id")
            .applyInArrow(
                apply_transitions,
                f"{_SLICE_SCHEMA}, alert_before DOUBLE, is_exact BOOLEAN",
            )
        )
        prev_alerts = F.broadcast(slice_states.drop("is_exact"))
        if slice_states.filter("NOT is_exact").isEmpty():
            return prev_alerts
        with_estimates = sliced_rows.join(prev_alerts, _SLICE_KEY)


def _compute_alert_transitions(
    times: np.ndarray, quiet_s: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's transition table as ``(bounds, exit_times)``.

    If the previous alert's quiet period ends in (``bounds[i]``, ``bounds[i + 1]``], the slice's
    last alert is at ``exit_times[i]``.
    """
    next_alert_idx = np.searchsorted(times, times + quiet_s)
    last_alert_idx = np.where(
        next_alert_idx < len(times), next_alert_idx, np.arange(len(times))
    )
    while not np.array_equal(
        jumped_idx := last_alert_idx[last_alert_idx], last_alert_idx
    ):
        last_alert_idx = jumped_idx
    exit_idx = last_alert_idx[: next_alert_idx[0] + 1]
    distinct_idx = np.flatnonzero(np.diff(exit_idx, append=-1))
    return np.append(-math.inf, times[distinct_idx]), times[exit_idx[distinct_idx]]
