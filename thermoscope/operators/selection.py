"""Dashboard filters that select results by time, sensor, temperature and anomaly status."""

import datetime
import math
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S, HOUR_S

# Filter option labels, exactly as displayed in the dashboard and stored in saved selections.
ALL = "All"
ALL_TIME = "All Time"
CUSTOM_RANGE = "Custom Range"
# Lookback of each time range in seconds, narrowest first.
TIME_RANGES = {
    "Last Hour": HOUR_S,
    "Last 24 Hours": DAY_S,
    "Last 7 Days": 7 * DAY_S,
    "Last 30 Days": 30 * DAY_S,
    ALL_TIME: None,
}
# Strict inequalities as closed ranges. Spark sorts NaN above infinity, so it matches no preset.
TEMPERATURE_PRESETS = {
    "Above 30°C": (math.nextafter(30.0, math.inf), math.inf),
    "Below 20°C": (-math.inf, math.nextafter(20.0, -math.inf)),
}
TEMPERATURE_FILTERS = (ALL, *TEMPERATURE_PRESETS, CUSTOM_RANGE)
# Required ``is_anomaly`` value for each status; None disables the filter.
STATUSES = {"All Data": None, "Anomalies Only": True, "Normal Only": False}


@dataclass(frozen=True)
class Selection:
    """The four dashboard filters, combined with AND. Unknown options raise ``ValueError``.

    Attributes:
        time_range: the lookback window. It has no upper bound, so future timestamps are included.
        sensor_ids: exact ids. None, an empty list or a list containing ``All`` means every sensor.
        temp_filter: ``All``, a preset, or ``Custom Range`` from ``temp_min`` to ``temp_max``
            inclusive. Reversed bounds match nothing; a missing bound disables the filter.
        anomaly_filter: filters on the stored ``is_anomaly`` flag.
    """

    time_range: str = "Last 7 Days"
    sensor_ids: Sequence[str] | None = None
    temp_filter: str = ALL
    temp_min: float | None = 20.0
    temp_max: float | None = 40.0
    anomaly_filter: str = "All Data"

    def __post_init__(self):
        _validate_choice("time range", self.time_range, TIME_RANGES)
        _validate_choice("temperature filter", self.temp_filter, TEMPERATURE_FILTERS)
        _validate_choice("anomaly status", self.anomaly_filter, STATUSES)
        if isinstance(self.sensor_ids, str):
            raise TypeError("sensor_ids is a list of ids, not a single id.")

    def apply(self, results: DataFrame, now: float | None = None) -> DataFrame:
        """Filter the results, using only simple comparisons that support predicate pushdown.

        ``now`` is in epoch seconds and defaults to the current time. If the results have an
        ``event_date`` column, it is filtered too, to enable partition pruning.
        """
        return results.filter(self.condition(results.columns, now))

    def condition(self, columns: Collection[str], now: float | None = None) -> Column:
        """Build the predicate that ``apply`` uses for results with the given columns."""
        cutoff = range_cutoff(self.time_range, time.time() if now is None else now)
        predicate = is_at_or_after(cutoff)
        if cutoff is not None and "event_date" in columns:
            cutoff_date = datetime.date(1970, 1, 1) + datetime.timedelta(
                days=cutoff // DAY_S
            )
            event_date = F.col("event_date")
            predicate &= (event_date >= cutoff_date) | event_date.isNull()
        if self.sensor_ids and ALL not in self.sensor_ids:
            predicate &= F.col("sensor_id").isin(list(self.sensor_ids))
        if (anomaly_flag := STATUSES[self.anomaly_filter]) is not None:
            predicate &= F.col("is_anomaly") == anomaly_flag
        return predicate & self._temperature_matches()

    def _temperature_matches(self) -> Column:
        ranges = {**TEMPERATURE_PRESETS, CUSTOM_RANGE: (self.temp_min, self.temp_max)}
        low, high = ranges.get(self.temp_filter, (None, None))
        if low is None or high is None:
            return F.lit(True)
        return F.col("temperature").between(low, high) if low <= high else F.lit(False)


def range_cutoff(time_range: str, now: float) -> float | None:
    """Return the earliest ``epoch_s`` in a time range, or None if it is unbounded."""
    lookback_s = TIME_RANGES[time_range]
    return None if lookback_s is None else float(now - lookback_s)


def is_at_or_after(cutoff: float | None) -> Column:
    """Check that ``epoch_s`` is at or after the cutoff. NaN passes only when there is no cutoff."""
    return F.lit(True) if cutoff is None else F.col("epoch_s").between(cutoff, math.inf)


def _validate_choice(
    filter_name: str, choice: str, valid_choices: Collection[str]
) -> None:
    if choice not in valid_choices:
        raise ValueError(
            f"Unknown {filter_name} {choice!r}; choose from {', '.join(valid_choices)}."
        )
