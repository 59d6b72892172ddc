"""Parquet pushdown predicates that limit a history scan to the rows relevant to a batch.

A single time range per batch would prune too little: nearly every batch includes a device whose
clock reports 1970.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.clock import DAY_S

_MAX_TIME_RANGES = 96
_MAX_LISTED_SENSORS = 40
# Short IN lists are pushed down to Parquet value by value, but longer ones only as a min/max range.
_MAX_IN_LIST_SIZE = 10


class ScanBounds:
    """A bounded set of time ranges covering ``spans``, each listing its sensors if there are few.

    ``spans`` has the columns ``sensor_id``, ``from_s`` and ``to_s``. Spans that start on the same
    date form one range; if there are too many dates, adjacent ones are merged. The predicates may
    match extra rows, but never exclude a row within the spans.
    """

    def __init__(self, spans: DataFrame):
        day = F.floor(F.col("from_s") / DAY_S).alias("day")
        bounds = [F.min("from_s").alias("from_s"), F.max("to_s").alias("to_s")]
        sensor_days = spans.groupBy(day, "sensor_id").agg(*bounds)
        sensor_rank = F.row_number().over(
            Window.partitionBy("day").orderBy("sensor_id")
        )
        listed_sensors = sensor_days.withColumn("no", sensor_rank).filter(
            f"no <= {_MAX_LISTED_SENSORS}"
        )
        sensor_lists = listed_sensors.groupBy("day").agg(
            F.array_agg("sensor_id").alias("sensors")
        )
        daily_bounds = sensor_days.groupBy("day").agg(
            *bounds, F.count("*").alias("n_sensors")
        )
        # Safe to collect: one row per date, and valid timestamps span only about 200,000 dates.
        rows = sorted(daily_bounds.join(sensor_lists, "day").collect())
        days_per_range = len(rows) // _MAX_TIME_RANGES + 1
        self._stretches = [
            rows[i : i + days_per_range] for i in range(0, len(rows), days_per_range)
        ]

    def covers(self, time_col: str = "epoch_s", date_col: str = "event_date") -> Column:
        """Build a predicate for rows that may be in bounds, in a table partitioned by ``date_col``."""
        return self.overlaps(time_col, time_col, date_col, date_col)

    def overlaps(
        self, start_col: str, end_col: str, start_date_col: str, end_date_col: str
    ) -> Column:
        """Build a predicate for rows whose ``start_col`` to ``end_col`` interval may overlap a range."""
        partition_filters = ["false"]
        data_filters = [F.lit(False)]
        for rows in self._stretches:
            from_s, to_s = rows[0].from_s, max(row.to_s for row in rows)
            min_date, max_date = (
                f"date_from_unix_date({int(bound // DAY_S)})"
                for bound in (from_s, to_s)
            )
            partition_filters.append(
                f"{start_date_col} <= {max_date} AND {end_date_col} >= {min_date}"
            )
            time_filter = F.expr(
                f"{start_col} <= {to_s!r}D AND {end_col} >= {from_s!r}D"
            )
            data_filters.append(time_filter & _build_sensor_filter(rows))
        return F.expr(" OR ".join(partition_filters)) & reduce(
            operator.or_, data_filters
        )


def _build_sensor_filter(days: list) -> Column:
    sensor_ids = sorted({sensor_id for day in days for sensor_id in day.sensors})
    if len(sensor_ids) > _MAX_LISTED_SENSORS or any(
        day.n_sensors > len(day.sensors) for day in days
    ):
        return F.lit(True)
    chunks = (
        sensor_ids[i : i + _MAX_IN_LIST_SIZE]
        for i in range(0, len(sensor_ids), _MAX_IN_LIST_SIZE)
    )
    return reduce(operator.or_, map(F.col("sensor_id").isin, chunks))
