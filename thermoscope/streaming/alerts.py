"""Streaming alerts. These streams have no watermark, so late rows are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermoscope.functions.clock import (
    DAY_S,
    MINUTE_S,
    bucket_index,
    event_date,
    is_valid_epoch,
)
from thermoscope.functions.temperature import is_finite
from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.operators.throttling import ALERT_SCHEMA, throttle
from thermoscope.schemas import READING_SCHEMA, RESULT_KEY
from thermoscope.sources.tables import KeyedTable, LiveTable
from thermoscope.streaming.reach import ScanBounds
from thermoscope.streaming.runner import StreamRun
from thermoscope.workspace import cached, materialize

_WINDOWS_PER_STATE_ROW = 10
_SENSOR_DAY_KEY = ["sensor_id", "day"]


def rate_alerts_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of sliding windows in which a sensor had a high anomaly rate."""
    schema = "sensor_id STRING, window_start TIMESTAMP, n_readings BIGINT, n_anomalies BIGINT"
    return LiveTable(spark, location, schema, ["sensor_id", "window_start"])


def start_rate_alerts(
    results: DataFrame,
    alerts: LiveTable,
    run: StreamRun,
    window_minutes: int = 5,
    min_readings: int = 5,
    min_rate: float = 0.5,
) -> StreamingQuery:
    """Alert on each sliding window that meets both ``min_readings`` and ``min_rate``.

    Windows slide by one minute. An alert is retracted if later rows bring its window's anomaly rate
    below the threshold.
    """
    windows = _count_sliding_windows(results.filter(is_valid_epoch()), window_minutes)
    n_readings = F.col("n_readings")
    n_anomalies = F.col("n_anomalies")
    # Counts only increase, so a window below these thresholds never had an alert to retract.
    may_have_alerted = (n_readings >= min_readings) & (
        n_anomalies >= min_rate * min_readings
    )
    changes = windows.filter(may_have_alerted).withColumn(
        "is_live", n_anomalies >= min_rate * n_readings
    )
    alerts.ensure()
    return run.for_each_batch(
        changes, lambda batch, batch_id: alerts.revise(batch_id, batch), mode="update"
    )


def throttled_alerts_table(spark: SparkSession, location: str) -> LiveTable:
    """Return the table of issued alerts, each with the count of anomalies suppressed after it."""
    return LiveTable(spark, location, ALERT_SCHEMA, RESULT_KEY, event_date=event_date())


def start_throttled_alerts(
    results: DataFrame,
    alerts: LiveTable,
    journal_location: str,
    run: StreamRun,
    cooldown_s: float = 600,
) -> StreamingQuery:
    """Alert on an anomaly, then suppress further alerts for that sensor for ``cooldown_s``.

    A late anomaly can shift subsequent alerts, up to the sensor's next gap of ``cooldown_s``. All
    anomalies are therefore stored in a journal, and each batch recomputes only the time ranges it
    can affect. Both tables are partitioned by date, so other dates are pruned.
    """
    schema = f"{READING_SCHEMA}, event_date DATE"
    partition_cols = ["event_date"]
    journal = KeyedTable(
        alerts.spark, journal_location, schema, RESULT_KEY, partition_by=partition_cols
    )

    def recompute_alerts(
        writes: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        with cached(journal.resolve(writes).drop("event_date")) as anomalies:
            alerts.revise(batch_id, throttle(anomalies, cooldown_s), withdrawn)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("event_date", event_date())) as new_anomalies:
            journal.append(new_anomalies)
            if batch_id == 0:
                return recompute_alerts(new_anomalies, batch_id)
            history = journal.scan()
            ranges, scan_filter = _extend_ranges_to_next_gap(
                new_anomalies, history, cooldown_s
            )
            prior_alerts = alerts.resolve(
                alerts.scan_before(batch_id).filter(scan_filter)
            )
            with cached(
                _extend_ranges_to_last_alert(ranges, prior_alerts, cooldown_s)
            ) as extended:
                affected = SkewAwareLookup(extended, _SENSOR_DAY_KEY)
                anomalies = _filter_to_day_ranges(history.filter(scan_filter), affected)
                recompute_alerts(
                    anomalies,
                    batch_id,
                    withdrawn=_filter_to_day_ranges(prior_alerts, affected),
                )

    journal.ensure()
    alerts.ensure()
    anomalies = results.filter(F.col("is_anomaly") & is_valid_epoch())
    return run.for_each_batch(
        anomalies.select(*RESULT_KEY, "temperature"), process_batch
    )


def deviations_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of distinct readings that are outliers against their sensor's baseline."""
    return KeyedTable(
        spark,
        location,
        f"{READING_SCHEMA}, deviation DOUBLE",
        [*RESULT_KEY, "temperature"],
    )


def start_deviation_alerts(
    readings: DataFrame,
    baselines: DataFrame,
    deviations: KeyedTable,
    run: StreamRun,
    sigmas: float = 3.0,
) -> StreamingQuery:
    """Report readings more than ``sigmas`` standard deviations from their sensor's mean.

    ``baselines`` is the output of ``compute_unflagged_baselines``. It is snapshotted on the first
    start, so results stay consistent across restarts.
    """
    lookup = SkewAwareLookup(run.frozen("baselines", baselines), ["sensor_id"])
    z_score = F.try_divide(F.col("temperature") - F.col("mean_temperature"), "spread")

    def process_batch(batch: DataFrame, _: int) -> None:
        # Deduplicate before any shuffle, since duplicates of a reading would all land in one shard.
        joined = lookup.join(batch if lookup.is_small else batch.distinct())
        outliers = joined.withColumn("deviation", z_score).filter(
            F.abs("deviation") > sigmas
        )
        deviations.append(outliers)

    deviations.ensure()
    return run.for_each_batch(
        readings.filter(is_finite() & is_valid_epoch()), process_batch
    )


def _count_sliding_windows(results: DataFrame, window_minutes: int) -> DataFrame:
    """Compute running ``n_readings`` and ``n_anomalies`` per sensor and window (one-minute slide).

    Each state row holds the counts for a block of consecutive windows, so a reading updates one or
    two rows rather than one per window.
    """
    minute = F.col("minute")
    block_size = _WINDOWS_PER_STATE_ROW
    blocks = F.sequence(
        F.floor((minute - (window_minutes - 1)) / block_size),
        F.floor(minute / block_size),
    )

    def aggregate_window(offset: int) -> Column:
        in_window = F.col("minute_in_block").between(
            offset, offset + window_minutes - 1
        )
        return F.struct(
            F.timestamp_seconds(
                (F.col("block") * block_size + offset) * MINUTE_S
            ).alias("window_start"),
            F.count_if(in_window).alias("n_readings"),
            F.count_if(in_window & F.col("is_anomaly")).alias("n_anomalies"),
        )

    return (
        results.withColumn("minute", bucket_index(MINUTE_S))
        .withColumn("block", F.explode(blocks))
        .withColumn("minute_in_block", minute - F.col("block") * block_size)
        .groupBy("sensor_id", "block")
        .agg(F.array(*map(aggregate_window, range(block_size))).alias("windows"))
        .select("sensor_id", F.inline("windows"))
    )


def _build_day_ranges(df: DataFrame, from_s: Column, to_s: Column) -> DataFrame:
    """Build day ranges from each row's ``from_s`` to the end of the day containing its ``to_s``.

    There is one range per sensor and ``day``, running from its own ``from_s`` to the end of the day.
    """
    days = F.explode(F.sequence(F.floor(from_s / DAY_S), F.floor(to_s / DAY_S))).alias(
        "day"
    )
    start = F.min(F.greatest("from_s", F.col("day").cast("double") * DAY_S)).alias(
        "from_s"
    )
    return (
        df.select("sensor_id", from_s.alias("from_s"), days)
        .groupBy(*_SENSOR_DAY_KEY)
        .agg(start)
    )


def _merge_day_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right)
        .groupBy(*_SENSOR_DAY_KEY)
        .agg(F.min("from_s").alias("from_s"))
    )


def _filter_to_day_ranges(df: DataFrame, ranges: SkewAwareLookup) -> DataFrame:
    with_day = df.withColumn("day", bucket_index(DAY_S))
    return ranges.join(with_day).filter("epoch_s >= from_s").select(*df.columns)


def _extend_ranges_to_next_gap(
    new_anomalies: DataFrame, history: DataFrame, cooldown_s: float
) -> tuple[DataFrame, Column]:
    """Extend the new anomalies' day ranges until they contain every cooldown that starts in them.

    The lookahead grows exponentially for runs of anomalies that cross midnight. Also returns a scan
    predicate that covers the ranges plus one cooldown before each.
    """
    event_time = F.col("epoch_s")
    cooldown_end = F.col("epoch_s") + cooldown_s
    padded_bounds = {
        "from_s": F.col("from_s") - cooldown_s - 1,
        "to_s": (F.col("day") + 1.0) * DAY_S,
    }
    ranges = materialize(_build_day_ranges(new_anomalies, event_time, cooldown_end))
    lookahead_days = 0
    while True:
        scan_filter = ScanBounds(ranges.withColumns(padded_bounds)).covers()
        anomalies = _filter_to_day_ranges(
            history.filter(scan_filter), SkewAwareLookup(ranges, _SENSOR_DAY_KEY)
        )
        covered = ranges.withColumnRenamed("from_s", "known_s")
        required = _build_day_ranges(anomalies, event_time, cooldown_end).join(
            covered, _SENSOR_DAY_KEY, "left"
        )
        with cached(required.filter("known_s IS NULL OR from_s < known_s")) as missing:
            if missing.isEmpty():
                return ranges, scan_filter
            new_ranges = _build_day_ranges(
                missing, F.col("from_s"), F.col("from_s") + lookahead_days * DAY_S
            )
            ranges, lookahead_days = (
                materialize(_merge_day_ranges(ranges, new_ranges)),
                2 * lookahead_days + 1,
            )


def _extend_ranges_to_last_alert(
    ranges: DataFrame, alerts: DataFrame, cooldown_s: float
) -> DataFrame:
    """Extend each range that starts during an alert's cooldown back to that alert."""
    event_time = F.col("epoch_s")
    cooldown_end = F.col("epoch_s") + cooldown_s
    days = F.explode(
        F.sequence(F.floor(event_time / DAY_S), F.floor(cooldown_end / DAY_S))
    )
    joined = alerts.withColumn("day", days).join(ranges, _SENSOR_DAY_KEY)
    suppressing_alerts = joined.filter(
        F.col("from_s").between(event_time, cooldown_end)
    )
    return _merge_day_ranges(
        ranges, _build_day_ranges(suppressing_alerts, event_time, F.col("from_s"))
    )
