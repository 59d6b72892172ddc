"""Skew-resistant running aggregates over ordered series.

``Window.partitionBy("sensor_id")`` sorts all of a sensor's rows in one task, and one sensor may
hold a third of the table. This module range-partitions long series into slices at sampled
quantiles of the sort key. Each slice is its own window partition, and a small broadcast table
supplies the partial aggregates of the other slices. Slice boundaries affect only load balancing,
never the result.

A task sorts all of its slices, so the task count scales with the table to bound task size.
"""

import copy
import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from thermoscope.operators.skew import (
    SPLITS_PER_TASK,
    SAMPLE_ROWS_PER_SPLIT,
    SplitSample,
)

# Target maximum rows sorted per task, even if the session has few shuffle partitions.
TASK_ROWS = 1_000_000
# Bounds the collected sample (about a million rows), slice boundaries and broadcast aggregates.
_MAX_SLICES = 1 << 15


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate whose partial results can be combined. Null values are skipped."""

    values: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    inclusive: bool = True


def running_sum(values: Column, backward: bool = False) -> RunningAggregate:
    """Define a cumulative sum through the current row, from the series end if ``backward``."""
    return RunningAggregate(values, F.sum, _null_safe_add, backward)


def running_max(values: Column, backward: bool = False) -> RunningAggregate:
    """Define a cumulative maximum through the current row, from the series end if ``backward``."""
    return RunningAggregate(values, F.max, F.greatest, backward)


def previous(values: Column) -> RunningAggregate:
    """Define a null-skipping lag. Values must ascend, e.g. a struct with the sort key first."""
    return RunningAggregate(values, F.max, F.greatest, inclusive=False)


def following(values: Column) -> RunningAggregate:
    """Define a null-skipping lead. Values must ascend, e.g. a struct with the sort key first."""
    return RunningAggregate(values, F.min, F.least, backward=True, inclusive=False)


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums, either of which may be null."""
    return F.coalesce(left + right, left, right)


class Series:
    """One ordered series per ``key``; a single series if ``key`` is empty.

    The constructor counts and samples ``rows``, so materialize an expensive input first.
    Rows that tie on ``key`` and ``order`` stay in one slice, so ``order`` should be nearly unique.

    Attributes:
        rows: the input with ``slice_no``, which is non-decreasing within a series.
        has_cuts: whether any series was long enough to be split into slices.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], order: Sequence[str]):
        self.key = list(key)
        self.order = list(order)
        series_hash = F.xxhash64(F.lit(0), *key)
        sort_key = F.struct(series_hash.alias("series_hash"), *order)
        sort_keys = rows.select(sort_key.alias("point"))
        sample = SplitSample(sort_keys, _MAX_SLICES, TASK_ROWS // SPLITS_PER_TASK)
        skewed_hashes, boundaries = _choose_slice_boundaries(sample)

        self._n_tasks = math.ceil(sample.n_rows / TASK_ROWS)
        self._is_sliced = series_hash.isin(skewed_hashes)
        self.has_cuts = bool(boundaries)
        keyed_rows = rows.withColumn("point", F.when(self._is_sliced, sort_key))
        self.rows = _assign_slice_numbers(keyed_rows, boundaries)

    def thinned(self) -> "Series":
        """Return a copy in which the sliced series are deduplicated.

        Identical rows always share a slice, so many duplicates would overload one task. Unsliced
        series are too short to cause skew, so they keep their duplicates and skip the shuffle.
        """
        series = copy.copy(self)
        if self.has_cuts:
            series.rows = self.rows.filter(~self._is_sliced).union(
                self.cut_rows().distinct()
            )
        return series

    def by_slice(self) -> tuple[DataFrame, list[str]]:
        """Return ``rows`` with ``slice_hash``, and the partition columns for per-slice windows.

        These windows share one shuffle, with at most about ``TASK_ROWS`` rows per task.
        """
        slice_key = [*self.key, "slice_no"]
        # Repartition by hash: if the raw key contains a double, the window would shuffle again.
        rows = self.rows.withColumn("slice_hash", F.hash(*slice_key))
        return self.spread(rows, ["slice_hash"]), ["slice_hash", *slice_key]

    def spread(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition series-derived rows for windowing if shuffle partitions are too few."""
        if self._n_tasks <= int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return rows
        return rows.repartition(self._n_tasks, *partition_cols)

    def accumulate(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate. The rows are shuffled once."""
        sliced, slice_key = self.by_slice()
        windowed = sliced.withColumns(
            {
                name: agg.aggregate(agg.values).over(
                    _cumulative_window(
                        slice_key, self.order, agg.backward, agg.inclusive
                    )
                )
                for name, agg in aggregates.items()
            }
        ).drop("slice_hash")
        if not self.has_cuts:
            return windowed
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"carried.{name}"))
            for name in [*self.key, "slice_no"]
        ]
        combined = {
            name: agg.combine(F.col(f"carried.{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        prefix_aggs = F.broadcast(self._carried_into_slices(aggregates))
        return (
            windowed.join(prefix_aggs, join_condition, "left")
            .withColumns(combined)
            .drop("carried")
        )

    def numbered(self, name: str) -> DataFrame:
        """Add a consecutive, 1-based row number within each series."""
        return self.accumulate(**{name: running_sum(F.lit(1))})

    def cut_rows(self) -> DataFrame:
        """Return the rows of the sliced series, which span at most two slices per boundary."""
        return self.rows.filter(self._is_sliced)

    def _carried_into_slices(
        self, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a sliced series, compute each aggregate over the preceding slices."""
        partial_aggs = (
            self.cut_rows()
            .groupBy(*self.key, "slice_no")
            .agg(
                *(
                    agg.aggregate(agg.values).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        prefix_aggs = {
            name: agg.aggregate(F.col(name)).over(
                _cumulative_window(
                    self.key, ["slice_no"], agg.backward, inclusive=False
                )
            )
            for name, agg in aggregates.items()
        }
        return partial_aggs.withColumns(prefix_aggs).select(
            F.struct("*").alias("carried")
        )


def _cumulative_window(
    key: list[str], order: list[str], backward: bool, inclusive: bool
) -> WindowSpec:
    """Build an expanding window frame, which Spark computes in one pass, unlike a shrinking one."""
    direction = F.desc if backward else F.asc
    window = Window.partitionBy(*key).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _choose_slice_boundaries(sample: SplitSample) -> tuple[list[int], list[str]]:
    """Return the hashes of series longer than a slice, and their ascending boundaries as JSON."""
    if not sample.is_needed:
        return [], []
    sorted_sample = (
        sample.rows.orderBy("point").select(F.to_json("point")).take(2 * sample.size)
    )
    quantiles = [row[0] for row in sorted_sample[::SAMPLE_ROWS_PER_SPLIT]]
    hashes = [json.loads(quantile)["series_hash"] for quantile in quantiles]
    skewed_hashes = {
        series_hash for series_hash, count in Counter(hashes).items() if count > 1
    }
    boundaries = [
        quantile
        for quantile, series_hash in zip(quantiles, hashes)
        if series_hash in skewed_hashes
    ]
    return sorted(skewed_hashes), boundaries


def _assign_slice_numbers(rows: DataFrame, boundaries: list[str]) -> DataFrame:
    """Replace ``point`` with ``slice_no``, the number of boundaries below it (0 if it is null).

    Uses a binary search with one projection per level to stay within whole-stage codegen.
    """
    level_type = ArrayType(rows.schema["point"].dataType)
    sort_key = F.col("point")
    left = F.expr("2 * slice_no")
    right = F.expr("2 * slice_no + 1")
    rows = rows.withColumn("slice_no", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[(1 << bit) - 1 :: 2 << bit])}]"), level_type
        )
        child = F.when(sort_key > F.get(pivots, "slice_no"), right).otherwise(left)
        rows = rows.withColumn("slice_no", child)
    # The generator blocks predicate pushdown, which would double the filter's size at each level.
    return rows.withColumn("slice_no", F.explode(F.array("slice_no"))).drop("point")
