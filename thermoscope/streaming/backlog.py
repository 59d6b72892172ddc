"""Start a consumer at a topic's latest offsets and track the backlog it skipped."""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators.skew import SkewAwareLookup
from thermoscope.sources.topics import END_OFFSETS_SCHEMA, Topic, end_offsets
from thermoscope.sources.versions import VersionedFolder
from thermoscope.streaming.runner import StreamRun

_RECORD = "backlog"
_MAX_PUSHED_BOUNDS = 64
_LONG = np.iinfo(np.int64)


class Backlog:
    """The messages in a topic at a consumer's first start, up to each partition's ``last_offset``.

    The offsets are saved with the checkpoint, so messages that arrive while the consumer is down
    are not skipped.
    """

    def __init__(self, last_offsets: DataFrame):
        self._ends = SkewAwareLookup(
            last_offsets.select("partition_id", "last_offset"), ["partition_id"]
        )

    @classmethod
    def at(cls, topic: Topic, start_s: float, run: StreamRun) -> "Backlog":
        """Snapshot the highest offsets ingested before ``start_s``, or reuse a saved snapshot."""
        prior_messages = topic.read().filter(
            F.col("ingest_ts") < F.timestamp_seconds(F.lit(start_s))
        )
        return cls(run.frozen(_RECORD, end_offsets(prior_messages)))

    @classmethod
    def recorded(cls, spark: SparkSession, run: StreamRun) -> "Backlog | None":
        """Load the saved backlog, or return None if the consumer started at the earliest offsets."""
        snapshot = VersionedFolder(spark, f"{run.progress}/{_RECORD}")
        return cls(snapshot.read(END_OFFSETS_SCHEMA)) if snapshot.latest() else None

    def mark(self, df: DataFrame, offset: str = "log_offset") -> DataFrame:
        """Add an ``in_backlog`` flag based on the ``partition_id`` and offset columns."""
        in_backlog = F.coalesce(F.col(offset) <= F.col("last_offset"), F.lit(False))
        return self._ends.join(df, "left").select(
            *df.columns, in_backlog.alias("in_backlog")
        )

    def only(self, messages: DataFrame) -> DataFrame:
        """Return only the messages in the backlog."""
        return self.mark(messages).filter("in_backlog").drop("in_backlog")

    def skip(self, messages: DataFrame) -> DataFrame:
        """Filter out backlog messages, pushing offset predicates down to avoid scanning them."""
        candidates = messages.filter(self._may_be_later())
        return self.mark(candidates).filter("NOT in_backlog").drop("in_backlog")

    def _may_be_later(self) -> Column:
        """Build a pushdown predicate that matches at least every message after the backlog.

        When there are many partitions, they are grouped and share an offset bound.
        """
        # Safe to collect: one row per topic partition, which every consumer tracks anyway.
        offsets = np.array(sorted(self._ends.table.collect()), np.int64).reshape(-1, 2)
        is_group_start = (
            np.arange(1, len(offsets)) % (len(offsets) // _MAX_PUSHED_BOUNDS + 1) == 0
        )
        groups = np.split(
            offsets, np.flatnonzero(is_group_start | (np.diff(offsets[:, 0]) > 1)) + 1
        )
        partition = F.col("partition_id")
        predicates = []
        next_id = _LONG.min
        for group in filter(len, groups[: 2 * _MAX_PUSHED_BOUNDS]):
            (first_id, min_offset), last_id = group.min(axis=0).tolist(), int(
                group[-1, 0]
            )
            if next_id < first_id:
                predicates.append(partition.between(next_id, first_id - 1))
            predicates.append(
                partition.between(first_id, last_id)
                & (F.col("log_offset") > min_offset)
            )
            next_id = min(last_id + 1, _LONG.max)
        return reduce(operator.or_, predicates, partition >= next_id)
