"""Skew-aware joins and cogroups for tables where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from thermoscope.workspace import to_small_dataframe

BROADCAST_BYTES = 64 << 20

# Work is planned in equal-sized splits: several per task so that hash partitioning balances the
# load, and capped so that each fits in memory. The minimum is about 1 MB, since Spark would
# coalesce smaller shuffle partitions.
SPLITS_PER_TASK = 4
MIN_PIECE_ROWS = 1 << 15
MAX_SPLIT_ROWS = 2_000_000
SAMPLE_ROWS_PER_SPLIT = 32

# Keys that fill at most this many splits are not salted.
_SKEW_THRESHOLD_SPLITS = 2
_MAX_SHARDS = 1 << 20
_MAX_FAN_OUT = 8
_HASH_ENTRY_BYTES = 64


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def target_split_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target number of rows per split for a table of ``n_rows``."""
    rows_per_split = n_rows // (SPLITS_PER_TASK * task_count(spark))
    return min(max(rows_per_split, MIN_PIECE_ROWS), MAX_SPLIT_ROWS)


def ensure_parallelism(rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Repartition an input that would leave most cores idle during expensive per-row work.

    Inputs with enough partitions are not shuffled. ``id_cols`` are columns that identify a row.
    """
    n_partitions = rows.rdd.getNumPartitions()
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not 0 < n_partitions <= n_cores // 4:
        return rows
    return rows.repartition(min(n_cores, _MAX_FAN_OUT * n_partitions), *id_cols)


class SplitSample:
    """A sample used to plan a table's splits. It affects partitioning only, never the results.

    Attributes:
        n_rows: the row count of the full table.
        rows: the sampled rows, about ``SAMPLE_ROWS_PER_SPLIT`` per split.
        size: the expected sample size.
        is_needed: whether the table is large enough for any key in it to be worth splitting.
    """

    def __init__(
        self, table: DataFrame, max_splits: int, max_split_rows: int = MAX_SPLIT_ROWS
    ):
        self.n_rows = n_rows = table.count()
        rows_per_split = min(
            target_split_rows(table.sparkSession, n_rows), max_split_rows
        )
        self.size = SAMPLE_ROWS_PER_SPLIT * min(
            n_rows // rows_per_split + 1, max_splits
        )
        self.rows = table.sample(fraction=self.size / max(n_rows, self.size), seed=0)
        self.is_needed = n_rows > _SKEW_THRESHOLD_SPLITS * rows_per_split


class SaltingPlan:
    """A plan for salting a table so that no (key, ``shard_no``) group is much larger than a split.

    Each key's shard count scales with its row count, so non-skewed keys keep a single shard and
    their lookup rows are not replicated. The methods accept the table or any subset of its rows.
    Identical rows hash to the same shard, so deduplicate or aggregate them first.

    Key sizes are estimated from a sample of ``table``. If ``is_counted``, ``table`` instead holds
    a precomputed ``count`` per key, and the underlying rows are not scanned.
    """

    def __init__(self, table: DataFrame, key: Sequence[str], is_counted: bool = False):
        self.key = list(key)
        key_hash = F.xxhash64(*key).alias("key_hash")
        if is_counted:
            n_rows = table.agg(F.sum("count")).first()[0] or 0
            shard_size = max(
                target_split_rows(table.sparkSession, n_rows), n_rows // _MAX_SHARDS
            )
            n_shards = F.ceil(F.sum("count") / shard_size).alias("n_shards")
            key_sizes = table.groupBy(key_hash).agg(n_shards)
        else:
            sample = SplitSample(table.select(key_hash), _MAX_SHARDS)
            n_shards = F.ceil(F.count("*") / SAMPLE_ROWS_PER_SPLIT).alias("n_shards")
            key_sizes = (
                sample.rows.where(F.lit(sample.is_needed))
                .groupBy("key_hash")
                .agg(n_shards)
            )
        # A skewed key fills more than two splits, so this collects at most 2^19 rows of 16 bytes.
        skewed_keys = key_sizes.where(
            F.col("n_shards") > _SKEW_THRESHOLD_SPLITS
        ).toArrow()
        self.has_heavy_keys = skewed_keys.num_rows > 0
        self._heavy = F.broadcast(to_small_dataframe(table.sparkSession, skewed_keys))

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add the salt column ``shard_no``, derived from a hash of the whole row."""
        shard_no = F.pmod(F.xxhash64(*rows.columns), F.col("n_shards")).alias(
            "shard_no"
        )
        return self._with_shard_count(rows).select(*rows.columns, shard_no)

    def light_and_heavy(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with non-skewed (single-shard) keys and skewed keys."""
        df = self._with_shard_count(rows)
        is_unsalted = F.col("n_shards") == 1
        return df.where(is_unsalted).drop("n_shards"), df.where(~is_unsalted).drop(
            "n_shards"
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join with a lookup that has few rows per key."""
        joined = self.salt(rows).join(
            self._replicate(lookup), [*self.key, "shard_no"], how
        )
        return joined.drop("shard_no")

    def cogroup(
        self, rows: DataFrame, lookup: DataFrame, keep: Sequence[str] | None = None
    ) -> PandasCogroupedOps:
        """Cogroup each shard of ``rows`` with the ``lookup`` rows for its key.

        If ``keep`` is set, other non-key columns are only hashed for the salt and are not shuffled.
        """
        salted_key = [*self.key, "shard_no"]
        salted = self.salt(rows)
        if keep is not None:
            salted = salted.select(*salted_key, *keep)
        return salted.groupBy(*salted_key).cogroup(
            self._replicate(lookup).groupBy(*salted_key)
        )

    def _replicate(self, lookup: DataFrame) -> DataFrame:
        shard_no = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias(
            "shard_no"
        )
        return self._with_shard_count(lookup).select(*lookup.columns, shard_no)

    def _with_shard_count(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(
            self._heavy, F.xxhash64(*self.key) == F.col("key_hash"), "left"
        )
        return joined.select(
            *rows.columns, F.coalesce("n_shards", F.lit(1)).alias("n_shards")
        )


class SkewAwareLookup:
    """A lookup table with few rows per key, for joining to potentially skewed data.

    The table is scanned once to estimate its size, so cache it if it is expensive to compute.
    Small tables are broadcast to avoid a shuffle; larger ones use a salted join.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self.table = table
        self.key = list(key)
        # JSON length approximates a row's in-memory size, regardless of column types.
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
        n_bytes = table.agg(F.sum(row_bytes)).first()[0]
        self.is_empty = n_bytes is None
        self.is_small = self.is_empty or n_bytes <= BROADCAST_BYTES

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), self.key, how)
        if rows.isStreaming:
            return rows.join(self.table, self.key, how)
        return SaltingPlan(rows, self.key).join(rows, self.table, how)
