"""Append-only Parquet tables.

Parquet has no in-place updates, so keyed tables are merge-on-read: they store every write and
readers select the latest per key. Appends are idempotent for readers, so batches can be retried.
A table supports any number of readers but only one writer at a time.
"""

import re
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermoscope.operators.keyed import get_latest_per_key
from thermoscope.sources import files
from thermoscope.workspace import TIMESTAMP_PRUNING_CONF, session_defaults

_TABLE_NAME = re.compile(r"\w+\.\w+", re.ASCII)
# Scans use statistics to skip whole pages, so small pages reduce I/O for key lookups.
PARQUET_PRUNING_CONF = {
    **TIMESTAMP_PRUNING_CONF,
    "parquet.page.row.count.limit": "1000",
}
# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class Table(Protocol):
    """The storage-agnostic table interface used by jobs."""

    spark: SparkSession

    def ensure(self) -> None:
        """Create the table if it does not exist. Existing data is never modified."""

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""

    def scan(self) -> DataFrame:
        """Return all stored rows, which may include superseded ones."""

    def read(self) -> DataFrame:
        """Return the current state of the table."""


class ParquetTable:
    """A Parquet folder with a declared schema, optionally partitioned by its trailing columns.

    If ``name`` is given as ``namespace.table``, it is also registered in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        name: str | None = None,
    ):
        if name is not None and not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"A table name must look like namespace.table, not {name!r}."
            )
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.name = name

    def ensure(self) -> None:
        """Create the folder, namespace and table if missing. Existing data is never modified."""
        files.make_folder(self.spark, self.location)
        if self.name is None:
            return
        if self.spark.catalog.tableExists(self.name):
            self._check_registered_location()
        else:
            self._register()

    def as_stored(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema: missing columns become null and extras are dropped."""
        return rows.to(self.schema)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        rows = self.as_stored(rows)
        if self.partition_by:
            rows = self._cluster(rows)
        with session_defaults(rows.sparkSession, PARQUET_PRUNING_CONF):
            if self.name is None:
                rows.write.mode("append").partitionBy(*self.partition_by).parquet(
                    self.location
                )
            else:
                rows.write.insertInto(self.name)

    def is_new(self) -> bool:
        """Return whether the table has no data files yet."""
        return files.find_data_file(self.spark, self.location) is None

    def scan(self) -> DataFrame:
        """Return all rows appended so far."""
        if self.name is None:
            return self.spark.read.schema(self.schema).parquet(self.location)
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        return self.scan()

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files. Unlike a repartition, this splits skewed partitions."""
        return rows.hint("rebalance", *self.partition_by)

    def _register(self) -> None:
        namespace = self.name.partition(".")[0]
        parent = self.location.rpartition("/")[0]
        partition_cols = ", ".join(self.partition_by)
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(parent)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {_quote_sql_string(self.location)}"
        )
        if self.partition_by and files.list_folder(self.spark, self.location):
            self.spark.catalog.recoverPartitions(self.name)

    def _check_registered_location(self) -> None:
        description = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}")
        catalog_path = description.filter("col_name = 'Location'").first()["data_type"]
        if files.qualify_path(self.spark, catalog_path) != self.location:
            raise ValueError(
                f"Table {self.name} lies at {catalog_path}, not at {self.location}."
            )


class KeyedTable(ParquetTable):
    """A merge-on-read table that exposes the latest row per ``key``, ordered by ``order``.

    Partition columns must be derived from the key. Filters on either are pushed down. In the
    catalog, the table holds every write and the view ``<name>_current`` has one row per key.

    A table initialized with ``load``, such as a compacted one, has a *base* with one row per key.
    Readers merge only the keys written since then (the *delta*). Unchanged partitions are plain
    scans, with no shuffle and full predicate pushdown.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        *,
        partition_by: Sequence[str] = (),
        name: str | None = None,
    ):
        super().__init__(spark, location, schema, partition_by=partition_by, name=name)
        self.key = [*self.partition_by, *key]
        self.order = list(order)

    def as_stored(self, rows: DataFrame) -> DataFrame:
        if missing := set(self.key) - set(rows.columns):
            raise ValueError(
                f"Rows for {self.location} lack the key columns {sorted(missing)}."
            )
        return super().as_stored(rows)

    def load(self, rows: DataFrame) -> None:
        """Bulk-load rows, which must have unique keys. In a new table they become the base."""
        self.ensure()
        was_new = self.is_new()
        self.append(rows)
        if was_new and (data_file := files.find_data_file(self.spark, self.location)):
            files.touch(
                self.spark, f"{self.location}/_base/{_WRITE_ID.search(data_file)[0]}"
            )

    def read(self) -> DataFrame:
        """Return the latest row per key."""
        unchanged, to_merge = self.split(keep_outranked=False)
        return unchanged.unionByName(self.resolve(to_merge))

    def split(self, keep_outranked: bool = True) -> tuple[DataFrame, DataFrame]:
        """Split ``scan()`` into base rows whose keys have no other write, and rows to merge.

        If ``keep_outranked`` is false, the latter omit base rows that any later write supersedes.
        The scan skips them using Parquet statistics, so a bulk load is not read and joined twice.
        """
        writes = self.scan()
        base_write_ids = files.list_folder(self.spark, f"{self.location}/_base")
        if not base_write_ids:
            return writes.limit(0), writes
        in_base = F.col("_metadata.file_name").contains(base_write_ids[0])
        # Nulls sort first, so a row with no ordering value is superseded by any row that has one.
        has_order = F.col(self.order[0]).isNotNull() if self.order else F.lit(False)
        is_affected, all_have_order = self._in_partitions_of(
            writes.filter(~in_base), F.every(has_order)
        )
        delta = writes.filter(~in_base & is_affected)
        affected_base = writes.filter(in_base & is_affected)
        delta_keys = delta.select(
            *(F.col(name).alias(f"later_{name}") for name in self.key)
        ).distinct()
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"later_{name}")) for name in self.key
        ]
        unaffected_base = writes.filter(in_base & ~is_affected)
        candidates = (
            affected_base.filter(has_order)
            if all_have_order and not keep_outranked
            else affected_base
        )
        return (
            unaffected_base.union(
                affected_base.join(delta_keys, join_condition, "anti")
            ),
            delta.union(candidates.join(delta_keys, join_condition, "semi")),
        )

    def resolve(self, writes: DataFrame, **extra_aggs: Column) -> DataFrame:
        """Deduplicate a subset of ``scan()``, which must include the latest write of its keys.

        ``extra_aggs`` are additional aggregates over each key's writes.
        """
        return get_latest_per_key(writes, self.key, self.order, **extra_aggs)

    def compact_into(self, target: "KeyedTable") -> None:
        """Copy only the latest write per key to ``target``, which can then replace this table."""
        unchanged, to_merge = self.split()
        target.load(
            unchanged.unionByName(get_latest_per_key(to_merge, self.key, self.order))
        )

    def _in_partitions_of(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[Column, bool]:
        """Build a partition filter that matches all of ``rows`` and never evaluates to null.

        Also returns the result of ``agg_expr``, a boolean aggregate computed in the same scan.
        """
        partition_aggs = [F.collect_set(F.struct(name)) for name in self.partition_by]
        n_rows, agg_result, *value_sets = rows.agg(
            F.count("*"), agg_expr, *partition_aggs
        ).first()
        condition = F.lit(n_rows > 0)
        for name, structs in zip(self.partition_by, value_sets):
            values = [value for (value,) in structs]
            in_values = F.col(name).isin(
                [value for value in values if value is not None]
            )
            condition &= F.when(F.col(name).isNull(), None in values).otherwise(
                in_values
            )
        return condition, bool(agg_result)

    def _cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort each file by key, so key filters can skip most Parquet pages."""
        sort_cols = dict.fromkeys([*self.partition_by, *self.key])
        return super()._cluster(rows).sortWithinPartitions(*sort_cols)

    def _register(self) -> None:
        super()._register()
        value_cols = [
            name for name in self.schema.names if name not in self.key + self.order
        ]
        order_by_desc = ", ".join(f"{name} DESC" for name in self.order + value_cols)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name}_current AS SELECT * EXCEPT (recency) FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {', '.join(self.key)} "
            f"ORDER BY {order_by_desc}) AS recency FROM {self.name}) WHERE recency = 1"
        )


class LiveTable(KeyedTable):
    """A keyed table that a single stream updates per micro-batch with upserts and soft deletes.

    Later batches win, so the table must stay paired with the stream's checkpoint. ``date_cols`` are
    partition columns computed from each write, so a batch can read only the dates near its rows.
    Unlike the key, they may change between writes, and they are hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        **date_cols: Column,
    ):
        ddl_parts = [
            schema,
            "batch_id BIGINT, is_live BOOLEAN",
            *(f"{name} DATE" for name in date_cols),
        ]
        super().__init__(
            spark, location, ", ".join(ddl_parts), key, order=["batch_id", "is_live"]
        )
        self.partition_by = list(date_cols)
        self._dates = date_cols
        self._last_batch_id: int | None = None

    def as_stored(self, rows: DataFrame) -> DataFrame:
        return super().as_stored(rows).withColumns(self._dates)

    def read(self) -> DataFrame:
        return self.resolve(self.scan())

    def revise(
        self, batch_id: int, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Soft-delete the keys in ``withdrawn``, then upsert ``rows``, in a single write.

        Alternatively, ``rows`` can include ``is_live`` to mark each as an upsert or a tombstone.
        """
        self._check_progress(batch_id)
        if "is_live" not in rows.columns:
            rows = rows.withColumn("is_live", F.lit(True))
        if withdrawn is not None:
            rows = rows.unionByName(withdrawn.withColumn("is_live", F.lit(False)))
        self.append(rows.withColumn("batch_id", F.lit(batch_id)))

    def scan_before(self, batch_id: int) -> DataFrame:
        """Return writes from earlier batches only, so a retry does not read its own output."""
        return self.scan().filter(F.col("batch_id") < batch_id)

    def resolve(self, writes: DataFrame, **extra_aggs: Column) -> DataFrame:
        return (
            super()
            .resolve(writes, **extra_aggs)
            .filter("is_live")
            .drop(*self.order, *self._dates)
        )

    def _check_progress(self, batch_id: int) -> None:
        """Raise if the table is ahead of the stream.

        A stream that lost its checkpoint restarts at batch 0, so old rows would mask its writes.
        """
        is_next_batch = self._last_batch_id == batch_id - 1
        if (
            not is_next_batch
            and not self.scan().filter(F.col("batch_id") > batch_id).isEmpty()
        ):
            raise ValueError(
                f"{self.location} is ahead of the stream's progress. Start over with a new table."
            )
        self._last_batch_id = batch_id


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
