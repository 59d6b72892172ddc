"""Scratch storage that is shared by all executors and survives executor failures."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from thermoscope.sources import files

# Spark's default Parquet timestamp type (INT96) has no statistics, which prevents pruning by time.
TIMESTAMP_PRUNING_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_own_tables: ContextVar[list[str]] = ContextVar("own_tables")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="thermoscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: object) -> DataFrame:
    """Write ``rows`` to a table in the shared folder and read it back to avoid recomputation.

    ``options`` are passed to the Parquet writer. The table is not cleaned up unless it is written
    inside a ``temporary_intermediates`` block.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, "intermediate")
    rows.write.options(**options).parquet(path)
    _own_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside the ``with`` block.

    The block must write or collect its results before exiting. Other threads' tables are unaffected.
    """
    table_paths: list[str] = []
    token = _own_tables.set(table_paths)
    try:
        yield
    finally:
        _own_tables.reset(token)
        for table_path in table_paths:
            file_system, path = files.resolve(spark, table_path)
            file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to truncate lineage in iterative jobs."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def to_small_dataframe(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a collected Arrow table of bounded size back to a DataFrame."""
    # Combine chunks because Spark stops reading an Arrow table at the first empty chunk.
    return spark.createDataFrame(table.combine_chunks())


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. An already cached DataFrame stays cached on exit."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
