"""Readers for the telemetry tables. Each is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from thermoscope import schemas
from thermoscope.sources import files

TABLE_SCHEMAS = {
    "stored_results": schemas.RESULT_SCHEMA,
    "sensor_messages": schemas.MESSAGE_SCHEMA,
    "heatwave_messages": schemas.MESSAGE_SCHEMA,
    "sensor_readings": schemas.READING_SCHEMA,
    "result_writes": schemas.WRITE_SCHEMA,
    "normal_samples": schemas.SAMPLE_SCHEMA,
    "hot_samples": schemas.SAMPLE_SCHEMA,
    "labeled_readings": schemas.LABELED_READING_SCHEMA,
    "saved_filters": schemas.SAVED_FILTER_SCHEMA,
    "detectors": schemas.CATALOG_DETECTOR_SCHEMA,
    "detector_trees": schemas.CATALOG_TREE_SCHEMA,
}

BATCH_BYTES_PER_CORE = 512 << 20
_UNLIMITED_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a telemetry folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_parquet(
    spark: SparkSession, location: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet file or folder. ``options`` are passed to Spark's file stream source.

    A large backlog is processed in micro-batches sized to the cluster. New files are read whatever
    their modification time; by default, Spark silently skips files more than a week old.
    """
    defaults = {"maxFileAge": _UNLIMITED_FILE_AGE}
    if "maxFilesPerTrigger" not in options:
        n_cores = spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(BATCH_BYTES_PER_CORE * n_cores)
    reader = spark.readStream.schema(schema).options(**defaults | options)
    return reader.parquet(files.to_stream_path(spark, location))
