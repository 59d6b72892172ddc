"""Shared context for the built-in jobs: the default as-of time and common inputs."""

from pyspark.sql import DataFrame, SparkSession

from thermoscope.model.training import union_populations
from thermoscope.sources.inputs import read_table, table_path
from thermoscope.sources.topics import FolderTopic

# 2024-01-31 00:00 UTC. Time-dependent jobs use this as their default as-of time, so that
# results for the same export are reproducible on any day. The CLI passes the current time
# instead.
EXPORT_TIME_S = 1_706_659_200.0


def stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored results, which have one row per sensor and timestamp."""
    return read_table(spark, data_dir, "stored_results")


def get_retained_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the temperature topic backed by the retained message log."""
    return FolderTopic(spark, table_path(data_dir, "sensor_messages"))


def load_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of the finite normal and hot samples."""
    return union_populations(
        read_table(spark, data_dir, "normal_samples"),
        read_table(spark, data_dir, "hot_samples"),
    )
