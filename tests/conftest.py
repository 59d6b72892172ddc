import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import fleet
from thermoscope.operators import skew


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Reduce per-query overhead, since the tests run many tiny queries.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use UTC+05:45 to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch):
    """Lower the skew split threshold so every job merges slices and shards, even on small tables."""
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 32)


@pytest.fixture(scope="session")
def export_dir() -> str:
    """Directory containing a typical export of the fleet's tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small tables with boundary values, duplicates and heavy skew on one sensor."""
    return fleet.write_tables(
        tmp_path_factory.mktemp("awkward"), fleet.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory simulating a new installation, where only the detector tables have rows."""
    tables = {name: [] for name in fleet.SCHEMAS} | fleet.make_catalog_tables()
    return fleet.write_tables(tmp_path_factory.mktemp("empty"), tables)
