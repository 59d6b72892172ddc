"""Tests for the storage, caching and cleanup of intermediate results."""

import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from thermoscope import schemas
from thermoscope.sources.results import ResultsTable
from thermoscope.workflows.serving import refresh_dashboard
from thermoscope.workspace import (
    cached,
    materialize,
    get_shared_folder,
    temporary_intermediates,
)


def list_intermediate_paths(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("intermediate_*"))


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_intermediates_deletes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(1))
    with temporary_intermediates(spark), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(materialize, spark.range(2)).result()
        retained_paths = list_intermediate_paths(spark)
        outer_df = materialize(spark.range(3))
        with pytest.raises(ZeroDivisionError), temporary_intermediates(spark):
            materialize(outer_df)
            raise ZeroDivisionError
        assert (
            len(list_intermediate_paths(spark) - retained_paths) == 1
            and outer_df.count() == 3
        )
    assert list_intermediate_paths(spark) == retained_paths
    assert existing_df.union(other_thread_df).count() == 3


def test_dashboard_refresh_cleans_up_intermediate_tables(spark, tmp_path):
    table = ResultsTable(spark, str(tmp_path / "results"))
    table.append(spark.sql("SELECT 'a', 5D, 5D, true").toDF(*schemas.RESULT_COLUMNS))
    paths_before = list_intermediate_paths(spark)
    dashboard = refresh_dashboard(table, str(tmp_path / "dashboard"), now=10)
    assert list_intermediate_paths(spark) == paths_before
    assert [row.sensor_id for row in dashboard.sensors.collect()] == ["a"]


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = mock_session_without_shared_folder("local[2]")
    checkpoint_dir = get_shared_folder(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_cached_unpersists_only_when_outermost_context_exits(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
