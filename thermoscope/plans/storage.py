"""Plans that create, upsert into, compact and reprocess the stored results."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.model.detector import CANDIDATE
from thermoscope.model.store import load_detector
from thermoscope.operators.writes import get_latest_writes, find_overwrites
from thermoscope.plans.context import get_retained_topic, stored_results
from thermoscope.schemas import RESULT_COLUMNS
from thermoscope.sources.inputs import read_table
from thermoscope.sources.results import ResultsTable
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workflows import maintenance
from thermoscope.workflows.hourly import HourlySummary
from thermoscope.workspace import new_work_folder


def ensure_results_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Create the results table in the catalog, load it, rerun the setup, and read it back.

    The setup is idempotent: the namespace and table are created only if missing, so every job can
    run it at startup. Stored rows are returned unchanged, including invalid values.
    """
    folder = folder or new_work_folder(spark, "setup")
    namespace = f"telemetry_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
    table = ResultsTable(spark, f"{folder}/results", name=f"{namespace}.results")
    table.ensure()
    table.load(stored_results(spark, data_dir))
    table.ensure()
    return table.read().select(*RESULT_COLUMNS)


def upsert_results(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load a results table, upsert the write log into it, and return the outcome for each key.

    The latest write per key replaces the whole row, and writes with invalid keys are quarantined.
    ``outcome`` is ``inserted``, ``replaced`` or ``kept``. The upsert is idempotent.
    """
    folder = folder or new_work_folder(spark, "upsert")
    table = ResultsTable(spark, f"{folder}/results")
    table.load(stored_results(spark, data_dir))
    writes = read_table(spark, data_dir, "result_writes")
    maintenance.apply_writes(table, writes, f"{folder}/quarantine")
    return maintenance.read_with_outcomes(table)


def latest_per_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the write log into a table with the latest write per sensor and event time.

    Writes with invalid keys are ignored, and ``n_writes`` counts a retried write once. The log is
    not modified; each run writes a new version of the table to ``folder``.
    """
    compacted = get_latest_writes(read_table(spark, data_dir, "result_writes"))
    output = VersionedFolder(spark, folder or new_work_folder(spark, "compacted"))
    return output.write(compacted.select(*RESULT_COLUMNS, "write_id", "n_writes"))


def overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the writes that silently changed a result, along with the previous values.

    A write is included if its temperature or flag differs from the previous write for the same
    key. Retries do not count as changes, and null and NaN each equal only themselves.
    """
    return find_overwrites(read_table(spark, data_dir, "result_writes"))


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the hourly rollup, refresh it incrementally from the write log, and return it.

    Returns one row per sensor and UTC hour, with its counts and the mean and maximum of its finite
    temperatures. Hours with new, late or corrected results are recomputed and marked
    ``touched``; the others are not rewritten.
    """
    results = stored_results(spark, data_dir)
    summary = HourlySummary(spark, folder or new_work_folder(spark, "hourly"))
    summary.build(results)
    summary.refresh(results, read_table(spark, data_dir, "result_writes"))
    return summary.read()


def replay_log_backfill(
    spark: SparkSession,
    data_dir: str,
    detector: str = CANDIDATE,
    folder: str | None = None,
) -> DataFrame:
    """Backfill a new version of the results by replaying the retained log with a new detector.

    Messages are parsed, quarantined and scored as in the streaming job. The latest message per key
    replaces the stored row and is marked ``replayed``; other rows are copied unchanged. The old
    table remains readable.
    """
    folder = folder or new_work_folder(spark, "backfill")
    return maintenance.backfill(
        get_retained_topic(spark, data_dir).read(),
        stored_results(spark, data_dir),
        load_detector(spark, data_dir, detector),
        f"{folder}/results",
        f"{folder}/quarantine",
    )


def rescore_results(
    spark: SparkSession,
    data_dir: str,
    detector: str = CANDIDATE,
    folder: str | None = None,
) -> DataFrame:
    """Rescore all results into a new version and return the rows whose anomaly flag changed.

    ``was_anomaly`` is the stored flag and ``is_anomaly`` the new one. The version in ``folder``
    contains every row, changed or not, and the old table remains readable.
    """
    rescored = maintenance.rescore(
        stored_results(spark, data_dir),
        load_detector(spark, data_dir, detector),
        folder or new_work_folder(spark, "rescored"),
    )
    return rescored.filter(F.col("was_anomaly") != F.col("is_anomaly"))
