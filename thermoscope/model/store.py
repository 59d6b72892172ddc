"""Save and load detectors.

A *model table* has one row per detector, with its settings, score threshold and score curve.
Training writes a new version of this table to a model location. A *catalog* is a folder with the
tables ``detectors`` and ``detector_trees``, which store forests as individual tree nodes. Scoring
jobs can load from either format.
"""

from collections.abc import Callable
from dataclasses import asdict, fields
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.model.detector import DEPLOYED, Detector
from thermoscope.model.forest import ForestSettings, ScoreCurve, score_curve_from_trees
from thermoscope.sources import files
from thermoscope.sources.inputs import read_table, table_path
from thermoscope.sources.versions import VersionedFolder
from thermoscope.workspace import materialize

CURVE_SCHEMA = "edges ARRAY<DOUBLE>, scores ARRAY<DOUBLE>"
MODEL_SCHEMA = (
    "detector STRING, score_cut DOUBLE, n_train BIGINT, "
    f"n_trees INT, sample_size INT, contamination DOUBLE, seed BIGINT, {CURVE_SCHEMA}"
)

# Loaded detectors are held in memory and broadcast, so larger catalogs are processed in batches.
MAX_LOADED_DETECTORS = 64
MAX_LOADED_TREES = 20_000
# Each model row is about 100 KB. Small row groups keep reader batches small, and a Bloom filter
# lets a lookup by name skip all but one row group.
MODEL_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.enabled#detector": True,
    "parquet.bloom.filter.expected.ndv#detector": 2_000,
}


def save_detector(spark: SparkSession, detector: Detector, location: str) -> None:
    """Save ``detector`` as the current model at ``location``, superseding any previous version."""
    row = {
        "detector": detector.name,
        "score_cut": detector.score_cut,
        "n_train": detector.n_train,
        **asdict(detector.settings),
        **asdict(detector.curve),
    }
    save_models(
        spark.createDataFrame(pa.Table.from_pylist([row]), MODEL_SCHEMA), location
    )


def save_models(models: DataFrame, location: str) -> DataFrame:
    """Write a model table as the next version at ``location``, then read it back and return it."""
    spark = models.sparkSession
    with VersionedFolder(spark, location).new() as version_path:
        models.write.options(**MODEL_FILE_OPTIONS).parquet(version_path)
    return spark.read.schema(MODEL_SCHEMA).parquet(version_path)


def load_models(spark: SparkSession, location: str) -> DataFrame:
    """Load the latest model table at ``location``. Raises ``FileNotFoundError`` if none exists."""
    version_path = VersionedFolder(spark, location).latest()
    if version_path is None:
        raise FileNotFoundError(f"No detector is saved at {location}. Train one first.")
    return spark.read.schema(MODEL_SCHEMA).parquet(version_path)


def load_detector(
    spark: SparkSession, location: str, name: str | None = None
) -> Detector:
    """Load one detector from a model location or a catalog.

    If ``name`` is omitted, load the model location's only detector or the catalog's deployed one.

    Raises:
        FileNotFoundError: if there is no such detector.
    """
    if _is_catalog(spark, location):
        return load_catalog(spark, location, [name or DEPLOYED])[0]
    models = load_models(spark, location)
    if name is not None:
        models = models.filter(F.col("detector") == name)
    matches = models.limit(2).toArrow()
    if matches.num_rows == 0:
        raise FileNotFoundError(f"No detector named {name!r} is saved at {location}.")
    if matches.num_rows > 1:
        raise ValueError(f"{location} holds several detectors; name the one to load.")
    row = matches.drop_columns(["edges", "scores"]).to_pylist()[0]
    curve = ScoreCurve.from_row(matches)
    settings = ForestSettings(
        **{field.name: row[field.name] for field in fields(ForestSettings)}
    )
    return Detector(row["detector"], curve, row["score_cut"], settings, row["n_train"])


def load_catalog(
    spark: SparkSession, location: str, names: list[str] | None = None
) -> list[Detector]:
    """Load the named catalog detectors in the given order, or all if ``names`` is omitted."""
    if not _is_catalog(spark, location):
        raise FileNotFoundError(f"There is no detector catalog at {location}.")
    entries = read_table(spark, location, "detectors").drop("trained_at")
    if names is not None:
        entries = entries.filter(F.col("detector").isin(names))
    entries_by_name = {
        entry.detector: entry for entry in entries.take(MAX_LOADED_DETECTORS + 1)
    }
    if len(entries_by_name) > MAX_LOADED_DETECTORS:
        raise ValueError(
            f"Load at most {MAX_LOADED_DETECTORS} of the detectors at {location}."
        )
    names = sorted(entries_by_name) if names is None else names
    if missing := [name for name in names if name not in entries_by_name]:
        raise FileNotFoundError(
            f"No detector named {missing[0]!r} is saved at {location}."
        )

    trees = read_table(spark, location, "detector_trees").filter(
        F.col("detector").isin(names)
    )
    trees = trees.limit(MAX_LOADED_TREES + 1).toArrow()
    if trees.num_rows > MAX_LOADED_TREES:
        raise ValueError(f"Load at most {MAX_LOADED_TREES} of the trees at {location}.")

    def build_detector(name: str) -> Detector:
        entry = entries_by_name[name]
        nodes = trees.filter(pc.equal(trees["detector"], name))["nodes"]
        settings = ForestSettings(
            len(nodes), entry.sample_size, entry.contamination, seed=None
        )
        return Detector(
            name,
            score_curve_from_trees(nodes, entry.sample_size),
            entry.score_cut,
            settings,
        )

    return [build_detector(name) for name in names]


def map_catalog_detectors(
    spark: SparkSession,
    location: str,
    build_report: Callable[[list[Detector]], DataFrame],
) -> DataFrame:
    """Apply ``build_report`` to all detectors in a catalog of any size and union the results.

    Detectors are loaded in batches that respect the detector and tree limits. Each batch's result
    is materialized before the next batch is loaded.
    """
    if not _is_catalog(spark, location):
        raise FileNotFoundError(f"There is no detector catalog at {location}.")
    tree_counts = (
        read_table(spark, location, "detector_trees").groupBy("detector").count()
    )
    reports, batch_names, n_batch_trees = [], [], 0
    for name, n_trees in sorted(tree_counts.collect()):
        if batch_names and (
            len(batch_names) == MAX_LOADED_DETECTORS
            or n_batch_trees + n_trees > MAX_LOADED_TREES
        ):
            reports.append(
                materialize(build_report(load_catalog(spark, location, batch_names)))
            )
            batch_names, n_batch_trees = [], 0
        batch_names = [*batch_names, name]
        n_batch_trees = n_batch_trees + n_trees
    reports.append(build_report(load_catalog(spark, location, batch_names)))
    return reduce(lambda acc, df: acc.unionByName(df), reports)


def compile_catalog(detectors: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the name, score threshold and score curve of every detector in a catalog.

    Each forest is compiled independently within a task, so the catalog can be any size.
    """

    def compile_forest(forest: pa.Table) -> pa.Table:
        curve = score_curve_from_trees(
            forest["nodes"], forest["sample_size"][0].as_py()
        )
        metadata = forest.select(["detector", "score_cut"]).slice(0, 1).to_pydict()
        return pa.table(metadata | curve.as_row())

    forests = trees.join(
        detectors.select("detector", "sample_size", "score_cut"), "detector"
    )
    return forests.groupBy("detector").applyInArrow(
        compile_forest, f"detector STRING, score_cut DOUBLE, {CURVE_SCHEMA}"
    )


def _is_catalog(spark: SparkSession, location: str) -> bool:
    return files.exists(spark, table_path(location, "detectors"))
