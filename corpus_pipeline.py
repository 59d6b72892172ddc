"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, which also
holds the labels and the benchmark. Every stage except the last preserves the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from thermoscope.llm import jobs
from thermoscope.llm.credentials import redact_secrets
from thermoscope.llm.decontamination import drop_contaminated
from thermoscope.llm.packing import pack
from thermoscope.llm.simhash import drop_near_duplicates
from thermoscope.workspace import temporary_intermediates, new_work_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return jobs.train_toxicity_filter(spark, sf_dir).drop_toxic(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the earliest document in each group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, jobs.read_benchmark_items(spark, sf_dir))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated identifiers without dropping any documents."""
    return redact_secrets(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its ids, a position in a sequence."""
    return pack(jobs.token_pieces_with_checksums(docs))


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a Parquet table, named after the stage, that the next stage reads. Tables are
    written to ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
    A stage's intermediate data is cleaned up when the stage finishes.
    """
    folder = folder or new_work_folder(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_intermediates(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
