"""Predefined jobs for the corpus operators, each callable with ``(spark, data_dir)``.

``data_dir`` must contain whichever of these Parquet tables the job reads: ``documents`` (``doc_id,
text, lang``), ``labels`` (``doc_id, toxic``), ``benchmark`` (``item_id, text``), ``embeddings``
(``vec_id, embedding``) and ``files`` (``doc_id, repo, path, text``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.llm import credentials, packing
from thermoscope.llm.decontamination import find_leaks
from thermoscope.llm.licenses import scan_licenses
from thermoscope.llm.line_dedup import remove_repeated_units
from thermoscope.llm.neighbours import nearest_neighbours
from thermoscope.llm.simhash import group_near_duplicates
from thermoscope.llm.suffix_dedup import remove_repeated_passages
from thermoscope.llm.token_files import TokenFiles
from thermoscope.llm.tokens import Encoder
from thermoscope.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from thermoscope.workspace import new_work_folder

PACKING_END_ID = 0
TOKEN_FILE_END_ID = 2
HELD_OUT_FOLDS = 5
QUERY_EVERY = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether the label for ``doc_id`` is held out from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0


def train_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Train a toxicity filter on the corpus documents, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityFilter.train(read_table(spark, data_dir, "documents"), train_labels)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark texts as completion items with a null ``answer``."""
    items = read_table(spark, data_dir, "benchmark")
    answer = F.lit(None).cast("string").alias("answer")
    return items.select("item_id", F.col("text").alias("question"), answer)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence."""
    return remove_repeated_units(read_table(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 16-digit hex ``fingerprint`` and near-duplicate ``component_id``."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and report their positions and checksums.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    return packing.pack(
        token_pieces_with_checksums(read_table(spark, data_dir, "documents")).drop(
            "ids"
        )
    )


def token_pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Run ``token_pieces`` with the default vocabulary and add an ``ids_crc32`` checksum column."""
    chunks = packing.token_pieces(docs, Encoder(), PACKING_END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def token_id_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed ids, and read back ``doc_id, start, n_tokens, ids_crc32``.

    Files are written to ``location``, by default a new directory under ``spark.checkpoint.dir``.
    """
    files = TokenFiles(spark, location or new_work_folder(spark, "token_ids"))
    files.write(read_table(spark, data_dir, "documents"), Encoder(), TOKEN_FILE_END_ID)
    return files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity filter and score every document.

    Returns ``doc_id, held_out, score, predicted, threshold, rejected``. ``predicted`` is 1 for
    scores of at least 0.5, while ``rejected`` uses the per-language ``threshold``. Held-out labels
    are never used.
    """
    scored = train_toxicity_filter(spark, data_dir).judge(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of document and leaked benchmark item, with its match metrics."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_benchmark_items(spark, data_dir)).drop("text_hash")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets detected in each document.

    ``n_assign, n_access, n_hex`` count the strong matches. ``spans`` lists all reported matches as
    comma-separated ``kind:start:end`` entries, and ``base_sha256`` is the digest of the strong
    matches in the same format.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    doc_spans = credentials.secrets_by_document(
        read_table(spark, data_dir, "documents")
    )
    return doc_spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda span: ~span.is_weak)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared or inherited licence for each row of the ``files`` table."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return nearest_neighbours(vectors, queries, N_NEIGHBOURS)
