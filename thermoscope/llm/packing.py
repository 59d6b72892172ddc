"""Bin packing of tokenised documents into as few fixed-length training sequences as possible."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.bin_plan import BinPlan, Slot
from thermoscope.llm.corpus import select_keyed_texts
from thermoscope.llm.tasks import (
    ensure_min_partitions,
    broadcast_with_code,
    slice_text_batches,
)
from thermoscope.llm.tokens import ENCODE_BYTES, Encoder
from thermoscope.llm.words import to_binary_array, sizes_to_offsets, ranges
from thermoscope.operators.skew import SPLITS_PER_TASK, task_count
from thermoscope.workspace import materialize, to_small_dataframe

SEQUENCE_TOKENS = 2048


def token_pieces(
    docs: DataFrame, encoder: Encoder, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise every text, append ``eos_id``, and split only documents that exceed ``capacity``.

    Every piece has ``capacity`` tokens, except possibly a document's first. Returns ``doc_id``,
    ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text encodes to just ``eos_id``.
    Every input row is encoded, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ENCODE_BYTES):
            token_ids, doc_offsets = broadcast_encoder.value.encode(
                batch["text"], eos_id
            )
            n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row = np.repeat(np.arange(len(batch)), n_full + 1)
            piece = ranges(0, n_full + 1)
            length = np.where(piece == 0, remainder[row] + 1, capacity)
            piece_offsets = sizes_to_offsets(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": pa.array(piece, pa.int32()),
                    "start": piece_offsets[:-1] - doc_offsets[row],
                    "length": length,
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    texts = ensure_min_partitions(select_keyed_texts(docs).select("doc_id", "text"))
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a 0-based ``sequence_id`` and an ``offset``.

    The whole table is solved as one bin-packing instance. Spark builds a length histogram with at
    most ``capacity`` entries. From it, ``BinPlan`` fixes the sets that Martello and Toth's
    dominance tests prove optimal and packs the rest with best fit. Each row is then assigned a slot
    by its rank among rows of the same length. Sequences have no gaps, and the output is
    deterministic regardless of input partitioning or order.

    Other columns are preserved, but an existing ``sequence_id`` or ``offset`` is overwritten.
    Duplicate rows are packed separately, and empty input returns no rows. Raises ``ValueError``
    if a length is null, below 1 or above ``capacity``.
    """
    spark = pieces.sparkSession
    hashable_cols = [
        f"`{name}`"
        for name, dtype in pieces.dtypes
        if not re.search("map<|variant", dtype)
    ]
    size = F.col("length").cast("long").alias("size")
    row_hash = F.xxhash64(*hashable_cols).alias("order")
    items = materialize(
        pieces.select(size, row_hash, F.struct("*").alias("row")), compression="zstd"
    )
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    size_counts = dict(items.groupBy(valid_size).count().collect())
    plan = BinPlan(size_counts, capacity)

    # Safe to broadcast: the plan has a few runs of sequences per length, regardless of row count.
    columns = np.array(plan.slots, np.int64).reshape(-1, len(Slot._fields)).T
    slots = F.broadcast(
        to_small_dataframe(spark, pa.table(dict(zip(Slot._fields, columns))))
    )
    rank = F.col("rank")
    assigned = _rank_within_size(items, size_counts).join(slots, "size")
    assigned = assigned.filter(
        (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    )
    sequence_id = F.expr("first_bin + (rank - first_rank) div per_bin")
    offset = F.expr("first_offset + (rank - first_rank) % per_bin * size")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``token_pieces`` into one ``sequence_id, ids, lengths`` row per sequence.

    ``lengths`` lists the piece lengths in order, so a trainer can mask attention between documents.
    """
    sorted_pieces = F.sort_array(
        F.array_agg(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.withColumns({"ids": ids, "lengths": F.col("pieces.length")}).drop(
        "pieces"
    )


def _rank_within_size(items: DataFrame, size_counts: dict[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` within each size, ordered by the hash in ``order``.

    Each size is split into hash ranges in proportion to its share of the rows, so the two
    broadcast tables have at most one row per size plus a few per task.
    """
    spark = items.sparkSession
    sizes, n_rows = np.array(list(size_counts.items()), np.int64).reshape(-1, 2).T
    n_ranges = n_rows * SPLITS_PER_TASK * task_count(spark) // max(n_rows.sum(), 1) + 1
    splits = F.broadcast(
        to_small_dataframe(spark, pa.table({"size": sizes, "n_ranges": n_ranges}))
    )
    range_no = F.shiftright(F.shiftright("order", 32) * F.col("n_ranges"), 32)
    items = items.join(splits, "size").withColumn("range_no", range_no)

    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("range_no"))
    base_ranks = (
        items.groupBy("size", "range_no")
        .count()
        .withColumn("base", running_total - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("size", "range_no").orderBy("order")
    )
    joined = items.join(F.broadcast(base_ranks), ["size", "range_no"])
    return joined.withColumn("rank", F.col("base") + local_rank - 1)
