"""Random-access storage for a corpus encoded as a single stream of bit-packed token ids.

Each location holds two Parquet tables. They are written through Spark so that any file system is
supported and task retries leave no partial output:

``blocks``
    One file per shard (a range of document ids). Each row is a block of whole documents: ``shard``,
    ``block_start`` (token offset within the shard), ``n_tokens``, ``first_doc_id``,
    ``last_doc_id``, the documents' ``doc_ids`` and token ``offsets`` within the block, and the
    ``payload``, where token ``i`` occupies ``bits`` bits at bit offset ``i * bits`` (see
    ``bit_packing``).
``shards``
    ``shard, shard_start``: the global token offset of each shard. This table is written last.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.llm.bit_packing import pack_bits, unpack_bits
from thermoscope.llm.corpus import DOC_KEY, select_keyed_texts
from thermoscope.llm.tasks import (
    chunk_ranges_by_size,
    broadcast_with_code,
    slice_text_batches,
)
from thermoscope.llm.tokens import ENCODE_BYTES, Encoder
from thermoscope.llm.words import to_binary_array

BLOCK_TOKENS = 1 << 16

_BLOCK_SCHEMA = (
    "shard int, block_start long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, offsets array<long>, bits int, payload binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"

# Small row groups reduce I/O per lookup. Bit-packed ids gain little from further encoding.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}


class TokenFiles:
    """Reads and writes packed token ids at ``location``. Ids are returned as little-endian uint32."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._blocks_path = f"{location}/blocks"
        self._shards_path = f"{location}/shards"

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        end_id: int,
        block_tokens: int = BLOCK_TOKENS,
    ) -> None:
        """Encode every text, append ``end_id``, and store the ids in ascending ``doc_id`` order.

        Ids use the minimum bit width that fits the vocabulary and ``end_id``. A null or empty text
        encodes to just ``end_id``. Duplicate rows are preserved; rows with the same ``doc_id`` are
        ordered by text hash, and null ids sort last. Empty input produces empty files. Raises an
        error if the location already contains token files.
        """
        bit_width = max(encoder.largest_id, end_id, 1).bit_length()
        broadcast_encoder = broadcast_with_code(self.spark, encoder)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_written = 0
            for batch in slice_text_batches(batches, ENCODE_BYTES):
                ids, offsets = broadcast_encoder.value.encode(batch["text"], end_id)
                for start, end in chunk_ranges_by_size(
                    offsets[1:] - offsets[:-1], block_tokens
                ):
                    doc_ids = batch["doc_id"][start:end]
                    block = ids[offsets[start] : offsets[end]]
                    yield pa.record_batch(
                        {
                            "shard": batch["shard"][:1],
                            "block_start": [n_written],
                            "n_tokens": [len(block)],
                            "first_doc_id": [pc.min(doc_ids)],
                            "last_doc_id": [pc.max(doc_ids)],
                            "doc_ids": pa.ListArray.from_arrays(
                                [0, len(doc_ids)], doc_ids
                            ),
                            "offsets": [offsets[start : end + 1] - offsets[start]],
                            "bits": pa.array([bit_width], pa.int32()),
                            "payload": [pack_bits(block, bit_width)],
                        }
                    )
                    n_written += len(block)

        # Sort before encoding, because range partitioning samples its input and so reads it twice.
        sorted_docs = (
            select_keyed_texts(docs)
            .repartitionByRange(*DOC_KEY)
            .sortWithinPartitions(*DOC_KEY)
        )
        sharded_docs = sorted_docs.select(
            F.spark_partition_id().alias("shard"), "doc_id", "text"
        )
        blocks = sharded_docs.mapInArrow(encode_partition, _BLOCK_SCHEMA)
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(self._blocks_path)

        shard_sizes = (
            self._stored_blocks().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        )
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
            self._shards_path
        )

    def documents(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

        If ``doc_ids`` is given, filter to those documents and unpack only blocks that may hold them.
        """

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                offsets = block["offsets"].values.to_numpy()
                ids = unpack_bits(
                    block["payload"].as_py(), block["bits"].as_py(), 0, offsets[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_ids"].values,
                        "start": block["start"].as_py() + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": to_binary_array(ids, offsets),
                    }
                )

        schema = "doc_id long, start long, n_tokens long, ids binary"
        blocks = self._blocks()
        if doc_ids is None:
            return blocks.mapInArrow(unpack_blocks, schema)
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        overlaps = (first_id <= max(doc_ids, default=0)) & (
            last_id >= min(doc_ids, default=0)
        )
        requested_ids = F.lit(list(doc_ids)).cast("array<long>")
        blocks = blocks.filter(
            overlaps & F.exists(requested_ids, lambda x: x.between(first_id, last_id))
        )
        return blocks.mapInArrow(unpack_blocks, schema).filter(
            F.col("doc_id").isin(list(doc_ids))
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions ``[start, stop)`` as one ``start, ids`` row per block."""

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_rows(batches):
                payload, bit_width, offset, n_tokens = (
                    value.as_py() for value in block.values()
                )
                low = max(start - offset, 0)
                high = min(stop - offset, n_tokens)
                if low < high:
                    ids = unpack_bits(payload, bit_width, low, high)
                    yield pa.record_batch(
                        {"start": [offset + low], "ids": [ids.tobytes()]}
                    )

        # Express the bounds as shard ids so that predicate pushdown skips all other files.
        first_shard = F.max(
            F.when(F.col("shard_start") <= max(start, 0), F.col("shard"))
        )
        last_shard = F.max(F.when(F.col("shard_start") < stop, F.col("shard")))
        bounds = self._shards().agg(first_shard, last_shard).first()
        blocks = self._blocks().filter(
            F.col("shard").between(F.lit(bounds[0]), F.lit(bounds[1]))
        )
        blocks = blocks.filter(
            (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
        )
        blocks = blocks.select("payload", "bits", "start", "n_tokens")
        return blocks.mapInArrow(unpack_blocks, "start long, ids binary")

    def _stored_blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_SCHEMA).parquet(self._blocks_path)

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(self._shards_path)

    def _blocks(self) -> DataFrame:
        # Safe to broadcast: one 12-byte row per shard, and at most one shard per shuffle partition.
        blocks = self._stored_blocks().join(F.broadcast(self._shards()), "shard")
        return blocks.withColumn("start", F.col("shard_start") + F.col("block_start"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()
