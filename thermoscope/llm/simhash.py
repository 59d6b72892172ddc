"""Near-duplicate detection with 64-bit SimHash fingerprints and exact Hamming distance search.

Fingerprints are first deduplicated, then grouped into tiles of equal population count (popcount).
Two tiles are compared, using XOR and bit count, only if their popcounts differ by at most the
radius. Flipping a bit changes the popcount by one, so this pruning has no false negatives.

A single popcount would leave almost half of all tile pairs to compare. As the corpus grows, the 64
bits are therefore split into more segments, and the sum of the per-segment popcount differences
must be within the radius. Pruning happens at two levels. Spark pairs large *blocks* using the
popcounts of a few segments, which limits shuffle replication to a few hundred copies of each
fingerprint, even with 10^10 fingerprints. Each task then recursively halves the segments until its
two blocks are split into tiles.
"""

import math
from collections.abc import Iterator
from itertools import islice, pairwise, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm import corpus
from thermoscope.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    find_connected_components,
    build_star_edges,
)
from thermoscope.llm.tasks import ensure_min_partitions, slice_text_batches
from thermoscope.operators.skew import SaltingPlan
from thermoscope.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 512
BLOCK_ROWS = 1 << 16

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_SEGMENTS = 16
_MAX_NEARBY_CELLS = 8192

# A half-open range of bit positions: [low, high).
Segment = tuple[int, int]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group documents into connected components of similar fingerprints.

    Two fingerprints share an edge if their Hamming distance is at most ``radius``. Returns, for
    every input row, ``doc_id, text_hash, fingerprint`` (the 64 bits as a long), ``group`` (the
    component's smallest fingerprint) and ``component_id`` (its smallest id, null only if all its
    ids are null).

    Null and empty texts have fingerprint zero and are matched like any other text. Duplicate rows
    get the same result, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = find_connected_components(
        link_similar_fingerprints(distinct, radius)
    ).toDF("fingerprint", "group")
    linked = materialize(distinct.join(components, "fingerprint"))
    group_ids = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labelled = SaltingPlan(linked, ["group"]).join(linked.drop("first_id"), group_ids)
    groups = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("group", "fingerprint").alias("group"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    joined = SaltingPlan(fingerprints, ["fingerprint"]).join(fingerprints, groups)
    return joined.select(*fingerprints.columns, "group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row for the earliest document in each group, preserving all columns."""
    members = group_near_duplicates(docs, shingle_words, radius)
    doc_counts = materialize(members.groupBy("group", "doc_id", "text_hash").count())
    sort_key = F.struct(corpus.doc_rank(), "text_hash")
    group_stats = doc_counts.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("n")
    )
    duplicates = SaltingPlan(doc_counts, ["group"]).join(
        doc_counts, group_stats.filter("n > 1")
    )
    is_first = sort_key == F.col("first")
    # Identical rows share a join key, so drop every copy, then add one back if the document is
    # the first in its group.
    dropped = duplicates.filter(~is_first | (F.col("count") > 1))
    dropped = materialize(
        dropped.select("doc_id", "text_hash", is_first.alias("is_first"))
    )
    rows = corpus.join_decisions(docs, dropped, "anti")
    to_restore = dropped.filter("is_first")
    if not to_restore.isEmpty():
        rows = rows.union(
            corpus.join_decisions(docs, to_restore, "semi").dropDuplicates(
                corpus.DOC_KEY
            )
        )
    return rows.select("row.*")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id, text_hash`` and the SimHash ``fingerprint`` for every row.

    Text is split on ASCII whitespace, with A-Z lower-cased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined with spaces and hashed with
    XXH64, seed 42. A fingerprint bit is set if it is set in more than half of the hashes.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = batch["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            packed_bits = b"".join(
                _compute_simhash(text, shingle_words) for text in texts
            )
            fingerprints = pa.array(np.frombuffer(packed_bits, np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = ensure_min_partitions(
        corpus.select_keyed_texts(docs).select("doc_id", "text_hash", "text")
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``node, parent`` edges connecting all ``fingerprint`` values within ``radius`` bits.

    A task processes two blocks of about ``block_rows`` at a time, with at most ``tile_rows``
    squared comparisons at once. It reduces the matching pairs to a forest, so a dense cluster
    yields about one edge per fingerprint. ``fingerprints`` should be deduplicated, and is scanned
    several times.
    """
    if not 0 <= radius <= 64:
        raise ValueError("The radius is a number of bits from 0 to 64.")
    grid = CountGrid.sized_for(fingerprints.count(), radius, block_rows)
    with_cell = fingerprints.select(
        "fingerprint", grid.cell(F.col("fingerprint")).alias("cell")
    )
    n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
    cells = materialize(with_cell.groupBy("cell").agg(n_blocks))
    block_no = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")).alias("block_no")
    with_block_count = SaltingPlan(with_cell, ["cell"]).join(with_cell, cells)
    # Write one row per fingerprint, not per block: a Parquet reader would otherwise load thousands
    # of blocks in one batch.
    members = materialize(with_block_count.select("fingerprint", "cell", block_no))
    blocks = members.groupBy("cell", "block_no").agg(
        F.array_agg("fingerprint").alias("own")
    )
    other_blocks = blocks.toDF("other_cell", "other_no", "other")

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, n_edges = [], 0
        for batch in batches:
            for pair in zip(batch["own"], batch["other"]):
                left, right = (
                    block.values.to_numpy().view(np.uint64) for block in pair
                )
                for edges in find_pairs_within_radius(
                    left, right, grid.segments, radius, tile_rows
                ):
                    edge_buffer.append(edges.view(np.int64))
                    n_edges += edges.shape[1]
                    if n_edges > EDGES_PER_TASK:
                        yield build_star_edges(*np.hstack(edge_buffer))
                        edge_buffer, n_edges = [], 0
        if edge_buffer:
            yield build_star_edges(*np.hstack(edge_buffer))

    # Force sort-merge joins even for a few blocks, because the shuffle distributes the work.
    pairs = grid.block_pairs(cells).join(blocks.hint("merge"), ["cell", "block_no"])
    pairs = pairs.join(other_blocks.hint("merge"), ["other_cell", "other_no"])
    return pairs.select("own", "other").mapInArrow(compare_blocks, EDGE_SCHEMA)


def find_pairs_within_radius(
    left: np.ndarray,
    right: np.ndarray,
    segments: list[Segment],
    radius: int,
    tile_rows: int,
) -> Iterator[np.ndarray]:
    """Yield all ``(left, right)`` pairs within Hamming distance ``radius``, as two-row arrays.

    Each side must be nonempty and unsigned, and its fingerprints must share the same popcount in
    every segment. Sides too large to compare at once are split by their popcounts in the lower
    half of the widest segment.
    """
    low, high = widest = max(segments, key=lambda segment: segment[1] - segment[0])
    if len(left) * len(right) <= tile_rows**2 or high - low == 1:
        matches = np.flatnonzero(np.bitwise_count(left[:, None] ^ right) <= radius)
        if len(matches):
            yield np.stack([left[matches // len(right)], right[matches % len(right)]])
        return

    def popcount_diff(segment: Segment) -> int:
        return int(_counts(left[0], segment)) - int(_counts(right[0], segment))

    rest = [segment for segment in segments if segment != widest]
    remaining_radius = radius - sum(abs(popcount_diff(segment)) for segment in rest)
    widest_diff = popcount_diff(widest)
    lower, upper = pairwise([low, (low + high) // 2, high])
    for (left_popcount, left_group), (right_popcount, right_group) in product(
        _group_by_popcount(left, lower), _group_by_popcount(right, lower)
    ):
        lower_diff = left_popcount - right_popcount
        if abs(lower_diff) + abs(widest_diff - lower_diff) <= remaining_radius:
            yield from find_pairs_within_radius(
                left_group, right_group, [*rest, lower, upper], radius, tile_rows
            )


class CountGrid:
    """A grid that groups fingerprints into cells by the popcount of each bit segment.

    A cell id has one digit per segment, so nearby cells are found by adding fixed steps.
    """

    def __init__(self, n_segments: int, radius: int):
        self.segments = list(
            pairwise(64 * i // n_segments for i in range(n_segments + 1))
        )
        self.base = math.ceil(64 / n_segments) + radius + 1
        distance_by_step = {0: 0}
        for _ in self.segments:
            distance_by_step = {
                step * self.base + delta: distance + abs(delta)
                for step, distance in distance_by_step.items()
                for delta in range(distance - radius, radius - distance + 1)
                if abs(delta) <= math.ceil(64 / n_segments)
            }
        self.steps = sorted(step for step in distance_by_step if step >= 0)

    @classmethod
    def sized_for(
        cls, n_fingerprints: int, radius: int, block_rows: int
    ) -> "CountGrid":
        """Return the finest grid in which a random fingerprint's cell still fills half a block."""
        grid = cls(1, radius)
        for n_segments in range(2, _MAX_SEGMENTS + 1):
            # Two random b-bit segments have equal popcounts with probability about 1/sqrt(pi b).
            cell_rows = (
                n_fingerprints / math.sqrt(math.pi * 64 / n_segments) ** n_segments
            )
            finer_grid = cls(n_segments, radius)
            if cell_rows < block_rows / 2 or len(finer_grid.steps) > _MAX_NEARBY_CELLS:
                break
            grid = finer_grid
        return grid

    def cell(self, fingerprint: Column) -> Column:
        """Return the cell id of a fingerprint."""
        cell_id = F.lit(0).cast("long")
        for low, high in self.segments:
            bits = F.shiftrightunsigned(
                F.shiftleft(fingerprint, 64 - high), 64 - high + low
            )
            cell_id = cell_id * self.base + F.bit_count(bits)
        return cell_id

    def block_pairs(self, cells: DataFrame) -> DataFrame:
        """Expand ``cell, n_blocks`` into unordered block pairs with popcounts within the radius."""
        nearby = cells.withColumn(
            "step", F.explode(F.lit(np.array(self.steps, np.int64)))
        )
        nearby = nearby.withColumn("other_cell", F.col("cell") + F.col("step"))
        nearby = nearby.join(cells.toDF("other_cell", "n_others"), "other_cell")
        min_other_no = F.when(F.col("step") == 0, F.col("block_no")).otherwise(0)
        return (
            nearby.withColumn(
                "block_no", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
            )
            .withColumn(
                "other_no", F.explode(F.sequence(min_other_no, F.col("n_others") - 1))
            )
            .select("cell", "block_no", "other_cell", "other_no")
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _counts(fingerprints: np.ndarray, segment: Segment) -> np.ndarray:
    low, high = segment
    return np.bitwise_count(fingerprints & np.uint64((1 << high) - (1 << low)))


def _group_by_popcount(
    fingerprints: np.ndarray, segment: Segment
) -> list[tuple[int, np.ndarray]]:
    counts = _counts(fingerprints, segment)
    return [
        (n, fingerprints[counts == n])
        for n in np.flatnonzero(np.bincount(counts)).tolist()
    ]
