"""Tests for dominance reduction and best-fit packing against brute-force references."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, read_stored_rows
from tests.llm.test_tokens import ENCODER, ids_to_bytes, reference_token_ids
from thermoscope.llm import jobs
from thermoscope.llm.bin_plan import BinPlan
from thermoscope.llm.packing import assemble_sequences, pack, token_pieces


def get_bin_contents(plan: BinPlan) -> list[list[int]]:
    bins = [[] for _ in range(plan.n_bins)]
    for slot in plan.slots:
        for i in range(slot.end_rank - slot.first_rank):
            bin_items = bins[slot.first_bin + i // slot.per_bin]
            assert sum(bin_items) == slot.first_offset + i % slot.per_bin * slot.size
            bin_items.append(slot.size)
    assert all(0 < sum(bin_items) <= plan.capacity for bin_items in bins)
    return bins


@cache
def fewest_bins(items: tuple, capacity: int, rooms: tuple = ()) -> int:
    if not items:
        return len(rooms)
    item, options = items[-1], [(*rooms, capacity - items[-1])]
    options += [
        (*rooms[:i], r - item, *rooms[i + 1 :])
        for i, r in enumerate(rooms)
        if r >= item
    ]
    return min(
        fewest_bins(items[:-1], capacity, tuple(sorted(option))) for option in options
    )


def best_fit_remaining_capacities(items: list[int], capacity: int) -> list[int]:
    remaining = []
    for item in sorted(items, reverse=True):
        best_fit = min((space for space in remaining if space >= item), default=None)
        if best_fit is not None:
            remaining.remove(best_fit)
        remaining.append((best_fit or capacity) - item)
    return sorted(remaining)


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(text, 0)
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            pieces[doc_id, piece, start, end - start, ids_to_bytes(ids[start:end])] += 1
    return pieces


def collect_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(other.length for other in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert set(sequences) == set(range(len(sequences)))
    return sequences


def test_fixed_bins_preserve_optimality_and_remaining_items_use_best_fit():
    rng, fixed_sizes = random.Random(1), Counter()
    for _ in range(1_500):
        capacity = rng.choice([12, 30, 60])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity * 3 // 5)])
        items = sorted(rng.randint(low, high) for _ in range(rng.randrange(11)))
        plan = BinPlan(Counter(items), capacity)
        bins = get_bin_contents(plan)
        fixed_bins, best_fit_bins = bins[: plan.n_fixed_bins], bins[plan.n_fixed_bins :]
        remaining_items = sorted(
            item for bin_items in best_fit_bins for item in bin_items
        )
        assert sorted(item for bin_items in bins for item in bin_items) == items
        optimum = fewest_bins(tuple(items), capacity)
        assert (
            len(fixed_bins) + fewest_bins(tuple(remaining_items), capacity) == optimum
        )
        assert sorted(
            capacity - sum(bin_items) for bin_items in best_fit_bins
        ) == best_fit_remaining_capacities(remaining_items, capacity)
        fixed_sizes.update(map(len, fixed_bins))
    assert min(fixed_sizes[size] for size in (1, 2, 3)) > 50


def test_plan_stays_small_for_billions_of_items():
    counts = {size: 10**10 // (size + 50) for size in range(1, 2_049)}
    plan = BinPlan(counts, 2_048)
    assert len(plan.slots) < 20_000
    assert (
        plan.n_bins
        < 1.001 * sum(size * count for size, count in counts.items()) / 2_048
    )


def test_packing_round_trips_edge_cases_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(i, random_text(rng, rng.randrange(30))) for i in range(200)]
    rows += [(300 + i, "a copy") for i in range(150)]
    rows += [
        (500, random_text(rng, 20_000)),
        (501, " a" * 31),
        (502, " a" * 32),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = token_pieces(documents(spark, rows), ENCODER, 0, capacity=32)
    packed_df = pack(pieces_df, 32)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == expected_pieces(rows, 32)
    assert Counter(pack(pieces_df.repartition(2), 32).collect()) == Counter(packed_rows)
    assert {row[0]: row[1:] for row in assemble_sequences(packed_df).collect()} == {
        sequence_id: (
            b"".join(row.ids for row in pieces),
            [row.length for row in pieces],
        )
        for sequence_id, pieces in collect_contiguous_sequences(packed_rows, 32).items()
    }


def test_pack_preserves_extra_columns_regardless_of_name(spark):
    pieces_df = documents(spark, [(1, "a"), (2, "b")]).withColumn(
        "size", F.create_map("text", "text")
    )
    packed_rows = pack(
        pieces_df.withColumns({"length": F.lit(3), "offset": F.lit("stale")}), 6
    ).collect()
    assert sorted((row.offset, row["rank"], row["a.b"]) for row in packed_rows) == [
        (0, "clutter", "clutter"),
        (3, "clutter", "clutter"),
    ]


def test_packing_job_sequence_count_is_near_lower_bound(spark, export_dir):
    packed_rows = jobs.best_fit_packing(spark, export_dir).collect()
    expected = expected_pieces(
        read_stored_rows(export_dir, "documents", "doc_id", "text"), 2_048
    )
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2_048)
    assert len(collect_contiguous_sequences(packed_rows, 2_048)) <= lower_bound + 2


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(jobs.token_pieces_with_checksums(documents(spark, []))).isEmpty()
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="between 1 and 8"):
            pack(spark.range(1).withColumn("length", F.lit(length).cast("long")), 8)
