"""Tests for multi-probe LSH against brute-force nearest neighbour search."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import read_stored_rows
from thermoscope.llm import jobs
from thermoscope.llm.multiprobe import HashFamily, HashSettings, probe_sequence
from thermoscope.llm.neighbours import nearest_neighbours


def table(spark, rows: list[tuple]):
    schema = pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float64()), "part": "string"}
    )
    records = [
        {"vec_id": i, "embedding": vector, "part": "clutter"} for i, vector in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def recall(results: list, rows: list[tuple], query_ids: list[int], k: int) -> float:
    """Compute recall@k, asserting that each query has ``k`` ranked neighbours with exact scores."""
    vectors, n_hits = dict(rows), 0
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    assert len(results) == k * len(query_ids)
    for query_id in query_ids:
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, *_ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        for _, vec_id, score in neighbours:
            assert (
                score == np.cumsum(np.multiply(vectors[vec_id], vectors[query_id]))[-1]
            )
        exact_ranking = ids[
            np.lexsort((ids, -np.round(matrix @ vectors[query_id], 12)))
        ]
        n_hits += len(
            set(exact_ranking[exact_ranking != query_id][:k])
            & {vec_id for _, vec_id, _ in neighbours}
        )
    return n_hits / len(results)


def test_probe_sequence_is_ordered_by_simulated_cost():
    bucket_offsets = np.random.default_rng(1).random((200_000, 4))
    cost = (np.sort(np.hstack([bucket_offsets, 1 - bucket_offsets]), axis=1) ** 2).mean(
        axis=0
    )
    perturbation_sets = (
        subset for size in range(5) for subset in combinations(range(8), size)
    )
    expected_costs = sorted(
        cost[list(s)].sum() for s in perturbation_sets if not any(7 - j in s for j in s)
    )
    assert (cost @ probe_sequence(4, 1_000)).tolist() == pytest.approx(
        expected_costs, abs=0.01
    )


def test_more_probes_improve_recall_without_full_scan():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + 0.4 * rng.normal(
        size=(4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for n_probes in (1, 256):
        family = HashFamily(32, 1.0, 1.5, HashSettings(n_probes=n_probes))
        keys, probes = family.keys(vectors), family.probed_keys(vectors[::40]).swapaxes(
            0, 1
        )
        is_candidate = np.array(
            [
                np.any(list(map(np.isin, keys, query_probes)), axis=0)
                for query_probes in probes
            ]
        )
        recalls.append(is_candidate.reshape(100, 100, 40).diagonal().mean())
        assert is_candidate.mean() < 0.05
    assert recalls[0] < 0.5 and recalls[1] > 0.9


def test_recall_across_partitions_with_varied_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6_000, 16)) * rng.uniform(0.2, 3, size=(6_000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, rows)
    queries_df = table(spark, rows[::20])
    results = nearest_neighbours(
        vectors_df, queries_df, 10, part_values=8_000
    ).collect()
    assert recall(results, rows, list(range(0, 6_000, 20)), 10) >= 0.9


def test_approximate_neighbours_job_on_full_export(spark, export_dir):
    rows = read_stored_rows(export_dir, "embeddings", "vec_id", "embedding")
    results = jobs.approximate_neighbours(spark, export_dir).collect()
    assert recall(results, rows, [i for i, _ in rows if i % 20 == 0], 20) >= 0.9


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (4, [7.0, 7.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -2.0),
    ]
    assert nearest_neighbours(table(spark, []), vectors_df, 5).isEmpty()
    assert nearest_neighbours(vectors_df, table(spark, []), 5).isEmpty()
