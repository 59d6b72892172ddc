"""Approximate nearest neighbour search by inner product, using multiprobe p-stable LSH.

Each hash table is range-partitioned at sampled quantiles of its bucket keys. Partitions (the
``part`` column) have a bounded size, so a skewed bucket spans several. A query is routed only to
the partitions containing the buckets it probes. Each partition ranks its candidates by exact inner
product and returns its top ``k``, and the results are merged across all tables.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.llm.multiprobe import HashFamily, HashSettings
from thermoscope.llm.words import ranges
from thermoscope.operators.skew import task_count
from thermoscope.workspace import materialize

PART_VALUES = 1 << 21

# Limits the partition boundaries sent to every task. Above roughly a billion rows, partitions grow
# in size instead of in number.
_MAX_PARTS = 1 << 15
_SAMPLE_ROWS_PER_PART = 64
_ROWS_AT_ONCE = 256
_WIDTHS = [1.03**step for step in range(-150, 250)]
_ROUTED = "part int, is_query boolean, vec_id long, keys array<long>"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Tuning:
    """Settings for tuning the slot width on a sample of at most ``n_queries`` queries.

    The sample's exact neighbours are computed by brute force over all rows. Tuning picks the
    smallest width at which the probes reach the target ``recall``.
    """

    recall: float = 0.95
    n_queries: int = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: HashSettings = HashSettings(),
    tuning: Tuning = Tuning(),
    part_values: int = PART_VALUES,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id, rank`` (1-based), ``vec_id``
    and the exact double-precision ``score``; ties go to the smaller id. If the probed buckets have
    fewer than ``k`` rows, adjacent buckets are searched too. Each partition holds about
    ``part_values`` vector components.

    Rows are ignored if their id is null, or if their vector is null, zero or has a null or
    non-finite component. Duplicate ids are resolved by keeping the smallest vector in sort order.
    Shorter vectors are zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vectors = materialize(usable_vectors(vectors))
    queries = materialize(usable_vectors(queries))
    size = F.size("embedding")
    norm = F.aggregate("embedding", F.lit(0.0), F.hypot)
    n_rows, vector_dims, radius = vectors.agg(
        F.count("*"), F.max(size), F.max(norm)
    ).first()
    dims = max(vector_dims or 1, queries.agg(F.max(size)).first()[0] or 1)
    family = _fit_family(vectors, queries, k, dims, radius or 1.0, settings, tuning)
    n_parts = min(n_rows * dims // part_values + 1, _MAX_PARTS)
    bounds = _cut_tables(vectors, family, n_rows, n_parts)

    def search_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(_runs(batches), key=lambda run: run["part"][0].as_py()):
            yield from _search_part(runs, dims, k)

    routed = _route(vectors, family, bounds, False).union(
        _route(queries, family, bounds, True)
    )
    n_tasks = min(settings.n_tables * n_parts, 4 * task_count(vectors.sparkSession))
    partitioned = routed.repartitionById(n_tasks, "part").sortWithinPartitions(
        "part", "is_query"
    )
    return _best(partitioned.mapInArrow(search_partitions, _FOUND), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero ``embedding``, deduplicated by ``vec_id``."""
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return (
        rows.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def exact_neighbours(
    vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Find the exact top ``k`` for a small set of queries in one scan of ``usable_vectors``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _as_matrix(batch, queries.shape[1])
            yield _found(
                ids, [_best_rows(*candidates, *query, k) for query in zip(ids, queries)]
            )

    return _best(vectors.mapInArrow(scan, _FOUND), k)


def _fit_family(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    dims: int,
    radius: float,
    settings: HashSettings,
    tuning: Tuning,
) -> HashFamily:
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(tuning.n_queries).toArrow()
    ids, query_matrix = _as_matrix(sample.sort_by("vec_id"), dims)
    # Collects at most k rows per sampled query to the driver.
    ground_truth = vectors.join(
        F.broadcast(exact_neighbours(vectors, ids, query_matrix, k)), "vec_id"
    ).toArrow()
    query_idx, (_, neighbours) = ids.searchsorted(ground_truth["query_id"]), _as_matrix(
        ground_truth, dims
    )

    def meets_target_recall(width: float) -> bool:
        family = HashFamily(dims, radius, width, settings)
        is_probed = np.zeros(len(ground_truth), bool)
        for probed_keys, keys in zip(
            family.probed_keys(query_matrix), family.keys(neighbours)
        ):
            is_probed |= (probed_keys[query_idx] == keys[:, None]).any(axis=1)
        return is_probed.sum() >= tuning.recall * len(ground_truth)

    width = _WIDTHS[bisect_left(_WIDTHS[:-1], True, key=meets_target_recall)]
    return HashFamily(dims, radius, width, settings)


def _cut_tables(
    vectors: DataFrame, family: HashFamily, n_rows: int, n_parts: int
) -> np.ndarray:
    """Compute each hash table's sorted partition boundaries from a sample of its bucket keys."""
    bounds = np.zeros((family.n_tables, n_parts - 1), np.int64)
    if n_parts > 1:
        sample_modulus = n_rows // (n_parts * _SAMPLE_ROWS_PER_PART) + 1
        sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), sample_modulus) == 0)
        by_table = _route(sample, family, bounds[:, :0], is_query=False).groupBy("part")
        sorted_keys = by_table.agg(
            F.sort_array(F.flatten(F.array_agg("keys"))).alias("keys")
        )
        quantile = f"keys[int(i * size(keys) div {n_parts})]"
        quantiles = f"transform(sequence(1L, {n_parts - 1}), i -> {quantile})"
        for table, keys in sorted_keys.selectExpr("part", quantiles).collect():
            bounds[table] = keys
    return bounds


def _route(
    rows: DataFrame, family: HashFamily, bounds: np.ndarray, is_query: bool
) -> DataFrame:
    """Replicate rows to partitions, with the bucket ``keys`` they hash to or probe in each.

    In each table, an indexed vector goes to one of its bucket's partitions, while a query goes to
    every partition of the buckets it probes.
    """

    def route_to_table(
        batch: pa.RecordBatch, table: int, keys: np.ndarray
    ) -> pa.RecordBatch:
        row = np.repeat(np.arange(len(keys)), keys.shape[1])
        keys = np.sort(keys).ravel()
        first_part = bounds[table].searchsorted(keys)
        n_parts = bounds[table].searchsorted(keys, side="right") - first_part + 1
        if is_query:
            row = row.repeat(n_parts)
            keys = keys.repeat(n_parts)
            part = ranges(first_part, n_parts)
        else:
            part = first_part + batch["spread"].to_numpy() % n_parts
        starts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(part, prepend=-1))
        return pa.record_batch(
            {
                "part": pa.array(part[starts] * family.n_tables + table, pa.int32()),
                "is_query": pa.repeat(is_query, len(starts)),
                "vec_id": batch["vec_id"].take(row[starts]),
                "keys": pa.ListArray.from_arrays(np.append(starts, len(keys)), keys),
                "embedding": batch["embedding"].take(row[starts]),
            }
        )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _ROWS_AT_ONCE):
                batch = input_batch.slice(start, _ROWS_AT_ONCE)
                _, matrix = _as_matrix(batch, family.dims)
                keys = (
                    family.probed_keys(matrix)
                    if is_query
                    else family.keys(matrix)[:, :, None]
                )
                yield from (route_to_table(batch, *table) for table in enumerate(keys))

    schema = f"{_ROUTED}, embedding {rows.schema['embedding'].dataType.simpleString()}"
    return rows.withColumn("spread", F.hash("vec_id")).mapInArrow(route_batches, schema)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of consecutive rows with the same ``part`` and ``is_query``."""
    for batch in batches:
        run_id = 2 * batch["part"].to_numpy() + np.asarray(batch["is_query"])
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(run_id, prepend=-1)), len(batch)]
        ):
            yield batch[start:stop]


def _search_part(
    runs: Iterator[pa.RecordBatch], dims: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's indexed vectors, which come first, and stream its queries over them."""
    keys = None
    for is_query, batches in groupby(runs, key=lambda run: run["is_query"][0].as_py()):
        if not is_query:
            indexed = pa.concat_batches(list(batches))
            indexed = indexed.take(np.argsort(indexed["keys"].flatten()))
            keys, (ids, matrix) = indexed["keys"].flatten().to_numpy(), _as_matrix(
                indexed, dims
            )
        elif keys is not None:
            for batch in batches:
                (query_ids, queries), top_k = _as_matrix(batch, dims), []
                for query_id, query, probed_keys in zip(
                    query_ids, queries, batch["keys"]
                ):
                    rows = _candidates(keys, probed_keys.values.to_numpy(), k + 1)
                    top_k.append(
                        _best_rows(ids[rows], matrix.take(rows, 0), query_id, query, k)
                    )
                yield _found(query_ids, top_k)


def _candidates(keys: np.ndarray, probed_keys: np.ndarray, min_rows: int) -> np.ndarray:
    """Return the indices in sorted ``keys`` that belong to the probed buckets.

    Adjacent buckets are included if there are fewer than ``min_rows`` matches.
    """
    starts = keys.searchsorted(probed_keys)
    rows = ranges(starts, keys.searchsorted(probed_keys, side="right") - starts)
    if len(rows) >= min(min_rows, len(keys)):
        return rows
    adjacent_keys = keys[max(starts[0] - min_rows, 0) : starts[0] + min_rows]
    return _candidates(keys, np.union1d(probed_keys, adjacent_keys), 0)


def _best_rows(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and inner products, excluding ``query_id``; ties go to smaller ids.

    A fast matrix product shortlists the candidates. Their scores are then recomputed by summing
    left to right, so identical vectors get identical scores regardless of their position.
    """
    approx_scores = vectors @ query
    is_candidate = ids != query_id
    if len(approx_scores) > k + 1:
        threshold = np.partition(approx_scores, -k - 1)[-k - 1]
        is_candidate &= ~(
            approx_scores < threshold - 1e-9 * np.abs(approx_scores).max()
        )
    rows = np.flatnonzero(is_candidate)
    scores = np.cumsum(vectors[rows] * query, axis=1)[:, -1]
    order = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows[order]], scores[order]


def _found(
    query_ids: np.ndarray, top_k: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    ids, scores = zip((query_ids[:0], np.zeros(0)), *top_k)
    repeated_query_ids = np.repeat(
        query_ids, [len(neighbour_ids) for neighbour_ids, _ in top_k]
    )
    columns = [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _best(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct rows with their ``rank``.

    Each task applies the limit locally before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= k).distinct()


def _as_matrix(
    rows: pa.Table | pa.RecordBatch, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.asarray(pc.list_value_length(rows["embedding"]))
    matrix = np.zeros((len(rows), dims))
    matrix[np.arange(dims) < sizes[:, None]] = pc.list_flatten(rows["embedding"])
    return rows["vec_id"].to_numpy(), matrix
