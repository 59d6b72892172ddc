"""Helpers for passing size-bounded batches and broadcast models to Python tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_ROW_BYTES = 16


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, skipping the shuffle if there are enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield nonempty batch slices whose ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in chunk_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def apply_text_udf(func: Callable[[pa.Array], np.ndarray], return_type: str) -> Column:
    """Apply ``func`` to slices of ``text`` as a scalar Arrow UDF. Only ``text`` is sent to Python."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return F.arrow_udf(apply_in_slices, return_type)(F.col("text").cast("string"))


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into index ranges, each summing to at most ``limit`` plus its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object with its code, so executors do not need the package installed.

    Each Python worker deserialises it once and caches it for later tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Plain broadcasts pickle classes by reference."""

    def __init__(self, wrapped: object):
        self.wrapped = wrapped

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.wrapped),)
