"""Deterministic per-row random numbers, independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def deterministic_uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a uniform value in [0, 1) by hashing the seed, salt and key columns.

    Unlike ``rand``, the result is stable across task retries, reruns and file layout changes.
    """
    row_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)
    return F.shiftrightunsigned(row_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
