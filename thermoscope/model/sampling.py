"""Sample a bounded training pool from a table of any size and fit a forest on it.

Every training row has the same inclusion probability, and every tree samples from the pool
without replacement. Each tree therefore trains on a uniform sample of the whole table.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.randomness import deterministic_uniform
from thermoscope.model.forest import ForestSettings, build_forest

POOL_COLUMNS = ("n_train", "temperature", "n_undecided")

# Oversample for small forests so that the pool always has enough rows for one tree's sample.
_MIN_DRAWS_IN_POOL = 64


def expected_pool_size(settings: ForestSettings) -> int:
    """Return the expected pool size (25,600 by default). Smaller tables are used in full."""
    return settings.sample_size * max(settings.n_trees, _MIN_DRAWS_IN_POOL)


def sample_training_pool(
    rows: DataFrame, key_columns: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Keep rows with at least one copy sampled into the pool. This filter needs no shuffle.

    Each row, identified by ``key_columns``, represents ``n_copies`` of a table's ``n_train`` rows.
    The number of copies skipped before the first sampled one is geometrically distributed. The
    remaining ``n_undecided`` copies are sampled in ``fit_forest_from_pool``, so a value with
    billions of copies is never exploded.
    """
    sampling_rate = expected_pool_size(settings) / F.col("n_train")
    random_value = deterministic_uniform(settings.seed, "pool", *key_columns)
    n_skipped = F.when(
        sampling_rate < 1, F.floor(F.log1p(-random_value) / F.log1p(-sampling_rate))
    ).otherwise(0)
    return (
        # Prefilter with a looser form of the condition below to skip the logarithms for most rows.
        rows.filter(random_value < sampling_rate * F.col("n_copies"))
        .withColumn("n_undecided", F.col("n_copies") - n_skipped - 1)
        .filter(F.col("n_undecided") >= 0)
    )


def fit_forest_from_pool(pool: pa.Table, settings: ForestSettings) -> pa.Table:
    """Fit one forest on a training pool. The result does not depend on row order."""
    pool = pool.sort_by([("temperature", "ascending"), ("n_undecided", "ascending")])
    rng = np.random.default_rng(settings.seed)
    sampling_rate = min(1.0, expected_pool_size(settings) / pool["n_train"][0].as_py())
    n_copies = 1 + rng.binomial(pool["n_undecided"].to_numpy(), sampling_rate)
    return build_forest(
        np.repeat(pool["temperature"].to_numpy(), n_copies), settings, rng
    )
