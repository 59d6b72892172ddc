"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key, plus any extra aggregates.

    This uses an aggregation rather than a window so that heavily duplicated keys are reduced
    before the shuffle. Ties are broken by the remaining columns, so the result is deterministic.
    """
    value_columns = [
        name for name in rows.columns if name not in key and name not in order
    ]
    # Spark sorts by the grouping columns, which is fastest if the most selective comes first.
    latest = rows.groupBy(*reversed(key)).agg(
        F.max(F.struct(*order, *value_columns)).alias("winner"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    output_columns = [
        name if name in key else f"winner.{name}" for name in rows.columns
    ]
    return latest.select(*output_columns, *extra_aggs)
