"""Evaluating a step function with thousands of steps as a hash join."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.temperature import MAX_DOUBLE

# The steps are broadcast, so their number is checked. A default forest has at most 25,501.
MAX_STEPS = 2_000_000
_GRID_KNOTS = 12


def evaluate_step_function(
    rows: DataFrame, column: str, edges: np.ndarray, values: np.ndarray, result: str
) -> DataFrame:
    """Add ``result``: ``values[i]`` where ``edges[i - 1] < column <= edges[i]``.

    The first and last step are unbounded. Null, NaN and infinite inputs give null. A plain range
    join would compare every row with every step; here both sides are mapped to the cells of a
    grid with about one step per cell, which needs no shuffle and also works on streams.
    """
    if len(values) > MAX_STEPS:
        raise ValueError(
            f"A step function may have {MAX_STEPS} steps, not {len(values)}."
        )
    knots = _grid_knots(edges)
    table = pa.table(
        {
            "step_above": np.append(-math.inf, edges),
            "step_up_to": np.append(edges, MAX_DOUBLE),
            result: values,
        }
    )
    cells = F.sequence(_grid_cell("step_above", knots), _grid_cell("step_up_to", knots))
    steps = rows.sparkSession.createDataFrame(table).withColumn(
        "step_cell", F.explode(cells)
    )
    in_step = [
        _grid_cell(column, knots) == F.col("step_cell"),
        F.col(column) > F.col("step_above"),
        F.col(column) <= F.col("step_up_to"),
    ]
    joined = rows.drop(result).join(F.broadcast(steps), in_step, "left")
    return joined.drop("step_cell", "step_above", "step_up_to")


def _grid_knots(edges: np.ndarray) -> list[tuple[float, int]]:
    """A few (edge, rank) points between which rank is nearly linear in the edge's value."""
    if len(edges) < 2:
        return []
    ranks = [0, len(edges) - 1]
    for _ in range(_GRID_KNOTS):
        error = np.abs(np.interp(edges, edges[ranks], ranks) - np.arange(len(edges)))
        ranks = sorted({*ranks, int(error.argmax())})
    return [(float(edges[rank]), rank) for rank in ranks]


def _grid_cell(column: str, knots: list[tuple[float, int]]) -> Column:
    """The value's estimated rank among the edges. As a sum of ramps it never decreases."""
    ramps = [
        f"(least(greatest(`{column}`, {low!r}D), {high!r}D) - {low!r}D)"
        f" / {high - low!r}D * {high_rank - low_rank}"
        for (low, low_rank), (high, high_rank) in pairwise(knots)
        if math.isfinite(high - low)
    ]
    # The sign keeps the cell a function of the column, and the join a hash join, without ramps.
    return F.expr(f"floor({' + '.join([f'signum(`{column}`)', *ramps])})")
