"""The isolation forest of Liu, Ting and Zhou (ICDM 2008), for a single feature.

Each tree uses a few hundred values regardless of table size, so a forest trains in milliseconds
within a task. Sampling, calibration and scoring process every row and run as Spark jobs.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Path lengths are summed in fixed point, as integer multiples of 1 / _PATH_SCALE, so that
# mathematically equal scores produce identical doubles regardless of tree order.
_PATH_SCALE = 1 << 42


@dataclass(frozen=True)
class ForestSettings:
    """Detector hyperparameters. ``contamination`` is the fraction of training rows to flag."""

    n_trees: int = 100
    sample_size: int = 256
    contamination: float = 0.1
    seed: int | None = 42

    def __post_init__(self):
        if self.n_trees < 1 or self.sample_size < 2:
            raise ValueError("A forest needs at least one tree of at least two rows.")
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"Contamination must lie in (0, 0.5], not {self.contamination}."
            )


@dataclass(frozen=True, eq=False)
class ScoreCurve:
    """A forest as a step function: ``scores[i]`` applies to ``edges[i - 1] < x <= edges[i]``."""

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_row(cls, models: pa.Table, row_index: int = 0) -> "ScoreCurve":
        """Read a curve from the ``edges`` and ``scores`` list columns of a table row."""
        return cls(
            *(
                models[column][row_index].values.to_numpy()
                for column in ("edges", "scores")
            )
        )

    def as_row(self) -> dict[str, list[np.ndarray]]:
        """Return the ``edges`` and ``scores`` columns for a single-row table."""
        return {"edges": [self.edges], "scores": [self.scores]}

    def at(self, temperatures: np.ndarray) -> np.ndarray:
        """Look up the scores of finite temperatures."""
        return self.scores[np.searchsorted(self.edges, temperatures)]


def build_forest(
    values: np.ndarray, settings: ForestSettings, rng: np.random.Generator
) -> pa.Table:
    """Build all trees together, level by level, each on its own subsample of ``values``.

    ``values`` must be sorted in ascending order. Returns one row per node, roots first.
    ``left_row`` is the row index of the left child, and the right child is the next row. Each node
    covers a range of its tree's sorted subsample, so splitting it is a binary search.
    """
    sample_size = min(settings.sample_size, len(values))
    tree_ids = np.arange(settings.n_trees)
    sample_indices = np.sort(
        [rng.choice(len(values), sample_size, replace=False) for _ in tree_ids]
    )
    sampled_values = values[sample_indices.ravel()]
    search_keys = (sample_indices + tree_ids[:, None] * len(values)).ravel()

    max_depth = math.ceil(math.log2(sample_size))
    node_ids, start, end = (
        np.ones_like(tree_ids),
        tree_ids * sample_size,
        (tree_ids + 1) * sample_size,
    )
    levels, n_rows = [], 0
    for depth in range(max_depth + 1):
        low = sampled_values[start]
        high = sampled_values[end - 1]
        can_split = (low < high) & (depth < max_depth)
        fraction = rng.random(len(node_ids))
        split_values = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        n_rows += len(node_ids)
        levels.append(
            {
                "tree_no": tree_ids.astype(np.int32),
                "node_no": node_ids.astype(np.int32),
                "n_samples": (end - start).astype(np.int32),
                "low_value": low,
                "high_value": high,
                "split_value": pa.array(split_values, mask=~can_split),
                "left_row": n_rows + 2 * (np.cumsum(can_split) - 1),
            }
        )
        tree_ids, node_ids, start, end, split_values = (
            a[can_split] for a in (tree_ids, node_ids, start, end, split_values)
        )
        first_right_key = np.searchsorted(
            values, split_values, side="right"
        ) + tree_ids * len(values)
        middle = np.searchsorted(search_keys, first_right_key)
        tree_ids, node_ids = np.repeat(tree_ids, 2), _interleave(
            2 * node_ids, 2 * node_ids + 1
        )
        start, end = _interleave(start, middle), _interleave(middle, end)
    return pa.concat_tables(map(pa.table, levels))


def score_curve_from_forest(nodes: pa.Table) -> ScoreCurve:
    """Build the score curve from the nodes returned by ``build_forest``."""
    left = nodes["left_row"].to_numpy()
    n_samples = nodes["n_samples"].to_numpy()
    roots = np.flatnonzero(nodes["node_no"].to_numpy() == 1)
    return _build_score_curve(
        roots, nodes["split_value"].to_numpy(), left, left + 1, n_samples, n_samples[0]
    )


def score_curve_from_trees(trees: pa.ChunkedArray, sample_size: int) -> ScoreCurve:
    """Build the score curve from per-tree node lists, as in ``schemas.CATALOG_TREE_SCHEMA``."""
    node_counts = pc.list_value_length(trees).to_numpy()
    roots = np.cumsum(node_counts) - node_counts
    nodes = pa.Table.from_struct_array(pc.list_flatten(trees))
    left, right = (
        nodes[child_col].fill_null(0).to_numpy() + np.repeat(roots, node_counts)
        for child_col in ("left_pos", "right_pos")
    )
    split_values = nodes["split_value"].to_numpy()
    n_samples = nodes["n_samples"].to_numpy()
    return _build_score_curve(roots, split_values, left, right, n_samples, sample_size)


def average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Compute the paper's c(n), the average number of additional splits needed to isolate a row."""
    n = np.maximum(n_rows, 2).astype(float)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, n_rows > 1
    )


def _build_score_curve(
    roots: np.ndarray,
    split_values: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    n_samples: np.ndarray,
    sample_size: int,
) -> ScoreCurve:
    """Traverse all trees breadth-first, adding each leaf's path length to the steps it covers."""
    is_leaf = np.isnan(split_values)
    edges = np.unique(split_values[~is_leaf])
    path_adjustments = np.rint(average_path_length(n_samples) * _PATH_SCALE).astype(
        np.int64
    )
    path_deltas = np.zeros(len(edges) + 2, dtype=np.int64)

    nodes = roots
    start = np.zeros_like(roots)
    stop = np.full_like(roots, len(edges) + 1)
    depth = 0
    while len(nodes):
        leaf_mask = is_leaf[nodes]
        path_lengths = depth * _PATH_SCALE + path_adjustments[nodes[leaf_mask]]
        np.add.at(path_deltas, start[leaf_mask], path_lengths)
        np.subtract.at(path_deltas, stop[leaf_mask], path_lengths)
        nodes = nodes[~leaf_mask]
        start = start[~leaf_mask]
        stop = stop[~leaf_mask]
        middle = np.clip(
            np.searchsorted(edges, split_values[nodes], side="right"), start, stop
        )
        nodes = _interleave(left[nodes], right[nodes])
        start = _interleave(start, middle)
        stop = _interleave(middle, stop)
        depth += 1

    is_breakpoint = path_deltas[1:-1] != 0
    mean_path_length = np.cumsum(path_deltas[:-1])[np.append(True, is_breakpoint)] / (
        _PATH_SCALE * len(roots)
    )
    return ScoreCurve(
        edges[is_breakpoint],
        np.exp2(-mean_path_length / average_path_length(sample_size)),
    )


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([left, right]).ravel()
