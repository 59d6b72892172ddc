"""Recursive reference implementation of isolation forest, following the paper, for use in tests.

A tree is a list of (split value, left child index, right child index, row count), root first.
"""

import math
import random

import numpy as np

Tree = list[tuple]


def average_path_length(n_rows: int) -> float:
    if n_rows <= 2:
        return n_rows - 1
    return 2 * (math.log(n_rows - 1) + 0.5772156649015329) - 2 * (n_rows - 1) / n_rows


def build_forest(
    values: list[float], n_trees: int, sample_size: int, rng: random.Random
) -> list[Tree]:
    def add_node(tree: Tree, rows: list[float], depth: int) -> int:
        node_index = len(tree)
        tree.append((None, None, None, len(rows)))
        if min(rows) < max(rows) and 2**depth < sample_size:
            split = rng.uniform(min(rows), max(rows))
            left = add_node(tree, [x for x in rows if x <= split], depth + 1)
            right = add_node(tree, [x for x in rows if x > split], depth + 1)
            tree[node_index] = (split, left, right, len(rows))
        return node_index

    forest = [[] for _ in range(n_trees)]
    for tree in forest:
        add_node(tree, rng.sample(values, sample_size), 0)
    return forest


def scores(forest: list[Tree], temperatures) -> np.ndarray:
    temperatures = np.asarray(temperatures)
    path_length_sums = np.zeros(len(temperatures))

    def traverse(
        tree: Tree, node_index: int, row_indices: np.ndarray, depth: int
    ) -> None:
        split, left, right, n_rows = tree[node_index]
        if split is None:
            path_length_sums[row_indices] += depth + average_path_length(n_rows)
        else:
            traverse(
                tree, left, row_indices[temperatures[row_indices] <= split], depth + 1
            )
            traverse(
                tree, right, row_indices[temperatures[row_indices] > split], depth + 1
            )

    for tree in forest:
        traverse(tree, 0, np.arange(len(temperatures)), 0)
    return 2 ** (-path_length_sums / len(forest) / average_path_length(forest[0][0][3]))


def estimate_expected_scores(train_values, temperatures) -> np.ndarray:
    """Approximate the expected anomaly scores by fitting a large forest to the training values."""
    train_values = list(train_values)
    return scores(
        build_forest(train_values, 600, min(256, len(train_values)), random.Random(7)),
        temperatures,
    )
