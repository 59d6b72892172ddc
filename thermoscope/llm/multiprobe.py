"""Multiprobe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent
to minimising Euclidean distance (Bachrach et al., 2014). Each table hashes a point by quantising
Gaussian projections into slots (Datar et al., 2004). A query probes its own bucket and then those
one slot away, starting with the nearest slot boundaries (Lv et al., 2007).
"""

import heapq
from dataclasses import dataclass

import numpy as np

_KEY_BITS = 60


@dataclass(frozen=True)
class HashSettings:
    """LSH parameters: the number of tables, projections per table and query probes per table."""

    n_tables: int = 8
    n_projections: int = 12
    n_probes: int = 256
    seed: int = 0


class HashFamily:
    """Hash functions of all tables, for ``dims``-dimensional vectors with norm at most ``radius``.

    ``width`` is the slot width relative to the radius. A bucket key has one digit per projection,
    so moving to an adjacent slot is an addition and a query's probed buckets are close in key
    order.
    """

    def __init__(self, dims: int, radius: float, width: float, settings: HashSettings):
        self.dims = dims
        self.radius = radius
        self.n_tables = settings.n_tables
        shape = (settings.n_tables, settings.n_projections)
        rng = np.random.default_rng(settings.seed)
        self._axes = rng.standard_normal((shape[0], dims + 1, shape[1])) / width
        self._shifts = rng.random(shape)[:, None]
        self._strides = 1 << _KEY_BITS // shape[1] * np.arange(shape[1])
        self._probes = probe_sequence(settings.n_projections, settings.n_probes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys of the vectors to index, with shape ``(n_tables, n_vectors)``."""
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        projections = np.column_stack([scaled, extra_coord]) @ self._axes + self._shifts
        return np.floor(projections).astype(np.int64) @ self._strides

    def probed_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, with shape ``(n_tables, n_queries, n_probes)``.

        Queries must be nonzero. Probes are ordered by decreasing success probability.
        """
        directions = queries / np.abs(queries).max(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        slots, offsets = np.divmod(directions @ self._axes[:, :-1] + self._shifts, 1)
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2
        )
        steps = np.concatenate([-self._strides, self._strides])[boundary_order]
        return (slots.astype(np.int64) @ self._strides)[
            :, :, None
        ] + steps @ self._probes


def probe_sequence(n_projections: int, n_probes: int) -> np.ndarray:
    """Return a 0/1 matrix of the boundaries each probe crosses, indexed by boundary rank and probe.

    Probes are sorted by the expected sum of squared distances to the crossed boundaries, which
    orders them by decreasing success probability. Ranks ``j`` and ``2m - 1 - j`` are opposite
    boundaries of the same slot, so no probe crosses both.
    """
    m = n_projections
    rank = np.arange(1, m + 1)
    near_cost = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
    cost = np.concatenate([near_cost, (1 - rank / (m + 1) + near_cost)[::-1]]).tolist()
    probes, heap = [()], [(cost[0], (0,))]
    while heap and len(probes) < n_probes:
        _, crossed = heapq.heappop(heap)
        if not any(2 * m - 1 - boundary in crossed for boundary in crossed):
            probes.append(crossed)
        if (next_boundary := crossed[-1] + 1) < 2 * m:
            for successor in (
                (*crossed[:-1], next_boundary),
                (*crossed, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(cost[boundary] for boundary in successor), successor)
                )
    return np.array(
        [[int(boundary in probe) for probe in probes] for boundary in range(2 * m)]
    )
