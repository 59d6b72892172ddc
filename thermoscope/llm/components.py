"""Connected components of a graph represented as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators.skew import SaltingPlan
from thermoscope.workspace import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for each node, where ``root`` is the smallest node in its component.

    ``edges`` must match ``EDGE_SCHEMA``, with ``node > parent``. Each iteration contracts shards
    of about ``links_per_task`` edges into stars, then redirects every edge to its parent's
    smallest parent. These are the small-star and large-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), so even a chain converges in a
    logarithmic number of iterations. Each task holds at most one shard regardless of component
    size, and every iteration is materialized to shared storage.
    """

    def to_stars(shard: pa.Table) -> pa.Table:
        stars = build_star_edges(shard["node"].to_numpy(), shard["parent"].to_numpy())
        return pa.Table.from_batches([stars])

    while True:
        edges = materialize(edges)
        n_shards = max(math.ceil(edges.count() / links_per_task), 1)
        shards = edges.withColumn(
            "shard", F.pmod(F.xxhash64("node"), n_shards)
        ).groupBy("shard")
        stars = materialize(shards.applyInArrow(to_stars, EDGE_SCHEMA))
        if _are_stars_disjoint(stars):
            endpoints = F.explode(F.array("node", "parent")).alias("node")
            return stars.select(endpoints, F.col("parent").alias("root")).distinct()
        edges = _link_to_grandparents(stars)


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[parent[has_parent]]}
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple parents, treating each parent as its own parent too."""
    endpoints = stars.select(
        F.explode(F.array("node", "parent")).alias("end"), "parent"
    )
    has_multiple_parents = (F.min("parent") != F.max("parent")).alias("is_torn")
    return (
        endpoints.groupBy("end").agg(has_multiple_parents).filter("is_torn").count()
        == 0
    )


def _link_to_grandparents(stars: DataFrame) -> DataFrame:
    min_parents = (
        stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = SaltingPlan(stars, ["parent"]).join(stars, min_parents, "left")
    return joined.select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    ).distinct()
