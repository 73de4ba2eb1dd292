"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, regardless of topology, and the
number of edges never grows. A node's neighbours are only ever aggregated to their minimum, so no
task has to hold a full adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import Lookup, attach
from starloom.operators.snapshots import stored_snapshot


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label integer nodes with the smallest node id in their connected component.

    ``edge_list`` has two columns, one per endpoint. The result has ``node`` and ``component`` for
    every node except the smallest in each component.
    """
    endpoints = edge_list.toDF("one", "other").where("one != other")
    edges = endpoints.selectExpr(
        "bigint(greatest(one, other)) AS high", "bigint(least(one, other)) AS low"
    )
    edges = stored_snapshot(_compress_paths_locally(edges.distinct()))
    while not _is_forest_of_stars(edges):
        edges = stored_snapshot(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, has_smaller)")
    flagged = nodes.groupBy("node").agg(
        F.expr("bool_or(has_smaller) AND count(*) > 1 AS tangled")
    )
    return flagged.where("tangled").isEmpty()


def _min_neighbours(edges: DataFrame, join_key: str) -> Lookup:
    min_neighbours = edges.groupBy("high").agg(F.min("low"))
    return Lookup.computed(
        min_neighbours.toDF(join_key, "lowest"), join_key, unique=True
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = attach(edges, _min_neighbours(edges, "low"))
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    joined = attach(edges, _min_neighbours(edges, "high"))
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _compress_paths_locally(edges: DataFrame) -> DataFrame:
    """Compress the paths within each Arrow batch into stars to reduce the number of iterations.

    Sorting co-locates nearby ids, which are the most likely to be connected.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate(
                [batch["high"].to_numpy(), batch["low"].to_numpy()]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            src, dst = node_indices.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (parent[src] != parent[dst]).any():
                roots = np.sort([parent[src], parent[dst]], axis=0)
                np.minimum.at(parent, roots[1], roots[0])
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            is_child = parent != np.arange(len(nodes))
            yield pa.record_batch(
                {"high": nodes[is_child], "low": nodes[parent[is_child]]}
            )

    return edges.orderBy("low", "high").mapInArrow(
        compress_paths, "high bigint, low bigint"
    )
