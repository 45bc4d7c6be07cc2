"""Connected components for graphs with 64-bit integer node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given edges from ``high`` to a smaller ``low``.

    The root is the smallest node in its component and has no output row of its own. Uses the
    alternating large-star/small-star algorithm (Kiveris et al., 2014): the edge count never grows,
    a path graph converges in logarithmically many iterations, and a node's neighbours are only
    ever aggregated to their minimum.
    """
    edges = materialize(edges.select("high", "low").distinct())
    while True:
        large_star_edges = _stored(_large_star(edges))
        edges = _stored(_small_star(large_star_edges))
        if large_star_edges.union(edges).filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    return join_lookup(edges, _find_parents(edges, "low"), ["low"]).selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return join_lookup(
        edges, _find_parents(edges, "high"), ["high"], "inner"
    ).selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low", "low != parent AS moved"
    )


def _find_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("parent"))


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    )


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to one per non-root node, preserving connectivity.

    Returns the non-root nodes and, for each, the smallest node in its local component.
    """
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]
