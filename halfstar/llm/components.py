"""Connected components for distributed graphs in DataFrames and small local graphs in NumPy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.columns import aliased_exprs
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import MaterializedTable, carry_over


def connected_components(edges_df: DataFrame) -> MaterializedTable:
    """Map undirected edges ``(node, other)`` to ``(node, root)`` rows, where the root is the component's minimum node.

    Roots themselves get no row. Large-star and small-star steps (Kiveris et al., 2014) alternate until every component
    is a star. A path graph converges in a logarithmic number of steps, and the edge count never grows. Each step is a
    partial aggregation and a lookup join, so no task collects all the neighbours of a high-degree node.
    """
    oriented_df = edges_df.where("node != other").select(
        *aliased_exprs(node="greatest(node, other)", root="least(node, other)")
    )
    edges = carry_over(oriented_df.distinct())
    while True:
        adjacency_df = edges.frame.selectExpr(
            "stack(2, node, root, root, node) AS (center, neighbour)"
        )
        node_stats_df = adjacency_df.groupBy("center").agg(
            *aliased_exprs(lowest="least(center, min(neighbour))", degree="count(1)")
        )
        node_stats = carry_over(
            node_stats_df, unsettled="count_if(lowest < center AND degree > 1)"
        )
        if not node_stats.facts["unsettled"]:
            node_stats.release()
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_df = lookup(
            edges.frame, node_stats.select("center AS root", "lowest"), "root", "inner"
        ).select("node", "lowest")
        # Small-star: connect each node and its smaller neighbours to their minimum.
        roots = carry_over(
            large_star_df.groupBy("node").agg(*aliased_exprs(root="min(lowest)"))
        )
        joined_df = lookup(large_star_df, roots, "node", "inner")
        stale_tables = (edges, node_stats, roots)
        edges = carry_over(
            joined_df.select(
                *aliased_exprs(node="if(lowest = root, node, lowest)"), "root"
            ).distinct()
        )
        for table in stale_tables:
            table.release()


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node in the component of each node 0 to ``n_nodes - 1``, given edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
