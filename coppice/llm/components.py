"""Compute connected components from the links found by each task, without materializing the full edge list.

Each task merges its links locally and emits one row per node with its link count and smallest reachable node.
Spark then merges the per-task trees by alternating small-star and large-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from coppice.operators.skew import salted_join
from coppice.session import checkpoint

LINK_COUNTS_SCHEMA = "node long, n_links long, root long"


class LinkAccumulator:
    """Link counts and a union-find forest for one task's nodes, each weighted by the number of rows it represents."""

    def __init__(self, nodes: np.ndarray, weights: np.ndarray):
        self._nodes, self._copies = nodes, weights
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(
        self, row_idx: np.ndarray, col_idx: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add links from an adjacency matrix over the given node indices. Each link must be added only once."""
        self._links[row_idx] += np.einsum("ij,j->i", adjacency, self._copies[col_idx])
        self._links[col_idx] += np.einsum("ij,i->j", adjacency, self._copies[row_idx])
        while (
            is_unmerged := adjacency
            & (self._roots[row_idx, None] != self._roots[col_idx])
        ).any():
            for src, dst, matrix in (
                (row_idx, col_idx, is_unmerged),
                (col_idx, row_idx, is_unmerged.T),
            ):
                has_link = matrix.any(axis=1)
                self._unite(src[has_link], dst[matrix.argmax(axis=1)[has_link]])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def columns(self) -> dict[str, np.ndarray]:
        """Return each node's link count and root as columns matching ``LINK_COUNTS_SCHEMA``."""
        min_node_ids = self._nodes.copy()
        np.minimum.at(min_node_ids, self._roots, self._nodes)
        return {
            "node": self._nodes,
            "n_links": self._links,
            "root": min_node_ids[self._roots],
        }


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, is_parent)"
    )
    role_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("parents") + F.max("is_parent")).alias("roles")
    )
    return role_counts_df.filter(col("roles") > 1).count() == 0


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = salted_join(edges, _get_min_parents(edges), ["node"], "inner", "parent")
    return joined_df.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined_df = salted_join(
        edges,
        _get_min_parents(edges).toDF("parent", "least"),
        ["parent"],
        "left",
        "node",
    )
    return joined_df.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node ID. Component roots are omitted.

    ``links_df`` must have two ID columns. The number of iterations is logarithmic in the length of the longest path.
    """
    directed_df = (
        links_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = checkpoint(directed_df.distinct())
    step = _small_star
    next_step = _large_star
    while not _is_star_forest(edges):
        edges, step, next_step = checkpoint(step(edges)), next_step, step
    return edges.toDF("node", "component")


def with_components(members_df: DataFrame, link_counts_df: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component`` to ``members_df`` from the materialized per-task results in ``link_counts_df``.

    Each member has an ``id``, its representative ``node``, and that node's number of ``copies``. Copies of the same
    node count as linked to each other.
    """
    linked_df = link_counts_df.filter(col("n_links") > 0)
    totals_df = linked_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = totals_df.join(
        connected_components(linked_df.select("node", "root")), "node", "left"
    )
    return salted_join(members_df, nodes_df, ["node"], "left", "id").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
            "component": coalesce("component", "node"),
        }
    )
