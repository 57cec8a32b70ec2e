"""Connected components of a graph given as a table of edges ``(a, b)``.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): edges are repeatedly
redirected to smaller nodes until the graph is a star forest. The number of iterations is
logarithmic in the length of the longest path. Adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.joins import lookup_join
from tickerloom.workspace import materialize


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find the component root of each node index, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def star_edges(node_ids: np.ndarray, roots: np.ndarray) -> pd.DataFrame:
    """Return an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(node_ids))
    return pd.DataFrame({"a": node_ids[is_child], "b": node_ids[roots[is_child]]})


def _compress_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compress paths within each batch to reduce the iterations over the full graph."""
    for batch in batches:
        endpoints, node_ids = pd.factorize(
            np.concatenate([batch["a"], batch["b"]]), sort=True
        )
        yield star_edges(
            node_ids, find_component_roots(len(node_ids), *np.split(endpoints, 2))
        )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    lookup = _min_neighbour(edges).withColumnRenamed("a", "b")
    joined = lookup_join(edges, lookup, ["b"], spread_by=["a"])
    return joined.select("a", F.coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _min_neighbour(edges), ["a"], spread_by=["b"], how="inner"
    )
    node = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return joined.select(node.alias("a"), F.col("least").alias("b"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.selectExpr("stack(2, a, 1, b, 0) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.sum("hangs").alias("parents"), F.count("*").alias("degree")
    )
    return nodes.where("parents > 0 AND degree > 1").isEmpty()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` to ``nodes``, holding the smallest node in each node's component."""

    def compact_edges(df: DataFrame) -> DataFrame:
        compressed = df.distinct().mapInPandas(_compress_paths, df.schema)
        return materialize(compressed.distinct(), "edges")

    # From here on, every edge points from its larger endpoint a to its smaller endpoint b.
    stars = compact_edges(edges.select("a", "b").where(F.col("a") != F.col("b")))
    while not _is_star_forest(stars):
        stars = compact_edges(
            _small_star(materialize(_large_star(stars).distinct(), "edges"))
        )
    roots = stars.select(F.col("a").alias(node_col), F.col("b").alias(root_col))
    return nodes.join(roots, node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )
