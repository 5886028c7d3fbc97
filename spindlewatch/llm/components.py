"""Connected components of a graph given as an edge list.

Each iteration contracts every partition locally and then applies the large-star and small-star steps of Kiveris et
al., "Connected Components in MapReduce and Beyond" (2014). A node's neighbours are only processed by aggregations
and salted joins, so a component may be as large as the graph.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewatch.operators.skew import salted_join
from spindlewatch.session import checkpoint_dataframe

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for the edges ``(left, right)``, identifying each component by its smallest node.

    The smallest node itself is omitted from the output. Edges with a null endpoint, self-loops and duplicate edges
    are ignored.
    """
    edges = checkpoint_dataframe(_canonical_edges(input_edges, "left", "right"))
    while True:
        num_partitions = max(1, ceil(edges.count() / edges_per_task))
        edges = checkpoint_dataframe(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, edges.schema
            )
        )
        if num_partitions == 1 or _has_converged(edges):
            return edges.toDF("node", "component")
        edges = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges)))
        )


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node in ``0 .. num_nodes - 1``, return the smallest node in its component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _canonical_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [F.col(name).cast("long") for name in (src_col, dst_col)]
    return edges.filter(endpoints[0] != endpoints[1]).select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.concatenate([edges["high"], edges["low"]]), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbours, ["low"], ["high"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    rewired_edges = _canonical_edges(
        salted_join(edges, min_neighbours, ["high"], ["low"]), "low", "lowest"
    )
    return rewired_edges.union(min_neighbours).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. any node with a smaller neighbour has no other neighbour."""
    symmetric_edges = edges.toDF("node", "neighbour").union(edges.select("low", "high"))
    neighbour_ranges = symmetric_edges.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
    )
    return neighbour_ranges.filter("least < node AND least != most").isEmpty()
