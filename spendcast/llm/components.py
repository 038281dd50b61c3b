"""Distributed connected components for edge lists of any size.

Each iteration first contracts every task's local subgraph to stars. If the graph has not converged, a large-star and a
small-star step then connect nodes to their smallest neighbours across the cluster (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). The number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spendcast.llm.arrays import gathered
from spendcast.llm.jobs import (
    Columns,
    with_join_hint,
    map_batches,
    checkpoint_and_cleanup,
)

EDGES_PER_TASK = 1 << 20


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its connected component.

    ``input_edges`` has two id columns. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = map(col, input_edges.columns)
    edges = checkpoint_and_cleanup(
        input_edges.where(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "root")
    )
    while True:
        coalesced_edges = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = checkpoint_and_cleanup(
            map_batches(
                coalesced_edges,
                lambda batches: _contract_edges(batches, edges_per_task),
                "node long, root long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = checkpoint_and_cleanup(
            _small_star(checkpoint_and_cleanup(_large_star(edges)))
        )


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in ``range(num_nodes)`` by the edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[Columns]:
    for batch in gathered(batches, batch_size):
        endpoints = np.stack([column.to_numpy() for column in batch.columns])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_local_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield [nodes[roots != nodes], roots[roots != nodes]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.max("has_root").alias("has_root")
    )
    return degrees.where((col("edges") > 1) & (col("has_root") == 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its root's smallest neighbour, if that neighbour is smaller than the root."""
    joined = edges.join(
        _smallest_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only the smallest root of each node and reconnect the node's other roots to it."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return edges.join(_smallest_neighbours(edges), "node").select(
        new_node.alias("node"), col("smallest").alias("root")
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return with_join_hint(
        checkpoint_and_cleanup(
            edges.groupBy("node").agg(F.min("root").alias("smallest"))
        )
    )
