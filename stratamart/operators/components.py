"""Connected components of a graph with integer nodes.

Implements the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The iteration count is polylogarithmic in the length of a chain, and the edge count never
grows. After each iteration, every task also collapses its edges locally, which eliminates most iterations.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.operators.lookup import lookup_join
from stratamart.storage.location import TemporaryFolder
from stratamart.storage.scratch import materialize, get_shared_folder

# Approximate number of edges a task holds in memory at a time.
MAX_EDGES_IN_MEMORY = 2_000_000


def find_connected_components(
    pairs: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Convert a two-column edge list to (`node`, `root`) rows, where root is the component's smallest node.

    Roots and nodes that only have self-loops get no row. Each iteration's edges are deleted from shared
    storage as soon as the next iteration's edges are materialized.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                folder = current_stack.enter_context(
                    TemporaryFolder(get_shared_folder(pairs.sparkSession))
                )
                edges = materialize(edges.filter("node != root").distinct(), folder)
                previous_stack.close()
                # Larger partitions let each task collapse more edges locally.
                num_partitions = max(1, math.ceil(edges.count() / edges_in_memory))
                edges = _collapse_locally(
                    edges.coalesce(num_partitions), edges_in_memory
                )
                if num_partitions == 1 or _is_forest_of_stars(
                    edges := materialize(edges, folder)
                ):
                    return materialize(edges)
                edges = _small_star(materialize(_large_star(edges), folder))
                previous_stack.push(current_stack.pop_all())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Edges always point to the smaller node."""
    min_roots = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_roots, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return lookup_join(edges, min_roots, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node that points to a root has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("edges"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def _collapse_locally(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Replace each chunk of edges with star graphs that have the same connected components.

    The helpers are nested so that they are serialized with the task and executors do not need this package installed.
    """

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        chunk = pa.Table.from_batches(batches)
        nodes, indices = np.unique(
            np.concatenate([chunk["node"], chunk["root"]]), return_inverse=True
        )
        left, right = np.split(indices, 2)
        parent = np.arange(len(nodes))
        while (needs_union := parent[left] != parent[right]).any():
            left = parent[left[needs_union]]
            right = parent[right[needs_union]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent != (grandparent := parent[parent])).any():
                parent = grandparent
        is_child = parent != np.arange(len(nodes))
        return pa.record_batch(
            {"node": nodes[is_child], "root": nodes[parent[is_child]]}
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_in_memory:
                yield build_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield build_stars(buffer)

    return edges.mapInArrow(collapse_partition, edges.schema.toNullable())
