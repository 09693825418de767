"""Cluster near duplicates from their edges without enumerating all pairs in a cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.operators.graph import connected_components
from chartspark.operators.joins import lookup

_MAX_BUFFERED_EDGES = 1 << 20


class SpanningForest:
    """Reduces a task's edges to at most one per node while preserving connectivity."""

    def __init__(self) -> None:
        self._clear()

    @property
    def is_full(self) -> bool:
        return self._held >= _MAX_BUFFERED_EDGES

    def add(
        self, row_nodes: np.ndarray, col_nodes: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Buffer the edges of a boolean adjacency matrix between two arrays of nodes."""
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        if not len(linked_rows):
            return
        # Link each row to its first adjacent column (its hub), which inherits its other edges.
        first_cols = adjacency[linked_rows].argmax(axis=1)
        order = np.argsort(first_cols)
        hubs, starts = np.unique(first_cols[order], return_index=True)
        hub_idx, col_idx = np.nonzero(
            np.logical_or.reduceat(adjacency[linked_rows[order]], starts)
        )
        self._links.append(
            np.stack([row_nodes[linked_rows], col_nodes[first_cols]]).view(np.int64)
        )
        self._links.append(
            np.stack([col_nodes[hubs[hub_idx]], col_nodes[col_idx]]).view(np.int64)
        )
        self._held += len(linked_rows) + len(hub_idx)

    def drain(self) -> pa.RecordBatch:
        """Flush an edge from each non-root node (`src`) to its component's minimum node (`dst`)."""
        nodes, edges = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        self._clear()
        edges = edges.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            edges = parent[edges]
        non_root = parent != np.arange(len(nodes))
        return pa.record_batch({"src": nodes[non_root], "dst": nodes[parent[non_root]]})

    def _clear(self) -> None:
        self._links, self._held = [np.empty((2, 0), np.int64)], 0


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to each `node`: the minimum `first_id` in its connected component."""
    labeled_nodes = nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    ids = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(labeled_nodes, ids, ["component"], "inner").drop(
        "component", "first_id"
    )
