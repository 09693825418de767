"""Exact Hamming-radius search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints into those inside and outside a ball around its vantage point. By the
triangle inequality, two close fingerprints can be separated only if both lie near the boundary, so
only those are replicated to the other side as *query points* (flagged by the `visitor` column). A
tree's upper levels are built from a sample and partition the data into shards. Each task builds
the lower levels from the points assigned to one shard.

Distances between 64-bit hashes concentrate around 32, which puts most points near any boundary. The
bits are therefore partitioned across a few trees so that any two fingerprints within the radius
differ in at most one bit under some tree's mask, and each tree measures distance on its masked
bits. When those bits no longer distinguish fingerprints, as in a large cluster of near-duplicates,
the tree falls back to all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartspark.llm.frames import sample
from chartspark.llm.groups import SpanningForest
from chartspark.llm.tasks import Batches, to_numpy_array, batch_by_weight, runs

_LEAF_SIZE = 128
_NUM_VANTAGE_CANDIDATES = 6
_SPLIT_SAMPLE_SIZE = 128
_SAMPLE_PER_SHARD = 64
_ROW_BATCH_SIZE = 1 << 18
_QUERY_BATCH_SIZE = 1 << 12
_EMPTY_POINTS = np.empty(0, np.uint64)


class Metric(NamedTuple):
    """Hamming distance over the bits in `mask`, with search radius `reach`."""

    mask: int
    reach: int

    def distances(self, points: np.ndarray, vantage: np.ndarray | int) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int16
        )


class _Node(NamedTuple):
    metric: Metric
    vantage: int
    boundary: int
    inside: _Node | int
    outside: _Node | int


def tree_metrics(radius: int) -> list[tuple[Metric, Metric]]:
    """Return the masked metric and the full 64-bit metric for each tree.

    A pair must differ in at least `radius + 1` bits to exceed every masked metric's `reach`.
    """
    radii = [1] * ((radius + 1) // 2) + [0] * ((radius + 1) % 2)
    masks = (
        sum(1 << bit for bit in range(offset, 64, len(radii)))
        for offset in range(len(radii))
    )
    return [
        (Metric(mask, mask_radius), Metric(2**64 - 1, radius))
        for mask, mask_radius in zip(masks, radii)
    ]


class VantageTree:
    """Tree that splits distinct `points` at median distances into leaves of at most `leaf_size`."""

    def __init__(
        self, points: np.ndarray, metrics: Sequence[Metric], leaf_size: int
    ) -> None:
        self._metrics = metrics
        self._leaf_size = leaf_size
        self._leaves = 0
        self._root = self._grow(points)

    def descend(
        self, points: np.ndarray, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each reached leaf's ID, its assigned points and the query points routed to it.

        A pair split by a boundary only needs to be compared once, so only points inside the ball
        are replicated to the other side as queries.
        """
        stack = [(self._root, points, queries)]
        while stack:
            node, points, queries = stack.pop()
            if not len(points) + len(queries):
                continue
            if isinstance(node, int):
                yield node, points, queries
                continue
            radius = node.metric.reach
            point_margins = node.metric.distances(points, node.vantage) - node.boundary
            query_margins = node.metric.distances(queries, node.vantage) - node.boundary
            outside_queries = [
                points[(-radius < point_margins) & (point_margins <= 0)],
                queries[-radius < query_margins],
            ]
            stack.append(
                (
                    node.inside,
                    points[point_margins <= 0],
                    queries[query_margins <= radius],
                )
            )
            stack.append(
                (
                    node.outside,
                    points[point_margins > 0],
                    np.concatenate(outside_queries),
                )
            )

    def _grow(self, points: np.ndarray) -> _Node | int:
        if len(points) <= self._leaf_size:
            self._leaves += 1
            return self._leaves - 1
        split_sample = points[:: math.ceil(len(points) / _SPLIT_SAMPLE_SIZE)]
        _, metric, vantage, boundary = min(
            _find_best_split(split_sample, metric) for metric in self._metrics
        )
        inside = metric.distances(points, vantage) <= boundary
        return _Node(
            metric,
            vantage,
            boundary,
            self._grow(points[inside]),
            self._grow(points[~inside]),
        )


def _find_best_split(
    points: np.ndarray, metric: Metric
) -> tuple[float, Metric, int, int]:
    """Return the lowest-cost median split as `(cost, metric, vantage, boundary)`.

    Cost is the fraction of pairs left to compare plus the fraction of points on the larger side.
    """
    candidates = points[:: math.ceil(len(points) / _NUM_VANTAGE_CANDIDATES)]
    distances = metric.distances(points, candidates[:, None])
    distance_cdf = (distances[:, :, None] <= np.arange(distances.max() + 1)).mean(
        axis=1
    )
    boundaries = np.abs(distance_cdf - 0.5).argmin(axis=1)
    margins = distances - boundaries[:, None]
    inside = (margins <= 0).mean(axis=1)
    outside = (margins > 0).mean(axis=1)
    pair_fractions = inside * (margins <= metric.reach).mean(1) + outside * (
        margins > -metric.reach
    ).mean(1)
    costs = pair_fractions + np.maximum(inside, outside)
    best = costs.argmin()
    return costs[best], metric, int(candidates[best]), int(boundaries[best])


def hamming_links(
    nodes: DataFrame,
    radius: int,
    shard_size: int = 250_000,
    max_sample: int = 2_000_000,
) -> DataFrame:
    """Return `src`, `dst` edges with the same connected components as all pairs within `radius`.

    `nodes` holds distinct fingerprints in the long column `node`. Shard boundaries are computed
    from 64 sampled fingerprints per shard, up to `max_sample` in total. The sample only affects
    load balancing, not which pairs are found. Each task holds one shard's points in memory (about
    `shard_size`) and streams the query points against them.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be between 0 and 63 bits.")
    nodes = nodes.select("node")
    num_nodes = nodes.count()
    num_shards = max(
        math.ceil(num_nodes / shard_size),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    sampled_nodes = sample(
        nodes, min(num_shards * _SAMPLE_PER_SHARD, max_sample), num_nodes
    )
    points = _collect_points(sampled_nodes.toArrow().to_batches())
    samples_per_shard = max(1, len(points) // num_shards)
    trees = [
        VantageTree(points, metrics, samples_per_shard)
        for metrics in tree_metrics(radius)
    ]
    return (
        nodes.mapInArrow(
            partial(_route_to_shards, trees),
            "tree int, shard int, visitor int, node long",
        )
        .repartition("tree", "shard")
        .sortWithinPartitions("tree", "shard", "visitor", "node")
        .mapInArrow(partial(_search_shards, radius), "src long, dst long")
    )


def _collect_points(batches: Sequence[pa.RecordBatch] | Batches) -> np.ndarray:
    return np.concatenate(
        [
            _EMPTY_POINTS,
            *(to_numpy_array(batch["node"]).view(np.uint64) for batch in batches),
        ]
    )


def _route_to_shards(trees: Sequence[VantageTree], batches: Batches) -> Batches:
    for points in map(_collect_points, batch_by_weight(batches, len, _ROW_BATCH_SIZE)):
        for tree_id, tree in enumerate(trees):
            for shard_id, *point_groups in tree.descend(points, _EMPTY_POINTS):
                for is_query, group in enumerate(point_groups):
                    route = {"tree": tree_id, "shard": shard_id, "visitor": is_query}
                    columns = {
                        key: np.full(len(group), route[key], np.int32) for key in route
                    }
                    yield pa.record_batch({**columns, "node": group.view(np.int64)})


def _search_shards(radius: int, batches: Batches) -> Batches:
    forest = SpanningForest()
    for leaf_points, queries in _iter_candidate_blocks(tree_metrics(radius), batches):
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            distances = np.bitwise_count(query_batch[:, None] ^ leaf_points)
            forest.add(
                query_batch, leaf_points, (distances <= radius) & (distances > 0)
            )
            if forest.is_full:
                yield forest.drain()
    yield forest.drain()


def _iter_candidate_blocks(
    metrics: Sequence[Sequence[Metric]], batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(leaf points, query points)` blocks to compare. A leaf may appear more than once."""
    current_shard = None
    tree = None
    points_by_leaf = {}
    for (tree_id, shard_id, is_query), group_batches in runs(
        batches, ["tree", "shard", "visitor"]
    ):
        if not is_query:
            points = _collect_points(group_batches)
            current_shard = (tree_id, shard_id)
            points_by_leaf = {}
            tree = VantageTree(points, metrics[tree_id], _LEAF_SIZE)
            for leaf_id, leaf_points, queries in tree.descend(points, _EMPTY_POINTS):
                points_by_leaf[leaf_id] = leaf_points
                yield leaf_points, np.concatenate([leaf_points, queries])
        elif current_shard == (tree_id, shard_id):
            for points in map(
                _collect_points, batch_by_weight(group_batches, len, _ROW_BATCH_SIZE)
            ):
                for leaf_id, _, queries in tree.descend(_EMPTY_POINTS, points):
                    yield points_by_leaf[leaf_id], queries
