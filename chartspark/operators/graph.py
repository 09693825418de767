"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

Intermediate results are checkpointed to shared storage to truncate lineage and survive executor
loss. Neighbours of high-degree nodes are aggregated map-side and never collected into one list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.operators.joins import lookup
from chartspark.workspace import (
    new_intermediate_path,
    materialize,
    save,
    scratch_folder,
)

_PAGERANK_CHECKPOINT_INTERVAL = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("src", "dst")),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component` root, the smallest connected node. Roots have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically and never grow the edge count.
    """
    oriented_edges = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    with scratch_folder(edges.sparkSession, "components") as checkpoint_dir:
        for step in count():
            oriented_edges = save(
                oriented_edges.filter(F.col("src") != F.col("dst")).distinct(),
                f"{checkpoint_dir}/{step}",
            )
            if _is_star_forest(oriented_edges):
                return materialize(
                    oriented_edges.toDF("node", "component"), "components"
                )
            oriented_edges = _small_star(
                save(_large_star(oriented_edges), f"{checkpoint_dir}/{step}-large")
            )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.least(F.min("dst"), "src").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbour(edges).withColumnRenamed("src", "dst")
    return lookup(edges, min_neighbours, ["dst"]).select(
        "src", F.coalesce("lowest", "dst").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(
        F.col("dst")
    )
    joined_df = lookup(edges, _min_neighbour(edges), ["src"])
    return joined_df.select(child.alias("src"), F.col("lowest").alias("dst"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.count("*").alias("degree"), F.min("dst").alias("dst"))
    )
    return nodes.filter((F.col("dst") < F.col("src")) & (F.col("degree") > 1)).isEmpty()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable `node`'s nearest `source` and distance in `hops` by multi-source BFS.

    Ties go to the smallest source. `edges` must be symmetric, so that a frontier's neighbours are
    in the previous, current or next level and only two levels need to be tracked as visited.
    """
    spark = edges.sparkSession
    levels_dir = new_intermediate_path(spark, "levels")
    frontier = save(
        sources.select("node", F.col("node").alias("source")), f"{levels_dir}/hops=0"
    )
    visited = frontier
    for hops in count(1):
        if frontier.isEmpty():
            return spark.read.schema(frontier.schema.add("hops", "integer")).parquet(
                levels_dir
            )
        neighbours = (
            edges.join(frontier.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("source").alias("source"))
        )
        next_frontier = save(
            neighbours.join(visited, "node", "left_anti"), f"{levels_dir}/hops={hops}"
        )
        frontier, visited = next_frontier, next_frontier.union(frontier)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s `degree` and weighted PageRank `score`, scaled to a mean of 1.

    `edges` must contain both directions with equal `weight`. The transition matrix then has real
    eigenvalues, so Chebyshev acceleration applies and needs a quarter of the steps of power
    iteration. Iteration stops when no residual exceeds `tolerance * (1 - damping)`, which bounds
    the relative error of every score by `tolerance`.
    """
    nodes = edges.groupBy("src").agg(
        F.sum("weight").alias("total"), F.count("*").alias("degree")
    )
    normalized_edges = lookup(edges, nodes, ["src"]).select(
        "src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    # Zero-weight self-loops propagate each node's own state, so a step reads the scores only once.
    self_loops = nodes.select(
        "src", F.col("src").alias("dst"), F.lit(0.0).alias("share")
    )

    with scratch_folder(edges.sparkSession, "pagerank") as checkpoint_dir:
        transitions = save(
            normalized_edges.union(self_loops), f"{checkpoint_dir}/links"
        )
        scores = transitions.filter(F.col("src") == F.col("dst")).select(
            "src", F.lit(1.0).alias("current"), F.lit(1.0).alias("previous")
        )
        momentum = 1.0
        for step in count(1):
            scores = _pagerank_step(transitions, scores, damping, momentum)
            momentum = 1 / (1 - damping**2 * (2 if step == 1 else momentum) / 4)
            if step % _PAGERANK_CHECKPOINT_INTERVAL:
                continue
            scores = save(scores, f"{checkpoint_dir}/{step}")
            residual = F.abs(F.col("score") - F.col("previous"))
            if scores.filter(residual > tolerance * (1 - damping)).isEmpty():
                return materialize(
                    scores.select(F.col("src").alias("node"), "degree", "score"),
                    "pagerank",
                )


def _pagerank_step(
    transitions: DataFrame, scores: DataFrame, damping: float, momentum: float
) -> DataFrame:
    def self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("src") == F.col("dst"), F.col(column)))

    score = 1 - damping + F.sum(F.col("share") * F.col("current"))
    return (
        lookup(transitions, scores, ["src"], "inner")
        .groupBy("dst")
        .agg(
            score.alias("score"),
            (momentum * score + (1 - momentum) * self_loop_value("previous")).alias(
                "current"
            ),
            self_loop_value("current").alias("previous"),
            (F.count("*") - 1).alias("degree"),
        )
        .withColumnRenamed("dst", "src")
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `src` to its terminal `dst` and distance in `hops` by pointer jumping.

    Each `src` must have at most one outgoing edge. `dst` and `hops` are null for chains that lead
    into a cycle. Every pass doubles the distance covered. A terminating chain contains shorter
    ones, so once a pass resolves no new chain, all remaining chains lead into cycles.
    """
    non_terminal_nodes = edges.select(
        F.col("src").alias("dst"), F.lit(True).alias("open")
    )
    pointers = (
        lookup(edges, non_terminal_nodes, ["dst"])
        .withColumn("hops", F.lit(1))
        .fillna(False, ["open"])
    )
    num_unresolved = None
    with scratch_folder(edges.sparkSession, "chains") as checkpoint_dir:
        for step in count():
            pointers = save(pointers, f"{checkpoint_dir}/{step}")
            prev_unresolved, num_unresolved = (
                num_unresolved,
                pointers.filter("open").count(),
            )
            if num_unresolved in (0, prev_unresolved):
                resolved_cols = (
                    F.when(~F.col("open"), F.col(name)).alias(name)
                    for name in ("dst", "hops")
                )
                return materialize(pointers.select("src", *resolved_cols), "chains")
            successors = pointers.select(
                F.col("src").alias("dst"), F.struct("dst", "hops", "open").alias("next")
            )
            pointers = lookup(pointers, successors, ["dst"]).select(
                "src",
                F.coalesce("next.dst", "dst").alias("dst"),
                (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
                F.coalesce("next.open", F.lit(False)).alias("open"),
            )
