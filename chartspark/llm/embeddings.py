"""Near-duplicate vector detection: retrieve by learned binary codes, verify by cosine similarity.

Codes are indexed in several Hamming tables. Each bucket is compared in *tiles* of at most two
blocks, which spreads a skewed bucket across many tasks. The first pass over the tiles shuffles only
codes; a vector is joined in only for tiles where it has a candidate. Pairs stay local to each task,
which emits only counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import sample, nest_columns, unnest_columns
from chartspark.llm.groups import SpanningForest, with_component_ids
from chartspark.llm.quantization import (
    Quantizer,
    fit_quantizer,
    stack_unit_vectors,
    unit_rows,
    build_brute_force_quantizer,
)
from chartspark.llm.tasks import Batches, to_numpy_array, to_numpy_matrix, runs
from chartspark.operators.joins import lookup
from chartspark.workspace import materialize

_BUCKET_KEYS = ["space", "table", "key"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_TARGET_BUCKET_SIZE = 64
_NUM_HARD_VECTORS = 64
_MIN_KEY_BITS, _MAX_KEY_BITS = 8, 30


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    recall: float = 0.995,
    fit_sample: int = 8192,
    block_size: int = 1024,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows with `vec_id` and `embedding`.

    Rows are linked if they have the same `within` value and vector length, and their cosine
    similarity in double precision is at least `threshold`. There are no false positives, and recall
    is about `recall` or higher. Exact duplicates are always linked and are searched only once. The
    quantizer is fitted on at most `fit_sample` vectors, but all vectors are indexed. A `recall` of
    1 runs an exact search, comparing all eligible pairs tile by tile in quadratic time.

    `n_links` counts the other directly linked rows, `component_id` is the smallest `vec_id` in the
    connected component, and `kept` is true if that is the row's own id. A row has no links if
    `within` is null or its vector is null, empty, zero, or has a null or non-finite element.
    Duplicate rows link to each other and get the same results. A component with no ids has a null id.
    """
    label = F.col(within) if within else F.lit(0)
    df = nest_columns(
        vectors, id=F.col("vec_id"), label=label, vector=F.col("embedding")
    )
    df = df.withColumn("digest", _hash_vector(F.col("label"), F.col("vector")))
    valid_df = df.filter(F.col("digest").isNotNull())
    nodes = materialize(
        valid_df.groupBy("digest", F.xxhash64("label", F.size("vector")).alias("space"))
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    quantizer = _train_quantizer(nodes, threshold, recall, fit_sample)
    links = materialize(_links(nodes, quantizer, threshold, block_size), "links")

    degrees = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    components = (
        with_component_ids(nodes, links.filter(F.col("src") != F.col("dst")))
        .join(degrees, "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    invalid_df = df.filter(F.col("digest").isNull()).withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}
    )
    result_df = lookup(valid_df, components, ["digest"], "inner").unionByName(
        invalid_df
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return unnest_columns(
        result_df.withColumn("kept", is_canonical), "n_links", "component_id", "kept"
    )


def _hash_vector(label: Column, vector: Column) -> Column:
    """Return a 128-bit hash for exact deduplication, or null for a row that cannot be linked."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(field), label, vector).alias(field)
        for field in ("high", "low")
    )
    return F.when(is_valid, F.struct(*hashes))


def _train_quantizer(
    nodes: DataFrame, threshold: float, recall: float, fit_sample: int
) -> Quantizer:
    """Fit a quantizer using a sample and the vectors nearest the mean.

    Codes are least reliable for those vectors, because all hyperplanes intersect at the mean.
    """
    if recall >= 1:
        return build_brute_force_quantizer(1)
    num_nodes = nodes.count()
    sampled = sample(nodes.select("digest", "vector"), fit_sample, num_nodes).toArrow()
    vectors = list(to_numpy_array(sampled["vector"])) or [np.ones(1)]
    modal_width = int(np.bincount([len(vector) for vector in vectors]).argmax())
    key_bits = min(
        max((num_nodes // _TARGET_BUCKET_SIZE).bit_length(), _MIN_KEY_BITS),
        _MAX_KEY_BITS,
    )
    unit_vectors = stack_unit_vectors(vectors, modal_width)
    mean = unit_vectors.mean(axis=0)

    @F.arrow_udf("double")
    def similarity_to_mean(vectors: pa.Array) -> pa.Array:
        return pa.array(stack_unit_vectors(to_numpy_array(vectors), modal_width) @ mean)

    scored_df = nodes.select("vector", similarity_to_mean("vector").alias("nearness"))
    nearest = (
        scored_df.orderBy(F.desc("nearness"), "vector")
        .limit(_NUM_HARD_VECTORS)
        .toArrow()
    )
    hard_vectors = stack_unit_vectors(
        list(to_numpy_array(nearest["vector"])) or vectors, modal_width
    )
    return fit_quantizer(unit_vectors, hard_vectors, threshold, recall, key_bits)


def _links(
    nodes: DataFrame, quantizer: Quantizer, threshold: float, block_size: int
) -> DataFrame:
    """Return spanning forest edges from `src` to `dst`, and self-loops with partial `links` counts."""

    @F.arrow_udf("array<int>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = quantizer.keys(
            stack_unit_vectors(to_numpy_array(vectors), len(quantizer.mean))
        )
        return pa.array(list(keys), pa.list_(pa.int32()))

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)

    codes = materialize(
        nodes.select("node", "space", compute_keys("vector").alias("keys")), "codes"
    )
    tiles = _assign_tiles(codes, block_size)
    candidates = partition_by_tile(tiles).mapInArrow(
        partial(_retrieve_candidates, quantizer.radius), tiles.schema
    )
    return partition_by_tile(
        candidates.join(nodes.select("node", "vector", "copies"), "node")
    ).mapInArrow(
        partial(_rerank_candidates, quantizer.radius, threshold),
        "src long, dst long, links long",
    )


def _assign_tiles(codes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each code once per table and per block of its bucket to compare it against."""
    entries = codes.select("*", F.posexplode("keys").alias("table", "key"))
    bucket_sizes = entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / block_size)
    block_id = F.pmod(F.xxhash64("node"), num_blocks)
    return (
        lookup(entries, bucket_sizes, _BUCKET_KEYS, "inner")
        .select(
            "*",
            block_id.alias("block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "node", "keys")
    )


def _candidates(
    radius: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile, the row indices of its two blocks, and the mask of candidate pairs.

    To avoid double counting, a pair is a candidate only in the first table where its keys match.
    """
    for (_, table, _, low, high), tile_batches in runs(batches, _TILE_KEYS):
        tile = pa.concat_batches(list(tile_batches))
        block_ids = to_numpy_array(tile["block"])
        keys = to_numpy_matrix(tile["keys"])
        rows = np.flatnonzero(block_ids == low)
        columns = np.flatnonzero(block_ids == high)
        is_candidate = (rows[:, None] < columns) | (low != high)
        distances = np.zeros(is_candidate.shape, np.int16)
        for other_table, key in enumerate(keys.T):
            key_distances = np.bitwise_count(key[rows, None] ^ key[columns])
            distances += key_distances
            if other_table < table:
                is_candidate &= key_distances > 0
        is_candidate &= distances <= radius
        if is_candidate.any():
            yield tile, rows, columns, is_candidate


def _retrieve_candidates(radius: int, batches: Batches) -> Batches:
    for tile, rows, columns, is_candidate in _candidates(radius, batches):
        yield tile.take(
            np.union1d(
                rows[is_candidate.any(axis=1)], columns[is_candidate.any(axis=0)]
            )
        )


def _rerank_candidates(radius: int, threshold: float, batches: Batches) -> Batches:
    forest = SpanningForest()

    def flush_edges() -> pa.RecordBatch:
        edges = forest.drain()
        return edges.append_column("links", pa.array(np.zeros(len(edges), np.int64)))

    for tile, rows, columns, is_candidate in _candidates(radius, batches):
        nodes = to_numpy_array(tile["node"])
        copies = to_numpy_array(tile["copies"])
        unit_vectors = unit_rows(to_numpy_matrix(tile["vector"]))
        is_linked = is_candidate & (
            unit_vectors[rows] @ unit_vectors[columns].T >= threshold
        )
        counts = np.zeros(len(tile), np.int64)
        counts[rows] += is_linked @ copies[columns]
        counts[columns] += copies[rows] @ is_linked
        yield pa.record_batch({"src": nodes, "dst": nodes, "links": counts}).filter(
            counts > 0
        )
        forest.add(nodes[rows], nodes[columns], is_linked)
        if forest.is_full:
            yield flush_edges()
    yield flush_edges()
