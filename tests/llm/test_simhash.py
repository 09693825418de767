"""Tests for SimHash fingerprints and groups against per-shingle hashing and all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartspark.llm import queries, simhash
from chartspark.llm.groups import SpanningForest
from chartspark.llm.vantage import VantageTree, hamming_links, tree_metrics
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    reference_component_ids,
    split_on_whitespace,
)
from tests.support import (
    assert_rows_equal,
    to_dicts,
    make_df,
    settings,
    read_stored_rows,
)


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    points = np.array(fingerprints, np.uint64)
    return zip(
        *np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1))
    )


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    component_ids = reference_component_ids(
        ids, find_pairs_within_radius(fingerprints, 4)
    )
    return list(zip(ids, (f"{value:016x}" for value in fingerprints), component_ids))


def flip_bits(rng, value, count, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, count))


NEAR_DUPLICATE_DOCS = [(n, f"{prose(n % 4, 600)} {prose(n, n % 9)}") for n in range(60)]


def test_groups_match_all_pairs_reference(spark):
    rows = NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS
    expected = reference_groups(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(simhash.near_duplicates(documents(spark, rows)), expected)


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.simhash_near_duplicates(spark, sample_dir), reference_groups(rows)
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = documents(spark, [(1, "One  two\nTHREE")])
    assert docs_df.select(
        simhash.fingerprint() == F.xxhash64(F.lit("one two three"))
    ).first()[0]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_ids = reference_component_ids(
        list(range(len(rows))), find_pairs_within_radius(fingerprints, 4)
    )
    expected = [rows[first_index] for first_index in set(component_ids)]
    assert_rows_equal(simhash.drop_near_duplicates(documents(spark, rows)), expected)


@pytest.mark.parametrize("radius", [0, 3, 4, 7])
def test_hamming_links_preserve_components_across_shards_and_in_dense_clusters(
    spark, radius
):
    rng, points = random.Random(radius), set()
    for _ in range(500):
        point = rng.getrandbits(64)
        for distance in (radius, radius + 1, radius, 0):
            points.add(point)
            point = flip_bits(rng, point, distance)
    points = sorted(
        points | {flip_bits(rng, 2**63, 6, range(0, 63, 3)) for _ in range(1000)}
    )
    nodes = np.array(points, np.uint64).view(np.int64).tolist()
    nodes_df = make_df(spark, "node long", [(node,) for node in nodes]).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = to_dicts(hamming_links(nodes_df, radius, shard_size=300))
    node_index = {node: i for i, node in enumerate(nodes)}
    actual = reference_component_ids(
        nodes, ((node_index[row["src"]], node_index[row["dst"]]) for row in edges)
    )
    assert actual == reference_component_ids(
        nodes, find_pairs_within_radius(points, radius)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)
    num_comparisons = sum(
        len(leaf_points) * (len(leaf_points) / 2 + len(probe_points))
        for metrics in tree_metrics(4)
        for _, leaf_points, probe_points in VantageTree(points, metrics, 128).descend(
            points, points[:0]
        )
    )
    assert num_comparisons < 0.08 * len(points) ** 2 / 2


def test_spanning_forest_reduces_clique_to_one_edge_per_non_root_node():
    forest = SpanningForest()
    nodes = np.arange(-5, 295)
    forest.add(nodes, nodes, np.ones((300, 300), bool))
    assert forest.drain().to_pylist() == [
        {"src": node, "dst": -5} for node in range(-4, 295)
    ]
