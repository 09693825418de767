"""Test graph queries and algorithms against Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from chartspark.operators import graph
from chartspark.plans import artists, names
from tests.support import (
    parse_artists,
    assert_rows_equal,
    to_dicts,
    make_df,
    read_stored_rows,
    read_stored_entries,
)


def solve_pagerank(weights):
    node_index = {node: index for index, node in enumerate({src for src, _ in weights})}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[dst], node_index[src]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(node_index, np.linalg.solve(coefficients, np.full(len(node_index), 0.15)))
    )


def test_artist_influence_approximates_exact_pagerank(spark, data_dir):
    credits = (
        parse_artists(row["artist_name"])
        for row in read_stored_rows(data_dir, "spotify_weekly_chart")
    )
    weights = Counter(pair for credit in credits for pair in permutations(credit, 2))
    rows = to_dicts(artists.artist_influence(spark, data_dir))
    assert {row["artist"]: row["partners"] for row in rows} == Counter(
        src for src, _ in weights
    )
    influence = {row["artist"]: row["influence"] for row in rows}
    assert influence == pytest.approx(solve_pagerank(weights), rel=1e-3)
    assert np.mean(list(influence.values())) == pytest.approx(1)


def test_pagerank_converges_on_star_graph_without_oscillating(spark):
    star_edges = [(0, leaf, 1 + leaf % 7) for leaf in range(1, 400)]
    edges_df = graph.symmetrize_edges(
        make_df(spark, "src long, dst long, weight long", star_edges)
    )
    expected = solve_pagerank(
        {(src, dst): weight for src, dst, weight in edges_df.collect()}
    )
    assert dict(graph.pagerank(edges_df).drop("degree").collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_collaboration_distance_matches_bfs(spark, data_dir):
    neighbours, frontier = defaultdict(set), {}
    for row in read_stored_rows(data_dir, "spotify_weekly_chart"):
        for artist in (credit := parse_artists(row["artist_name"])):
            neighbours[artist] |= credit
            if (row["country_code"], row["music_rank"]) == ("KR", 1):
                frontier[artist] = artist
    visited, hops = {}, 0
    while frontier:
        visited |= {artist: (hops, source) for artist, source in frontier.items()}
        next_nodes = (
            set().union(*(neighbours[artist] for artist in frontier)) - visited.keys()
        )
        frontier = {
            a: min(frontier[b] for b in neighbours[a] if b in frontier)
            for a in next_nodes
        }
        hops += 1
    expected = [(artist, *visited.get(artist, (None, None))) for artist in neighbours]
    assert_rows_equal(artists.collaboration_distance(spark, data_dir), expected)


def test_song_identity_clusters_match_union_find(spark, data_dir):
    parents, entry_counts = {}, Counter()

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for row in read_stored_entries(data_dir):
        if all(song := (row["music_name"], row["artist_name"])):
            entry_counts[song] += 1
            parents[find_root(song)] = find_root(("case", *map(str.upper, song)))
            if row["music_id"] not in (None, "", "None"):
                parents[find_root(song)] = find_root(
                    ("id", row["site"], row["music_id"])
                )
    clusters = defaultdict(list)
    for song in sorted(entry_counts, key=lambda song: (-entry_counts[song], song)):
        clusters[find_root(song)].append(song)
    expected = [
        (*song, *songs[0], len(songs)) for songs in clusters.values() for song in songs
    ]
    assert_rows_equal(names.song_identity_clusters(spark, data_dir), expected)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(600), 600)
    chains = [nodes[:400], sorted(nodes[400:])]
    edges_df = make_df(
        spark,
        "src long, dst long",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows_equal(graph.connected_components(edges_df), expected)


def test_resolve_chains_follows_long_chains_and_detects_cycles(spark):
    chain = list(pairwise(range(41)))
    cycles = [(50, 51), (51, 52), (52, 51), (60, 60)]
    resolved_df = graph.resolve_chains(
        make_df(spark, "src long, dst long", chain + cycles)
    )
    expected = [(src, 40, 40 - src) for src, _ in chain] + [
        (src, None, None) for src, _ in cycles
    ]
    assert_rows_equal(resolved_df, expected)
