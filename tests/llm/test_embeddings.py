"""Tests for near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from chartspark.llm import embeddings, queries
from chartspark.llm.quantization import fit_quantizer, learn_rotation, unit_rows
from tests.llm.support import reference_component_ids, write_corpus
from tests.support import assert_rows_equal, to_dicts, make_df, read_stored_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_links_and_components(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    components = reference_component_ids(
        list(range(len(unit_vectors))), zip(*np.nonzero(adjacency))
    )
    return adjacency.sum(axis=1) - 1, np.array(components)


def actual_links_and_components(spark, matrix, labels, **options):
    rows = list(zip(range(len(matrix)), matrix.tolist(), labels.tolist()))
    result = embeddings.near_duplicates(
        make_df(spark, VECTORS_SCHEMA, rows).repartition(3), **options
    )
    result = result.toArrow().sort_by("vec_id")
    return result["n_links"].to_numpy(), result["component_id"].to_numpy()


@pytest.mark.parametrize(("dimensions", "offset"), [(64, 0.0), (200, 1.5), (3, 0.0)])
def test_links_pairs_just_above_threshold_but_not_below(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    base_vectors = unit_rows(rng.normal(offset, 1, (600, dimensions)))
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal = unit_rows(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.resize([0.9801, 0.9799], (600, 1))
    matrix = np.vstack(
        [
            base_vectors,
            7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    labels = np.arange(1200) % 3
    (expected, _), (actual, _) = reference_links_and_components(
        matrix, labels
    ), actual_links_and_components(spark, matrix, labels)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 0


@pytest.mark.parametrize("dimensions", [128, 768])
def test_recall_holds_for_minority_label_in_different_subspace(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    matrix = np.zeros((1100, dimensions))
    labels = (np.arange(1100) < 100).astype(int)
    matrix[100:, :64] = rng.normal(size=(1000, 64))
    base_vectors, noise = map(unit_rows, rng.normal(size=(2, 50, dimensions - 64)))
    matrix[:50, 64:], matrix[50:100, 64:] = base_vectors, 0.985 * base_vectors
    matrix[50:100, :64] = math.sqrt(1 - 0.985**2) * unit_rows(noise[:, :64])
    actual_links, _ = actual_links_and_components(spark, matrix, labels, fit_sample=200)
    assert (actual_links <= reference_links_and_components(matrix, labels)[0]).all()
    assert actual_links.sum() >= 96


def test_full_recall_finds_every_link(spark):
    matrix = np.random.default_rng(3).normal(size=(500, 4))
    labels = np.arange(500) % 2
    actual = actual_links_and_components(spark, matrix, labels, recall=1, block_size=60)
    np.testing.assert_array_equal(
        actual, reference_links_and_components(matrix, labels)
    )
    assert actual[0].sum() > 100


def test_dense_cluster_split_across_blocks_counts_each_link_once(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 32))
    matrix[:300] = matrix[0] + 0.08 * rng.normal(size=(300, 32))
    matrix[300:340] = matrix[1]
    labels = (np.arange(900) % 10 == 0).astype(int)
    expected_links, expected_components = reference_links_and_components(matrix, labels)
    actual_links, actual_components = actual_links_and_components(
        spark, matrix, labels, block_size=50
    )
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() >= 0.99 * expected_links.sum()
    assert (actual_components == expected_components).all()


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singleton_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
    ]
    linked_rows = [(vec_id, [1.0, 2.0], 1) for vec_id in (3, 3, None)] + [
        (4, [1e200, 2e200], 1)
    ]
    rows_3d = [(40, [1.0, 2.0, 0.0], 1), (41, [2.0, 4.0, 0.0], 1)]
    result = embeddings.near_duplicates(
        make_df(spark, VECTORS_SCHEMA, singleton_rows + linked_rows + rows_3d)
    )
    assert_rows_equal(
        result.select("vec_id", "n_links", "component_id", "kept"),
        [
            *((row[0], 0, row[0], True) for row in singleton_rows),
            *((row[0], 3, 3, row[0] == 3) for row in linked_rows),
            (40, 1, 40, True),
            (41, 1, 40, False),
        ],
    )


def test_query_finds_near_duplicates_injected_into_sample_data(
    spark, sample_dir, tmp_path
):
    rows = sorted(
        read_stored_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    for i, row in enumerate(rows[:40]):
        rows.append(
            {**row, "vec_id": 10**6 + i, "embedding": np.add(row["embedding"], 0.002)}
        )
    expected_links, _ = reference_links_and_components(
        *(np.array([r[name] for r in rows]) for name in ("embedding", "label"))
    )
    corpus_dir = write_corpus(
        tmp_path, embeddings=make_df(spark, VECTORS_SCHEMA, rows).toArrow()
    )
    result = to_dicts(
        queries.embedding_near_duplicates(spark, corpus_dir).orderBy("vec_id")
    )
    assert [row["n_links"] for row in result] == expected_links.tolist()
    assert expected_links.sum() >= 80


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    data = rng.normal(size=(2000, 16)) * np.linspace(0.1, 2, 16)
    rotation = learn_rotation(data, rng)

    def quantisation_error(projected):
        return ((np.sign(projected) - projected) ** 2).sum()

    np.testing.assert_allclose(rotation @ rotation.T, np.eye(16), atol=1e-9)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert (
        quantisation_error(data @ rotation)
        < quantisation_error(data @ random_rotation)
        < quantisation_error(data)
    )
    unit_vectors = unit_rows(data + 1)
    keys = fit_quantizer(unit_vectors, unit_vectors, 0.98, 0.99, 8).keys(unit_vectors)
    assert all(
        abs((keys >> bit & 1).mean(axis=0) - 0.5).max() < 0.08 for bit in range(8)
    )
