"""Tests for weighted MinHash fingerprints against exact generalised Jaccard similarity."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartspark.llm import fingerprints, queries
from chartspark.llm.fingerprints import (
    SAMPLES,
    WeightedSampler,
    fingerprint_of_weights,
    fingerprint_texts,
    fingerprint_similarity,
)
from chartspark.llm.words import mix64
from tests.llm.support import EDGE_CASE_DOCS, documents, prose, words
from tests.support import (
    assert_rows_equal,
    to_dicts,
    get_executed_plan,
    make_df,
    read_stored_rows,
)

EMPTY_FINGERPRINT = "0000" * SAMPLES


def weighted_jaccard(left, right):
    pairs = [
        (left.get(term, 0), right.get(term, 0)) for term in left.keys() | right.keys()
    ]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def agreement(left, right):
    return np.mean(
        [left[i : i + 4] == right[i : i + 4] for i in range(0, len(left), 4)]
    )


def sample_fingerprint(sampler, weights):
    return sampler(
        [(mix64(np.array(list(weights)) + 1), np.array([*weights.values()], float))]
    )[0]


def make_weighted_pair(size, scale, overlap, seed=0):
    rng = random.Random(seed)
    base = {term: scale * rng.lognormvariate(0, 1.5) for term in range(size)}
    terms = (term if rng.random() < overlap else size + term for term in base)
    return base, {
        term: weight * rng.uniform(0.3, 2) for term, weight in zip(terms, base.values())
    }


@pytest.mark.parametrize(
    "pair",
    [
        ({1: 1}, {1: 4}),
        ({1: 0.001, 2: 0.003}, {1: 0.003, 2: 0.001}),
        ({1: 1, 2: 1}, {2: 1, 3: 1}),
        make_weighted_pair(50, 1e-80, 1),
        make_weighted_pair(50, 1e80, 0.5),
        make_weighted_pair(1500, 3, 0.8),
        make_weighted_pair(200, 1, 0),
    ],
)
def test_sample_agreement_estimates_generalised_jaccard_similarity(pair):
    sampler = WeightedSampler(8192)
    exact = weighted_jaccard(*pair)
    std_error = math.sqrt(exact * (1 - exact) / 8192)
    estimate = agreement(*(sample_fingerprint(sampler, weights) for weights in pair))
    assert estimate == pytest.approx(exact, abs=4 * std_error + 0.001)


def test_estimate_variance_matches_independent_sampling():
    sampler, z_scores = WeightedSampler(), []
    for seed in range(300):
        pair = make_weighted_pair(60, 2, 0.8, seed)
        pair = [
            {term + 1000 * seed: weight for term, weight in weights.items()}
            for weights in pair
        ]
        exact = weighted_jaccard(*pair)
        estimate = agreement(
            *(sample_fingerprint(sampler, weights) for weights in pair)
        )
        z_scores.append((estimate - exact) / math.sqrt(exact * (1 - exact) / SAMPLES))
    assert abs(np.mean(z_scores)) < 0.2
    assert np.std(z_scores) == pytest.approx(1, abs=0.15)


def test_fingerprint_is_invariant_to_pruning_and_term_order(monkeypatch):
    weights = {term: max(term % 8 - 4, 1) for term in range(3000)}
    sampler = WeightedSampler()
    pruned = sample_fingerprint(sampler, weights)
    monkeypatch.setattr(sampler, "_race_singles", sampler._race)
    monkeypatch.setattr(fingerprints, "_TERMS_AT_ONCE", 100)
    assert sample_fingerprint(sampler, dict(reversed(weights.items()))) == pruned
    assert sample_fingerprint(WeightedSampler(seed=1), weights) != pruned


@pytest.mark.parametrize("width", [1, 5])
def test_text_similarity_approximates_weighted_jaccard_of_shingle_counts(spark, width):
    base = words(1, 3000)
    texts = [
        base,
        base + base,
        base[:2400] + words(2, 600),
        base[:1500],
        words(3, 3000),
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    fingerprints_df = fingerprint_texts(
        documents(spark, rows), shingle_words=width, samples=1024
    )
    base_fingerprint = fingerprints_df.filter("doc_id = 0").first().fingerprint
    actual = dict(
        fingerprints_df.select(
            "doc_id",
            fingerprint_similarity(F.col("fingerprint"), F.lit(base_fingerprint)),
        ).collect()
    )
    counts = [Counter(zip(*(text[shift:] for shift in range(width)))) for text in texts]
    exact = {
        doc_id: weighted_jaccard(counts[0], other)
        for doc_id, other in enumerate(counts)
    }
    assert actual == pytest.approx(exact, abs=0.06)
    assert actual[0] == 1


def test_edge_case_rows_get_consistent_fingerprints(spark):
    long_text = EDGE_CASE_DOCS[5][1]
    rows = [*EDGE_CASE_DOCS, (1, "WORD!"), (2, f"{long_text} {'end ' * 70_000}")]
    rows += [(3, "今天下雨"), (4, "今天下雪")]
    result = to_dicts(fingerprint_texts(documents(spark, rows)))
    by_text = {row["text"]: row["fingerprint"] for row in result}
    assert len(result) == len(rows)
    assert all(row["fingerprint"] == by_text[row["text"]] for row in result)
    assert {
        text
        for text, fingerprint in by_text.items()
        if fingerprint == EMPTY_FINGERPRINT
    } == {None, "", rows[2][1]}
    assert by_text["word"] == by_text["WORD!"]
    assert agreement(by_text[long_text], by_text[rows[-3][1]]) == pytest.approx(
        0.5, abs=0.15
    )
    assert agreement(by_text["今天下雨"], by_text["今天下雪"]) == pytest.approx(
        0.6, abs=0.15
    )


def test_weight_map_fingerprint_ignores_invalid_weights(spark):
    invalid_entries = [
        ("c", None),
        ("d", 0.0),
        ("e", -1.0),
        ("f", math.nan),
        ("g", math.inf),
    ]
    weight_maps = [
        [("a", 0.5), ("b", 2.0)],
        [("b", 2.0), *invalid_entries, ("a", 0.5)],
        [("b", 1.0)],
        [],
        None,
    ]
    weights_df = make_df(
        spark, "id long, weights map<string, double>", enumerate(weight_maps)
    )
    fingerprints_df = weights_df.select(
        "id", fingerprint_of_weights(F.col("weights"), 1024)
    )
    actual = dict(fingerprints_df.collect())
    assert actual[0] == actual[1]
    assert agreement(actual[0], actual[2]) == pytest.approx(0.4, abs=0.06)
    assert actual[3] == actual[4] == "0000" * 1024


def test_similarity_is_null_when_either_fingerprint_is_null(spark):
    pairs = make_df(
        spark,
        "a string, b string",
        [
            (None, EMPTY_FINGERPRINT),
            (EMPTY_FINGERPRINT, None),
            (EMPTY_FINGERPRINT, EMPTY_FINGERPRINT),
        ],
    )
    assert_rows_equal(
        pairs.select(fingerprint_similarity(F.col("a"), F.col("b"))),
        [(None,), (None,), (1.0,)],
    )


def test_overwrites_existing_fingerprint_column_without_shuffle(spark):
    docs = make_df(spark, "text string, fingerprint int, row int", [(prose(1), 1, 2)])
    fingerprints_df = fingerprint_texts(docs)
    assert_rows_equal(
        fingerprints_df.select(F.length("fingerprint"), "row"), [(4 * SAMPLES, 2)]
    )
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    assert fingerprint_texts(docs.limit(0)).isEmpty()


def test_query_fingerprints_match_for_duplicates_and_differ_for_distinct_texts(
    spark, sample_dir
):
    by_doc_id = dict(queries.document_fingerprints(spark, sample_dir).collect())
    pairs = {
        (row["text"], by_doc_id[row["doc_id"]])
        for row in read_stored_rows(sample_dir, "documents")
    }
    distinct_texts, distinct_fingerprints = map(set, zip(*pairs))
    assert len(by_doc_id) > len(pairs) == len(distinct_texts)
    assert len(distinct_fingerprints) > 0.97 * len(distinct_texts)
