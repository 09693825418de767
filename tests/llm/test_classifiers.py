"""Tests for the quality and toxicity classifiers: held-out accuracy and score invariance."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartspark.llm import quality, queries, toxicity
from chartspark.llm.frames import sample_labelled_examples
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    insulting,
    junk,
    make_labelled_corpus,
    prose,
    write_corpus,
)
from tests.support import (
    assert_rows_equal,
    to_multiset,
    to_dicts,
    make_df,
    settings,
    read_stored_rows,
)

EXAMPLES_SCHEMA = "doc_id long, label int, text string"
CLASSIFIERS = {
    "quality": (queries.quality_ranking, 3, 1),
    "toxic": (queries.toxicity_scores, 5, 0),
}


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(spark, tmp_path, label):
    query, num_folds, fold = CLASSIFIERS[label]
    tables = make_labelled_corpus()
    true_labels = tables["labels"][label].to_pylist()
    held_out = [
        zlib.crc32(str(n).encode()) % num_folds == fold for n in range(len(true_labels))
    ]
    flipped_labels = [
        1 - value if is_held_out else value
        for value, is_held_out in zip(true_labels, held_out)
    ]
    baseline = (
        query(spark, write_corpus(tmp_path / "honest", **tables))
        .toArrow()
        .sort_by("doc_id")
    )
    assert baseline["held_out"].to_pylist() == held_out
    assert np.mean((baseline["predicted"].to_numpy() == true_labels)[held_out]) >= 0.98

    tables["labels"] = pa.table(
        {"doc_id": range(len(flipped_labels)), label: flipped_labels}
    )
    assert_rows_equal(
        query(spark, write_corpus(tmp_path / "lying", **tables)), baseline
    )


@pytest.mark.parametrize("label", CLASSIFIERS)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, label):
    true_labels = {
        row["doc_id"]: row[label] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = to_dicts(CLASSIFIERS[label][0](spark, sample_dir))
    assert len(rows) == len(read_stored_rows(sample_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        >= 0.95
    )


def test_training_sample_is_capped_per_class_despite_duplicate_ids(spark):
    docs = documents(
        spark, [(n % 50, f"text {n}") for n in range(200)] + [(None, "no id")]
    )
    label_rows = [(n, int(n < 3)) for n in range(90)] + [
        (0, 0),
        (7, None),
        (8, 5),
        (None, 1),
    ]
    examples = sample_labelled_examples(
        docs, make_df(spark, "doc_id long, label int", label_rows), per_class=10
    )
    assert to_multiset(examples, "label") == {(0,): 10, (1,): 3}


def test_ranker_learns_ordering_from_pairwise_preferences(spark):
    def make_partly_uppercase_text(doc_id):
        tokens = prose(doc_id).split()
        return " ".join(
            w.upper() if i % 4 < doc_id % 4 else w for i, w in enumerate(tokens)
        )

    docs = documents(spark, [(n, make_partly_uppercase_text(n)) for n in range(240)])
    pairs = [(n, n + 1) for n in range(160) if n % 4 < 3] + [
        (None, 1),
        (999, 2),
        (0, 1),
    ]
    ranker = quality.fit_ranker(
        docs, make_df(spark, "winner_id long, loser_id long", pairs)
    )
    held_out_df = docs.filter("doc_id >= 160")
    calibrated = quality.calibrate(ranker, held_out_df, 0.25)
    scored_rows = to_dicts(
        quality.score_quality(held_out_df, calibrated).orderBy("strength")
    )
    assert [row["doc_id"] % 4 for row in scored_rows] == [
        n for n in (3, 2, 1, 0) for _ in range(20)
    ]
    assert [row["kept"] for row in scored_rows] == [False] * 20 + [True] * 60


def test_fitted_weights_minimise_logistic_loss():
    differences = np.random.default_rng(0).normal(0.3, 1, (500, 4))
    weights = quality._fit_logistic(differences, ridge=1e-9)
    gradient = differences.T @ (1 / (1 + np.exp(differences @ weights)))
    np.testing.assert_allclose(gradient, 0, atol=1e-4)


@pytest.fixture(scope="module")
def ranker(spark):
    rows = [(n, n % 2, prose(n) if n % 2 else junk(n)) for n in range(60)]
    examples = make_df(spark, EXAMPLES_SCHEMA, rows)
    model = quality.fit_ranker(examples, quality.preferences_from_labels(examples))
    return quality.calibrate(model, examples)


def test_keeps_all_documents_in_clean_corpus(spark, ranker):
    clean_df = documents(spark, [(n, prose(n, 40 + n)) for n in range(100, 160)])
    assert to_multiset(quality.score_quality(clean_df, ranker), "kept") == {(True,): 60}


def test_rejects_junk_independently_of_other_rows(spark, ranker):
    junk_rows = [(1, junk(100))] * 20
    junk_only_df = quality.score_quality(documents(spark, junk_rows), ranker)
    mixed_df = quality.score_quality(
        documents(spark, [*junk_rows, (2, prose(2)), (3, None), (3, "")]), ranker
    )
    assert to_multiset(junk_only_df, "kept") == {(False,): 20}
    assert_rows_equal(mixed_df.filter("doc_id = 1"), junk_only_df)
    assert list(
        to_multiset(mixed_df.filter("doc_id = 3 AND score = 0 AND NOT kept")).values()
    ) == [2]


def test_strengths_match_reference_bradley_terry_fit(spark):
    texts = [prose(n) if n % 2 else junk(n) for n in range(30)]
    pairs = [(winner, loser) for winner in range(1, 30, 2) for loser in range(0, 30, 2)]
    features = np.array([quality.QualityFeatureExtractor()(text) for text in texts])
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    scales = np.sqrt((differences**2).mean(axis=0)) + 0.01
    weights = np.zeros(features.shape[1])
    for _ in range(5000):
        residuals = 1 / (1 + np.exp(differences / scales @ weights))
        weights += 0.2 * (
            residuals @ (differences / scales) / len(pairs) - 0.05 * weights
        )

    docs = documents(spark, enumerate(texts))
    pairs_schema = "winner_id long, loser_id long"
    model = quality.fit_ranker(docs, make_df(spark, pairs_schema, pairs), ridge=0.05)
    actual = [
        row["strength"]
        for row in to_dicts(quality.score_quality(docs, model).orderBy("doc_id"))
    ]
    np.testing.assert_allclose(actual, features @ (weights / scales), rtol=1e-6)


def test_ranker_uses_all_pairs_in_large_preference_set(spark):
    texts = [prose(n, 30) if n % 2 else junk(n) for n in range(700)]
    features = np.array(list(map(quality.QualityFeatureExtractor(), texts)))
    differences = (features[1::2, None] - features[None, ::2]).reshape(350 * 350, -1)
    winners = spark.range(1, 700, 2, 2)
    losers = spark.range(0, 700, 2, 1)
    pairs = winners.crossJoin(losers).toDF("winner_id", "loser_id")
    model = quality.fit_ranker(documents(spark, enumerate(texts)), pairs)
    np.testing.assert_allclose(
        model.weights, quality._fit_logistic(differences, 1e-3), atol=1e-7
    )


@pytest.mark.parametrize("poor_below", [-1, 60, 200])
def test_finds_optimal_threshold_across_range_partitions(spark, poor_below):
    rng = np.random.default_rng(0)
    strengths = rng.integers(0, 150, 1000).astype(float)
    labels = ((strengths >= poor_below) ^ (rng.random(1000) < 0.3)).astype(int)
    threshold = min(
        np.unique(strengths),
        key=lambda candidate: np.sum((strengths >= candidate) != labels),
    )
    labelled_df = make_df(
        spark, "strength double, label int", zip(strengths.tolist(), labels.tolist())
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert quality._find_threshold_quantile(labelled_df) == np.mean(
            strengths < threshold
        )


@pytest.mark.parametrize("share", [0, 0.3, 0.75, 1])
def test_quantiles_are_exact_with_ties_and_outliers(spark, share):
    values = sorted(
        [*np.random.default_rng(0).normal(size=600).tolist(), *[0.25] * 398, 1e6, -1e5]
    )
    values_df = make_df(spark, "value double", [(value,) for value in [*values, None]])
    assert (
        quality.exact_quantile(values_df, share)
        == values[min(round(share * 1000), 999)]
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    def make_text(doc_id):
        # In this synthetic corpus, "sour plum" is toxic; the reversed bigram and each word alone are not.
        phrase = " ".join(("sour", "plum") if doc_id % 4 == 0 else ("plum", "sour"))
        body = insulting(doc_id) if doc_id % 8 == 0 else prose(doc_id)
        return f"{body} {phrase} {prose(-doc_id - 1, 9)}"

    rows = [(n, int(n % 4 == 0), make_text(n)) for n in range(320)]
    return toxicity.fit_toxicity(
        make_df(spark, EXAMPLES_SCHEMA, rows + [(0, 1, rows[0][2])] * 160)
    )


def test_both_language_models_are_normalised_for_any_context(toxicity_model):
    word_ids = np.arange(len(toxicity_model.words))
    bigram_contexts = np.flatnonzero((toxicity_model.backoff < 1).any(axis=1))
    assert len(bigram_contexts)
    for context in (-1, 50, *bigram_contexts):
        probabilities = toxicity_model.probabilities(
            np.full_like(word_ids, context), word_ids
        )
        assert probabilities.min() > 0
        # The model is stored in single precision.
        np.testing.assert_allclose(probabilities.sum(axis=0, dtype=float), 1, rtol=1e-6)


def reference_kneser_ney(examples, label):
    """Fit a dict-based Kneser-Ney model for one class and return its mean log-likelihood scorer."""

    def tokenize(text):
        return ["#", "#", *re.findall(r"\w+", text.lower()), "#"]

    def stem(word):
        return word[:5], len(word) > 5

    def estimate_toxic_rate(ordinary, toxic, prior):
        total = ordinary + toxic
        rates = [n * prior / (n * prior + 1 - prior) for n in (20, 0.05)]
        log_ratios = (
            np.log([r / prior, (1 - r) / (1 - prior)]) @ [toxic, ordinary]
            for r in rates
        )
        weight = (1 + math.tanh((max(log_ratios) - 9) / 2)) / 2 * total / (total + 1)
        return (weight * toxic + (1 - weight) * total * prior) / total

    bigrams, words, stems = (defaultdict(lambda: np.zeros(2)) for _ in range(3))
    trigrams = {
        (y, *g)
        for _, y, text in examples
        for g in zip(*(tokenize(text)[n:] for n in range(3)))
    }
    for trigram_label, _, context, word in trigrams:
        bigrams[context, word][trigram_label] += 1
    base_rate = np.mean([ngram[0] for ngram in trigrams])
    for (_, word), counts in bigrams.items():
        words[word] += counts / counts.sum()
        stems[stem(word)] += counts / counts.sum()
    toxic_rates = {
        w: estimate_toxic_rate(
            *words[w], estimate_toxic_rate(*stems[stem(w)], base_rate)
        )
        for w in words
    }
    toxic_rates |= {
        bigram: estimate_toxic_rate(*counts, toxic_rates[bigram[1]])
        for bigram, counts in bigrams.items()
    }
    class_rates = {
        ngram: rate if label else 1 - rate for ngram, rate in toxic_rates.items()
    }
    unigrams, discounted, backoff_mass, totals = (Counter() for _ in range(4))
    for word, counts in words.items():
        oov_mass = 0.375 * class_rates[word]
        unigrams.update(
            {
                word: (counts.sum() - 0.75) * class_rates[word],
                stem(word): oov_mass,
                None: oov_mass,
            }
        )
    for bigram, counts in bigrams.items():
        discounted[bigram] = (counts.sum() - 0.75) * class_rates[bigram]
        backoff_mass[bigram[0]] += 0.75 * class_rates[bigram]
        totals[bigram[0]] += counts.sum() * class_rates[bigram]

    def probability(context, word):
        unigram_prob = (
            unigrams[word] or unigrams[stem(word)] or unigrams[None]
        ) / unigrams.total()
        return (
            discounted[context, word] + backoff_mass.get(context, 1) * unigram_prob
        ) / totals.get(context, 1)

    return lambda text: np.log(
        [*map(probability, tokenize(text)[1:], tokenize(text)[2:])]
    ).mean()


def test_log_likelihoods_match_reference_implementation(spark):
    rows = [(n, int(n < 20), insulting(n) if n < 20 else prose(n)) for n in range(70)]
    texts = [insulting(0), insulting(100), prose(101), "unheard grumblefishes", ""]
    model = toxicity.fit_toxicity(make_df(spark, EXAMPLES_SCHEMA, rows))
    scored_df = toxicity.score_toxicity(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    for label, column in enumerate(("ordinary_loglik", "toxic_loglik")):
        expected = list(map(reference_kneser_ney(rows, label), texts))
        assert [row[column] for row in to_dicts(scored_df)] == pytest.approx(expected)


def test_toxicity_depends_on_word_order_not_length(spark, toxicity_model):
    toxic_rows = [
        (1, f"{prose(1, 30)} Sour plum!"),
        (2, insulting(902, 20)),
        (3, insulting(903, 9000)),
    ]
    clean_rows = [(4, f"{prose(1, 30)} Plum, sour."), (5, prose(0)), *EDGE_CASE_DOCS]
    scored_df = toxicity.score_toxicity(
        documents(spark, toxic_rows + clean_rows), toxicity_model
    )
    assert_rows_equal(
        scored_df.filter("toxic").select("doc_id"), [row[:1] for row in toxic_rows]
    )
    assert scored_df.filter(F.col("score").between(0, 1)).count() == len(
        toxic_rows + clean_rows
    )


def test_toxicity_generalises_from_rare_to_unseen_forms_of_a_stem(spark):
    def make_toxic_text(seed):
        suffixes = (f"{seed}x{variant}" for variant in range(3))
        return " ".join(f"{prose(suffix, 40)} frobnik{suffix}" for suffix in suffixes)

    rows = [
        (n, int(n < 8), make_toxic_text(n) if n < 8 else prose(n)) for n in range(100)
    ]
    model = toxicity.fit_toxicity(make_df(spark, EXAMPLES_SCHEMA, rows))
    docs = documents(
        spark,
        [(1, make_toxic_text(500)), (2, prose(500)), (3, f"{prose(501, 9)} frobn")],
    )
    assert_rows_equal(
        toxicity.score_toxicity(docs, model).filter("toxic").select("doc_id"), [(1,)]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_models_trained_on_single_class_reject_no_documents(spark, label):
    examples = make_df(
        spark, EXAMPLES_SCHEMA, [(n, label, insulting(n)) for n in range(9)]
    )
    model = toxicity.fit_toxicity(examples)
    assert toxicity.score_toxicity(examples, model).filter("toxic").isEmpty()
    ranker = quality.fit_ranker(examples, quality.preferences_from_labels(examples))
    assert to_multiset(
        quality.score_quality(examples, quality.calibrate(ranker, examples)), "kept"
    ) == {(True,): 9}
