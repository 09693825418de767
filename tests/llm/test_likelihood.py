"""Tests for lattice likelihoods against exhaustive segmentation, and for the word unigram baseline."""

import math
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartspark.llm import lattice, likelihood, queries
from chartspark.llm.lattice import END, Lattice, PieceTrie, Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    documents,
    prose,
    split_on_whitespace,
)
from tests.support import to_dicts, read_stored_rows

PIECES = [
    *SYLLABLES,
    *(f" {s}" for s in SYLLABLES),
    "kalo",
    " kalomi",
    "a",
    "k",
    " ",
    "xxx",
    "  ",
]
VOCABULARY = Vocabulary({piece.encode(): 1 + n % 7 for n, piece in enumerate(PIECES)})
WEIGHTS = dict(zip(VOCABULARY.pieces, VOCABULARY.log_weights))


def segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in WEIGHTS:
            yield from ([data[:end], *rest] for rest in segmentations(data[end:]))


def chance(pieces):
    return math.exp(sum(WEIGHTS[piece] for piece in pieces))


def reference_score(text):
    """Compute the log10 likelihood with the forward algorithm over the whole text, not per word."""
    data = "".join(f" {word}" for word in split_on_whitespace(text)).encode()
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start for start in range(max(end - 7, 0), end) if data[start:end] in WEIGHTS
        )
        terms = [forward[start] + WEIGHTS[data[start:end]] for start in starts]
        forward.append(
            terms[0] + math.log(sum(math.exp(term - terms[0]) for term in terms))
        )
    return (forward[-1] + WEIGHTS[END]) / math.log(10)


def reference_baseline(rows, is_training):
    tokenized_docs = [[*split_on_whitespace(text), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if is_training(row[0])
        for t in tokens
    )
    total = counts.total()
    for tokens in tokenized_docs:
        base_score = sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), total, base_score


def test_marginals_and_expected_counts_match_exhaustive_segmentation():
    encoded_words = [word.encode() for word in ("kalomi", "aka", "é漢", "xxxxxxx", "k")]
    word_counts = np.arange(1, len(encoded_words) + 2)
    full_lattice = Lattice(PieceTrie(VOCABULARY), [*encoded_words, END])
    expected = Counter({END: word_counts[-1]})
    for word, count, marginal in zip(
        encoded_words, word_counts, np.exp(full_lattice.log_marginals)
    ):
        paths = list(segmentations(b" " + word))
        assert marginal == pytest.approx(sum(map(chance, paths)), rel=1e-9, abs=0)
        for path in paths:
            for piece in path:
                expected[piece] += count * chance(path) / marginal
    assert full_lattice.expected_counts(word_counts) == pytest.approx(
        [expected[p] for p in VOCABULARY.pieces]
    )


@pytest.mark.parametrize("section_bytes", [3, 7, 64])
def test_chunked_word_results_match_full_lattice(monkeypatch, section_bytes):
    monkeypatch.setattr(lattice, "_SECTION_BYTES", section_bytes)
    encoded_words = [
        b"x" * 127,
        b"ka",
        END,
        prose(1).replace(" ", "").encode(),
        b"kalomi" * 11,
    ]
    trie = PieceTrie(VOCABULARY)
    word_counts = np.arange(1, 6)
    full_lattice = Lattice(trie, encoded_words)
    chunked_counts = lattice.expected_counts(trie, encoded_words, word_counts)
    assert lattice.log_marginals(trie, encoded_words) == pytest.approx(
        full_lattice.log_marginals
    )
    assert chunked_counts == pytest.approx(full_lattice.expected_counts(word_counts))


def test_peak_memory_per_input_byte_is_bounded_for_long_words():
    trie, peaks = PieceTrie(VOCABULARY), []
    for word in (b"kalo" * 5000, b"kalo" * 30_000):
        tracemalloc.start()
        lattice.log_marginals(trie, [word])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] - peaks[0] < 3 * 100_000


@pytest.mark.parametrize("max_common_words", [1, 200, 10**6])
def test_scores_match_reference_for_any_common_word_limit(spark, max_common_words):
    rows = [(n, prose(n)) for n in range(20)] + EDGE_CASE_DOCS
    scored_df = likelihood.score_documents(
        documents(spark, rows),
        VOCABULARY,
        F.col("doc_id") % 2 == 0,
        False,
        max_common_words,
    )
    baseline = reference_baseline(
        rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    expected = [
        (*stats, reference_score(text)) for stats, (_, text) in zip(baseline, rows)
    ]
    actual = [tuple(row.values()) for row in to_dicts(scored_df.drop("doc_id"))]
    np.testing.assert_allclose(
        *(sorted(results, key=lambda r: r[-1]) for results in (actual, expected))
    )


def test_adaptation_improves_held_out_likelihood(spark):
    docs = documents(spark, [(n, prose(n)) for n in range(40)])
    is_training = F.col("doc_id") >= 10
    unadapted_df, adapted_df = (
        likelihood.score_documents(docs, VOCABULARY, is_training, adapt).filter(
            ~is_training
        )
        for adapt in (False, True)
    )
    adapted_score, unadapted_score = adapted_df.agg(
        F.sum("score"), F.sum("unadapted_score")
    ).first()
    assert (
        adapted_score
        > unadapted_score
        == pytest.approx(unadapted_df.agg(F.sum("score")).first()[0])
    )


def test_bpe_vocabulary_is_normalised_and_covers_arbitrary_bytes():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary.from_sentencepiece(path)
    assert np.exp(vocabulary.log_weights).sum() == pytest.approx(1)
    common, rare, unprintable = Lattice(
        PieceTrie(vocabulary), [b"the", b"qzx", b"\0\1\2"]
    ).log_marginals
    assert 0 > common > rare > unprintable > -math.inf


def test_query_trains_on_four_of_five_folds(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    result = to_dicts(queries.lattice_likelihood(spark, sample_dir).orderBy("doc_id"))
    assert {row["doc_id"] for row in result if row["held_out"]} == held_out
    np.testing.assert_allclose(
        [
            [r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]]
            for r in result
        ],
        list(reference_baseline(rows, lambda doc_id: doc_id not in held_out)),
    )
    assert all(-math.inf < row["score"] < 0 for row in result)
