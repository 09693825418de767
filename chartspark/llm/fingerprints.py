"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010).

A fingerprint is a sequence of samples. Two documents match on a sample with probability equal to
their generalised Jaccard similarity: the sum of per-term minimum weights over the sum of per-term
maximum weights. A term's random draws depend only on its hash, so no shared table or shuffle is
needed. Each sample is stored as four hex digits, so distinct samples collide 1 in 65,536 times.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.tasks import to_numpy_array, map_text_lists
from chartspark.llm.words import TermHasher, mix64, powers

SAMPLES = 128

_DRAWS = 3
_TERMS_AT_ONCE = 1 << 14
_SAMPLE_BITS = 16

# Distinct 64-bit term hashes and their positive weights.
WeightedTerms = tuple[np.ndarray, np.ndarray]


class WeightedSampler:
    """Draws `samples` pairs of (term, quantized weight level) per document.

    For each sample, every term draws a step and a scale from Gamma(2, 1) and a uniform shift. These
    determine its key, and the minimum key is selected. All three are derived from exponential
    variates: the sum of two is Gamma(2, 1), and the ratio of either to the sum is uniform and
    independent of the sum. They are combined so that at weight one the key is the first variate.
    Most words in a text have weight one, and their minimum is found without per-term logarithms.
    """

    def __init__(self, samples: int = SAMPLES, seed: int = 0) -> None:
        multipliers = (
            mix64(powers(_DRAWS * (samples + 1)) + seed).reshape(_DRAWS, -1, 1) | 1
        )
        self._by_draw = multipliers[:, :1]
        self._by_sample = multipliers[:, 1:].astype(np.uint32)

    def __call__(self, docs: Sequence[WeightedTerms]) -> list[str]:
        """Return each document's fingerprint, reusing draws for shared (term, weight) pairs."""
        terms, weights = map(np.concatenate, zip(*docs))
        doc_indices = np.repeat(
            np.arange(len(docs)), [len(doc_terms) for doc_terms, _ in docs]
        )
        min_keys = np.full((self._by_sample.shape[1], len(docs)), np.inf)
        for mask, sample_fn in (
            (weights == 1, self._race_singles),
            (weights != 1, self._race),
        ):
            term_indices = np.flatnonzero(mask)
            for start in range(0, len(term_indices), _TERMS_AT_ONCE):
                batch = term_indices[start : start + _TERMS_AT_ONCE]
                batch_docs, doc_offsets = np.unique(
                    doc_indices[batch], return_index=True
                )
                batch_min_keys = sample_fn(terms[batch], weights[batch], doc_offsets)
                min_keys[:, batch_docs] = np.minimum(
                    min_keys[:, batch_docs], batch_min_keys
                )
        return [row.tobytes().hex() for row in min_keys.view(np.int64).T.astype(">u2")]

    def _race(
        self, terms: np.ndarray, weights: np.ndarray, doc_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the minimum tagged key per sample and document. Documents start at `doc_offsets`."""
        log_weights = np.log(weights)
        _, unique_idx, inverse_idx = np.unique(
            terms + log_weights.view(np.int64), True, True
        )
        bits = self._bits(terms[unique_idx], _DRAWS)
        exp1, exp2, exp3 = -np.log(_bits_to_uniform(bits))
        log_exp1 = np.log(exp1)
        step = exp3 + (np.log(exp1 + exp2) - log_exp1)
        levels = np.floor((exp3 + log_weights[unique_idx].astype(np.float32)) / step)
        keys = _tagged(
            log_exp1 - step * levels, bits[0] + levels.astype(np.int32).view("u4")
        )
        return np.minimum.reduceat(keys.take(inverse_idx, axis=1), doc_offsets, axis=1)

    def _race_singles(
        self, terms: np.ndarray, _: np.ndarray, doc_offsets: np.ndarray
    ) -> np.ndarray:
        bits = np.maximum.reduceat(self._bits(terms, 1)[0], doc_offsets, axis=1)
        return _tagged(np.log(-np.log(_bits_to_uniform(bits))), bits)

    def _bits(self, terms: np.ndarray, num_draws: int) -> np.ndarray:
        """Return 32 pseudorandom bits per draw, sample and term."""
        return (terms * self._by_draw[:num_draws] >> 32).astype(
            np.uint32
        ) * self._by_sample[:num_draws]


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the upper 23 of 32 bits to floats in the open interval (0, 1)."""
    return (bits >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24


def _tagged(keys: np.ndarray, pair_hashes: np.ndarray) -> np.ndarray:
    """Widen float32 keys to float64 and store a hash of the sampled pair in the unused low bits."""
    tags = (pair_hashes ^ pair_hashes >> _SAMPLE_BITS).astype(np.uint16)
    return (keys.astype(np.float64).view(np.int64) | tags).view(np.float64)


def fingerprint_texts(
    docs: DataFrame, shingle_words: int = 1, samples: int = SAMPLES, seed: int = 0
) -> DataFrame:
    """Add a `fingerprint` of the text's words or word shingles, weighted by term frequency.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. A text shorter than a shingle counts as one term. Texts with no words, including null
    and empty ones, get the all-zero fingerprint. Identical texts have identical fingerprints.
    """

    def build_fingerprinter() -> Callable[[list[str]], list[str]]:
        hasher = TermHasher(split_unspaced=True)
        sampler = WeightedSampler(samples, seed)

        def count_terms(text: str) -> WeightedTerms:
            terms = hasher(text)
            if (width := min(shingle_words, len(terms))) > 1:
                terms = mix64(sliding_window_view(terms, width) @ powers(width))
            return np.unique(terms, return_counts=True)

        return lambda texts: sampler([count_terms(text) for text in texts])

    return docs.withColumn(
        "fingerprint", map_text_lists("text", "string", build_fingerprinter)
    )


def fingerprint_of_weights(
    weights: Column, samples: int = SAMPLES, seed: int = 0
) -> Column:
    """Return the fingerprint of a map from terms to arbitrary weights, such as TF-IDF.

    Terms with null, non-finite or non-positive weights are ignored. A null map is treated as empty.
    """

    @F.arrow_udf("string")
    def compute_fingerprints(terms: pa.Array, values: pa.Array) -> pa.Array:
        docs = list(zip(to_numpy_array(terms), to_numpy_array(values)))
        return pa.array(docs and WeightedSampler(samples, seed)(docs), pa.string())

    valid_weights = F.map_filter(
        weights, lambda _, weight: (weight > 0) & (weight < float("inf"))
    )
    terms = F.transform(F.map_keys(valid_weights), lambda term: F.xxhash64(term))
    values = F.map_values(valid_weights).cast("array<double>")
    return compute_fingerprints(
        F.coalesce(terms, F.array()), F.coalesce(values, F.array())
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    left, right = (
        F.regexp_extract_all(column, F.lit("...."), 0) for column in (first, second)
    )
    mismatches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), True)
    return 1 - F.array_size(mismatches) / F.array_size(left)
