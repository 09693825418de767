"""Binary codes for vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 25
_MAX_TABLES = 32
_CALIBRATION_PAIRS = 2048


@dataclass(frozen=True)
class Quantizer:
    """Encodes a unit vector as a binary code, split into one key of `bits` bits per hash table.

    Two vectors are a candidate pair if they share a key and the Hamming distance between their
    codes is at most `radius`.
    """

    mean: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int = 0

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = (unit_vectors - self.mean) @ self.projection > 0
        return signs.reshape(len(unit_vectors), -1, self.bits) @ (
            1 << np.arange(self.bits, dtype="i4")
        )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, without overflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def stack_unit_vectors(vectors: Sequence[np.ndarray], dim: int) -> np.ndarray:
    """Stack vectors into a matrix of L2-normalised rows with `dim` columns.

    Vectors of another length are zero-padded to a multiple of `dim`, and their chunks are averaged.
    """

    def resize(vector: np.ndarray) -> np.ndarray:
        if len(vector) == dim:
            return vector
        return (
            np.pad(vector, (0, -len(vector) % dim)).reshape(-1, dim).mean(0, np.float64)
        )

    return unit_rows(np.stack([resize(vector) for vector in vectors]))


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


def build_brute_force_quantizer(dim: int) -> Quantizer:
    """Build a quantizer that gives all vectors the same key, so every pair is compared."""
    return Quantizer(np.zeros(dim), np.zeros((dim, 1)), bits=1)


def fit_quantizer(
    unit_vectors: np.ndarray,
    hard_examples: np.ndarray,
    threshold: float,
    target_recall: float,
    max_bits: int,
) -> Quantizer:
    """Fit a quantizer on a sample, with enough tables for `target_recall` at cosine `threshold`.

    Each rotation is learned in its own random subspace. PCA would drop the sample's low-variance
    directions, which may be the only ones in which a small cluster varies.

    Recall is measured on synthetic pairs at exactly that cosine similarity; closer pairs are found
    more often. The target must be met separately for the sample and for `hard_examples`. Keys are
    shortened if 32 tables of `max_bits` are not enough.
    """
    rng = np.random.default_rng(0)
    mean = unit_vectors.mean(axis=0)
    centred = unit_vectors - mean
    trials = [
        _sample_pairs_at_cosine(threshold, vectors, noise_scale, rng)
        for vectors in (hard_examples, unit_vectors)
        for noise_scale in (1e-6, 1e6)
    ]
    projection = np.zeros((len(mean), 0))
    bit_diffs = np.zeros((len(trials), _CALIBRATION_PAIRS, 0), bool)
    for bits in range(max_bits, 0, -1):
        for num_tables in range(1, _MAX_TABLES + 1):
            while projection.shape[1] < bits * num_tables:
                subspace = np.linalg.qr(
                    rng.normal(size=(len(mean), _BITS_PER_ROTATION))
                )[0]
                axes = subspace @ learn_rotation(centred @ subspace, rng)
                new_diffs = [
                    ((a - mean) @ axes > 0) != ((b - mean) @ axes > 0)
                    for a, b in trials
                ]
                projection = np.hstack([projection, axes])
                bit_diffs = np.dstack([bit_diffs, new_diffs])
            key_diffs = bit_diffs[..., : bits * num_tables].reshape(
                len(trials), _CALIBRATION_PAIRS, num_tables, bits
            )
            if (~key_diffs.any(axis=3)).any(axis=2).mean(axis=1).min() >= target_recall:
                max_distance = int(key_diffs.sum(axis=(2, 3)).max())
                return Quantizer(
                    mean, projection[:, : bits * num_tables], bits, max_distance + 1
                )
    # The vectors are so tightly clustered that no code keeps neighbours in the same bucket.
    return build_brute_force_quantizer(len(mean))


def _sample_pairs_at_cosine(
    cosine: float,
    unit_vectors: np.ndarray,
    noise_scale: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a rotated copy at the given cosine similarity.

    The rotation is towards another sampled vector, or in a random direction if `noise_scale` is
    large.
    """
    anchors, targets = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _CALIBRATION_PAIRS))
    ]
    targets = targets + noise_scale * rng.normal(size=targets.shape)
    orthogonal = unit_rows(
        targets - (targets * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
