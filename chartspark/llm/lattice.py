"""Lattices of all segmentations of a word into subword pieces (Kudo, 2018)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import compress, count, pairwise

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

# End-of-text marker, used as both a piece and a word.
END = b""

# Longer words are processed individually, in sections of this many bytes.
_SECTION_BYTES = 1 << 12


class Vocabulary:
    """A unigram distribution over UTF-8 pieces, where a space marks the start of a word.

    `END` and any single bytes missing from `weights` are added at the minimum weight, so every text
    can be segmented. Weights are normalized to sum to one.
    """

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        required = [END, *(bytes([byte]) for byte in range(256))]
        weights = dict.fromkeys(required, min(weights.values())) | dict(weights)
        self.pieces = list(weights)
        self.log_weights = np.log(
            np.fromiter(weights.values(), float) / sum(weights.values())
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load the pieces and scores of a SentencePiece model.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that
        only rank its pieces, so each piece is weighted by the inverse of its rank (Zipf's law).
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        weights = Counter()
        for piece, weight in zip(map(model.id_to_piece, ids), np.exp(scores)):
            weights[piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()] += weight
        return cls(+weights)


class PieceTrie:
    """A vectorized trie that finds the pieces starting at each byte of a batch of words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.log_weights = vocabulary.log_weights
        self.longest = max(map(len, vocabulary.pieces))
        # A piece's node id equals its piece id. `END` has id 0 and is the root.
        nodes = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
        for piece in vocabulary.pieces:
            while (piece := piece[:-1]) not in nodes:
                nodes[piece] = len(nodes)
        self._steps = pd.Index(
            [nodes[p[:-1]] * 256 + p[-1] if p else -1 for p in nodes]
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and id of each piece matching at `starts`, bounded by `stops`."""
        edges, nodes = [], np.zeros(len(starts), np.int64)
        for length in count(1):
            nodes = self._steps.get_indexer(nodes * 256 + data[starts + length - 1])
            is_piece = (nodes >= 0) & (nodes < len(self.log_weights))
            edges.append(
                np.stack([starts[is_piece], starts[is_piece] + length, nodes[is_piece]])
            )
            is_active = (nodes >= 0) & (starts + length < stops)
            if not is_active.any():
                return np.concatenate(edges, axis=1)
            starts = starts[is_active]
            stops = stops[is_active]
            nodes = nodes[is_active]


class Lattice:
    """All segmentations of each word in `words`, summed by the forward algorithm in log space.

    The forward pass iterates over byte offsets within a word and is vectorized across words.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]) -> None:
        # Each word has one state for its leading space, one per byte and a final state.
        data = np.frombuffer(b"".join(b" %b " % word for word in words), np.uint8)
        n_states = np.fromiter(map(len, words), np.int64) + 2
        self._last = np.cumsum(n_states) - 1
        self._is_end = n_states == 2
        self._log_weights = trie.log_weights
        word_starts = self._last - n_states + 1
        word_idx = np.repeat(np.arange(len(words)), n_states)
        starts = np.flatnonzero(
            (np.arange(len(data)) < self._last[word_idx]) & ~self._is_end[word_idx]
        )
        edges = trie.matches(data, starts, self._last[word_idx[starts]])
        offsets = edges[0] - word_starts[word_idx[edges[0]]]
        edges = edges[
            :,
            np.argsort(
                offsets.astype(np.min_scalar_type(n_states.max())), kind="stable"
            ),
        ]
        self._columns = [
            edges[:, a:b] for a, b in pairwise([0, *np.bincount(offsets).cumsum()])
        ]

        self._forward = forward = np.full(len(data), -np.inf)
        forward[word_starts] = 0
        for start, end, piece in self._columns:
            forward[end] = np.logaddexp(
                forward[end], forward[start] + trie.log_weights[piece]
            )
        self.log_marginals = np.where(
            self._is_end, trie.log_weights[0], forward[self._last]
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by `word_counts`."""
        counts = np.zeros(len(self._log_weights))
        counts[0] = word_counts[self._is_end].sum()
        backward = np.full(len(self._forward), -np.inf)
        backward[self._last] = np.log(word_counts) - self.log_marginals
        for start, end, piece in reversed(self._columns):
            suffix_scores = backward[end] + self._log_weights[piece]
            np.logaddexp.at(backward, start, suffix_scores)
            np.add.at(counts, piece, np.exp(self._forward[start] + suffix_scores))
        return counts


class LongLattice:
    """The lattice of a single word of any length, held in memory one section at a time.

    Forward values for positions reached past a section's end carry over to the next section.
    """

    def __init__(self, trie: PieceTrie, word: bytes) -> None:
        self._trie = trie
        self._data = np.frombuffer(b" " + word, np.uint8)
        self._entries = {}
        carry = np.zeros(1)
        for offset in range(0, len(self._data), _SECTION_BYTES):
            self._entries[offset] = carry
            size, _, forward = self._section(offset)
            carry = np.array(forward[size:])
        self.log_marginal = carry[0]

    def expected_counts(self) -> np.ndarray:
        counts = np.zeros(len(self._trie.log_weights))
        carry = [-self.log_marginal]
        for offset in reversed(self._entries):
            size, (starts, ends, pieces), forward = self._section(offset)
            weights = self._trie.log_weights[pieces]
            backward = [-math.inf] * size + carry
            _propagate_log_sums(backward, ends[::-1], starts[::-1], weights[::-1])
            posteriors = np.exp(
                np.take(forward, starts) + weights + np.take(backward, ends)
            )
            np.add.at(counts, pieces, posteriors)
            carry = backward[: self._trie.longest]
        return counts

    def _section(self, offset: int) -> tuple[int, np.ndarray, list[float]]:
        """Return a section's size, edges and forward values, indexed relative to `offset`."""
        data = self._data[offset:]
        size = min(_SECTION_BYTES, len(data))
        edges = self._trie.matches(data, np.arange(size), np.full(size, len(data)))
        starts, ends, pieces = edges = edges[:, np.argsort(edges[0], kind="stable")]
        forward = self._entries[offset].tolist()
        forward += [-math.inf] * (size + self._trie.longest - len(forward))
        _propagate_log_sums(forward, starts, ends, self._trie.log_weights[pieces])
        return size, edges, forward


def _propagate_log_sums(sums: list[float], *edges: np.ndarray) -> None:
    """For each edge in order, apply `sums[target] += sums[source] * weight` in log space."""
    for source, target, weight in zip(*(column.tolist() for column in edges)):
        new, old = sums[source] + weight, sums[target]
        sums[target] = (new if new > old else old) + math.log1p(
            math.exp(-abs(new - old))
        )


def log_marginals(trie: PieceTrie, words: Sequence[bytes]) -> np.ndarray:
    """Return each word's log probability over all segmentations, for words of any length."""
    is_long = np.fromiter(map(len, words), np.int64) > _SECTION_BYTES
    marginals = np.empty(len(words))
    marginals[is_long] = [
        LongLattice(trie, word).log_marginal for word in compress(words, is_long)
    ]
    if not is_long.all():
        marginals[~is_long] = Lattice(
            trie, list(compress(words, ~is_long))
        ).log_marginals
    return marginals


def expected_counts(
    trie: PieceTrie, words: Sequence[bytes], word_counts: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count, weighted by `word_counts`, for words of any length."""
    is_long = np.fromiter(map(len, words), np.int64) > _SECTION_BYTES
    long_counts = (
        LongLattice(trie, word).expected_counts() for word in compress(words, is_long)
    )
    counts = sum(map(np.multiply, long_counts, word_counts[is_long]))
    if not is_long.all():
        counts += Lattice(trie, list(compress(words, ~is_long))).expected_counts(
            word_counts[~is_long]
        )
    return counts
