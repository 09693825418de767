"""Whitespace tokenization and Unicode-aware term hashing for the text operators."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import numpy as np

# Odd constants with good bit dispersion, from the SplitMix64 generator.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)
_BETWEEN_WORDS, _IN_WORD, _OWN_WORD = range(3)


def tokenize_on_whitespace(text: str) -> list[bytes]:
    """Split text into UTF-8 tokens on ASCII whitespace, lowercasing only A-Z."""
    return text.encode().lower().split()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)


def powers(count: int, base: int = _HASH_BASE) -> np.ndarray:
    """Return the first `count` powers of `base` modulo 2**64, as polynomial hash weights."""
    return np.full(count, base, np.uint64).cumprod().view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer, which is bijective."""
    hashes = values.view(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return hashes.view(np.int64)


class CharacterClassifier:
    """Classifies arrays of code points, caching the result of `classify` for each code point."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._kind_of = classify
        self._kinds = np.full(sys.maxunicode + 1, -1, np.int8)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        classes = self._kinds.take(codes)
        if classes.min(initial=0) >= 0:
            return classes
        for code in np.unique(codes[classes < 0]):
            self._kinds[code] = self._kind_of(chr(code))
        return self._kinds.take(codes)


class TermHasher:
    """Hashes each alphanumeric token to 64 bits after NFKC normalization and case folding.

    With `split_unspaced`, each character in Chinese, Japanese, Thai or similar text is a token.
    """

    def __init__(self, split_unspaced: bool = False) -> None:
        def classify(char: str) -> int:
            if unicodedata.category(char)[0] not in "LMN":
                return _BETWEEN_WORDS
            is_standalone = split_unspaced and unicodedata.name(char, "").startswith(
                _UNSPACED_SCRIPTS
            )
            return _OWN_WORD if is_standalone else _IN_WORD

        self._kinds = CharacterClassifier(classify)
        self._rising = self._falling = powers(0)

    def __call__(self, text: str) -> np.ndarray:
        return self._hashes(*self._split(text))

    def with_stems(self, text: str, stem_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each token and of its first `stem_length` characters.

        Stem hashes of longer tokens are inverted so they differ from the same text as a full token.
        """
        prefix_hashes, starts, ends = self._split(text)
        stems = self._hashes(
            prefix_hashes, starts, np.minimum(ends, starts + stem_length)
        )
        return self._hashes(prefix_hashes, starts, ends), np.where(
            ends - starts > stem_length, ~stems, stems
        )

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the prefix hashes and each token's start (exclusive) and end (inclusive) index."""
        codes = code_points(f" {unicodedata.normalize('NFKC', text).casefold()} ")
        if len(codes) > len(self._rising):
            self._rising = powers(len(codes))
            self._falling = powers(len(codes), pow(_HASH_BASE, -1, 2**64))
        classes = self._kinds(codes)
        boundaries = np.flatnonzero(
            (classes[1:] != classes[:-1]) | (classes[1:] == _OWN_WORD)
        )
        starts, ends = (
            boundaries[classes.take(boundaries + offset) != _BETWEEN_WORDS]
            for offset in (1, 0)
        )
        return (codes * self._rising[: len(codes)]).cumsum(), starts, ends

    def _hashes(
        self, prefix_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return mix64(
            (prefix_hashes[ends] - prefix_hashes[starts]) * self._falling[starts]
        )
