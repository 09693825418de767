"""Tests for term hashing against a reference regex tokenizer."""

import re

import numpy as np

from chartspark.llm.words import TermHasher
from tests.llm.support import prose


def test_words_map_one_to_one_to_hashes_regardless_of_position():
    hasher = TermHasher()
    texts = [prose(1, 50), prose(2, 30_000), "", " ,. ", "a", "ab-ba 🌙 漢字_1"]
    words = [word for text in texts for word in re.findall(r"[^\W_]+", text.lower())]
    hashes = np.concatenate([hasher(text) for text in texts]).tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    bits = np.unpackbits(np.unique(hashes).view("u1")).reshape(-1, 64)
    assert abs(bits.mean(axis=0) - 0.5).max() < 0.05


def test_hasher_normalizes_case_and_unicode():
    assert (
        TermHasher()("Straße, ﬁn; café").tolist()
        == TermHasher()("STRASSE fin CAFÉ").tolist()
    )
