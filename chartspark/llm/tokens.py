"""Encode text with a `tokenizers` file, serialising token ids as little-endian uint32."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4

# The regex that byte-level tokenizers use to split text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in byte-level vocabularies. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# With no special tokens defined, `tiktoken` would check for one at every character.
_PLACEHOLDER_SPECIAL_TOKENS = {"<|never used|>": 2**32 - 1}
_LONG_WHITESPACE_CHARS = 1 << 14


def ids_to_bytes(ids: Sequence[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class Encoder:
    """Encodes full texts without adding special tokens. Only the constructor reads the file.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids several times faster. Falls
    back to `tokenizers` for any other tokenizer, and for text containing an added token or a
    whitespace run too long for `tiktoken`'s regex engine.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(self._definition).to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = _get_mergeable_ranks(config)
        self._fast = self._general = None

    def __call__(self, text: str) -> bytes:
        chunks = (
            text[start : start + _LONG_WHITESPACE_CHARS]
            for start in range(0, len(text), _LONG_WHITESPACE_CHARS)
        )
        needs_fallback = any(token in text for token in self._added) or any(
            map(str.isspace, chunks)
        )
        if self._ranks and not needs_fallback:
            self._fast = self._fast or tiktoken.Encoding(
                "bytes",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=_PLACEHOLDER_SPECIAL_TOKENS,
            )
            return ids_to_bytes(self._fast.encode_to_numpy(text, disallowed_special=()))
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return ids_to_bytes(self._general.encode(text, add_special_tokens=False).ids)


def _get_mergeable_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        return None
    unsupported_options = map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(unsupported_options)
    ):
        return None
    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    byte_tokens = [chr(code_point) for code_point in (*_VISIBLE_BYTES, *byte_decoder)]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= set(byte_tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }
