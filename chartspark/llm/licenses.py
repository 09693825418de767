"""Detect license notices by conditional compression and verify them by word-level alignment.

A prefilter with no false negatives selects blocks that contain enough of a template's words to
match it. Each block is compressed with each candidate template as a raw zstandard dictionary: the
more bytes a template saves, the more it overlaps the block. The templates with the largest savings
are then aligned with the block word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import cached_property, lru_cache, partial
from itertools import combinations_with_replacement, islice
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.license_templates import (
    LICENSE_WORDS,
    NEGATIONS,
    TEMPLATES,
    Template,
)
from chartspark.llm.tasks import map_texts

_NOTICES_SCHEMA = """array<struct<
    license_id: string, start: int, end: int, wording: string, saved_bytes: int,
    similarity: double, missing: array<string>, added: array<string>>>"""
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_IDENTIFIER = r"[a-z0-9]+(?:[.-][a-z0-9]+)*\+?"
_TAG = re.compile(
    rf"""(?: (?P<spdx> spdx-licen[sc]e-identifier ) | \b licen[sc]e ) : [ \t(]*
    (?P<terms> {_IDENTIFIER} (?: [ \t)]+ (?: and | or | with ) [ \t(]+ {_IDENTIFIER} )* )""",
    re.IGNORECASE | re.VERBOSE,
)
_TAG_TERM = re.compile(
    rf"(?:\b(?:and|or|(with))[ \t(]+)?({_IDENTIFIER})", re.IGNORECASE
)
_VERSION_RANGE = re.compile(r"(?:-only|-or-later|\+)\Z", re.IGNORECASE)
_NEGATION = (
    r"(?:\b(?:not|never|no\s+longer|neither|nor|cannot|formerly|previously)|n['’]t)\b"
)
# A negation's scope continues past a comma-delimited aside but stops at the end of its clause.
_NEGATED_CLAUSE = re.compile(
    rf"{_NEGATION}(?:,[^,.]*,)?(?:(?!\b(?:and|but|only)\b|\n\W*\n|\s-\s)[^,.;:!?()–—])*\Z",
    re.IGNORECASE,
)
_DIRECT_NEGATION = re.compile(rf"{_NEGATION}[^\w,.;:!?]*\Z", re.IGNORECASE)
_MAX_CLAUSE_CHARS = 400
# Faster levels compress short blocks so inconsistently that a three-word template may save nothing.
_COMPRESSION_LEVEL = 19
_TOP_K_TEMPLATES = 3
_TAG_CACHE_SIZE = 256

Words = tuple[str, ...]


class _Alignment(NamedTuple):
    """The word span where a template matches a text, and the differences within that span."""

    license_id: str
    saved_bytes: int
    first: int
    last: int
    matched: int
    missing: list[str]
    added: list[str]

    @property
    def similarity(self) -> float:
        return self.matched / (self.matched + len(self.missing) + len(self.added))

    @property
    def merit(self) -> int:
        return self.matched - len(self.missing) - len(self.added)


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens")


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=raw, write_dict_id=False
    )


class _CompiledTemplate:
    """A template preprocessed for dictionary compression and word alignment."""

    def __init__(self, template: Template, min_similarity: float) -> None:
        self.license_id = template.license_id
        self._min_similarity = min_similarity
        self.words = tuple(map(_normalize_word, _WORD.findall(template.text)))
        keywords = (
            LICENSE_WORDS | NEGATIONS | set(_WORD.findall(template.license_id.lower()))
        )
        self._required = {
            word for word in self.words if word in keywords or not word.isalpha()
        }
        # A match spans at most `reach` words and omits at most `_spare` template words.
        self.reach = math.ceil(len(self.words) / min_similarity)
        self._spare = int(len(self.words) * (1 - min_similarity) + 1e-9)

    @property
    def cues(self) -> set[str]:
        """Anchor words, at least one of which is in every match. Length is a proxy for rarity."""
        candidates, count = (
            (self._required, 1) if self._required else (self.words, self._spare + 1)
        )
        return set(sorted(candidates, key=lambda word: (-len(word), word))[:count])

    @cached_property
    def compressor(self) -> zstandard.ZstdCompressor:
        return _build_compressor(_encode_words(self.words))

    def could_match(self, block: set[str]) -> bool:
        return (
            self._required <= block
            and sum(w not in block for w in self.words) <= self._spare
        )

    def align(self, words: Words, anchor: int, saved_bytes: int) -> _Alignment | None:
        """Return the best alignment that covers the word at index `anchor`.

        Returns None if the similarity is too low or the differences change the license.
        """
        offset = max(anchor - self.reach, 0)
        block, anchor = _get_context_window(words, anchor, self.reach), anchor - offset
        runs = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).get_matching_blocks()[:-1]
        spans = [
            (3 * matched - (end - start), matched, start, end)
            for i, j in combinations_with_replacement(range(len(runs)), 2)
            if (start := runs[i].b) <= anchor < (end := runs[j].b + runs[j].size)
            and (matched := sum(run.size for run in runs[i : j + 1]))
            and matched / (len(self.words) + end - start - matched)
            >= self._min_similarity
        ]
        if not spans:
            return None
        *_, start, end = max(spans)
        span_words = block[start:end]
        missing = []
        added = []
        opcodes = SequenceMatcher(
            None, self.words, span_words, autojunk=False
        ).get_opcodes()
        for op, i1, i2, j1, j2 in opcodes:
            if op != "equal":
                missing += self.words[i1:i2]
                added += span_words[j1:j2]
                # A number after a license name denotes a different license, such as MIT-0.
                if (
                    i1
                    and j1 < j2
                    and span_words[j1][0].isdigit()
                    and self.words[i1 - 1] in self._required
                ):
                    return None
        if self._required.intersection(missing) or (
            LICENSE_WORDS | NEGATIONS
        ).intersection(added):
            return None
        span, matched = (offset + start, offset + end - 1), len(span_words) - len(added)
        alignment = _Alignment(
            self.license_id, saved_bytes, *span, matched, missing, added
        )
        return alignment if alignment.similarity >= self._min_similarity else None


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], min_similarity: float) -> None:
        self._plain = _build_compressor()
        self._by_cue = defaultdict(list)
        for compiled in (
            _CompiledTemplate(template, min_similarity) for template in templates
        ):
            for anchor_word in compiled.cues:
                self._by_cue[anchor_word].append(compiled)
        self._tagged = lru_cache(_TAG_CACHE_SIZE)(self._tag_template)

    def __call__(self, text: str) -> list[tuple]:
        normalized = _normalize_word(text)
        notices = list(self._in_tags(text)) if "licens" in normalized else []
        if not self._by_cue.keys().isdisjoint(_WORD.findall(normalized)):
            masked_text = _TAG.sub(
                lambda tag: "." * len(tag[0]) if tag["spdx"] else tag[0], text
            )
            notices += self._in_prose(masked_text)
        return sorted(notices, key=lambda notice: notice[1])

    def _in_prose(self, text: str) -> Iterator[tuple]:
        spans = [match.span() for match in _WORD.finditer(text)]
        for match in self._winners(
            tuple(_normalize_word(text[start:end]) for start, end in spans)
        ):
            start, end = spans[match.first][0], spans[match.last][1]
            # A capitalized word starts a new sentence, e.g. after a heading with no period.
            negation = (
                _DIRECT_NEGATION
                if text[start : start + 2].istitle()
                else _NEGATED_CLAUSE
            )
            if not negation.search(text, max(start - _MAX_CLAUSE_CHARS, 0), start):
                diff_fields = match.similarity, match.missing, match.added
                yield match.license_id, start, end, text[
                    start:end
                ], match.saved_bytes, *diff_fields

    def _in_tags(self, text: str) -> Iterator[tuple]:
        for tag in _TAG.finditer(text):
            for term in _TAG_TERM.finditer(text, *tag.span("terms")):
                is_exception, name = term.groups()
                match = self._tagged(_VERSION_RANGE.sub("", name))
                if not is_exception and (match or tag["spdx"]):
                    license_id, saved_bytes = match[:2] if match else (name, 0)
                    yield license_id, *term.span(2), name, saved_bytes, 1.0, [], []

    def _tag_template(self, name: str) -> _Alignment | None:
        words = tuple(
            map(_normalize_word, _WORD.findall(f"SPDX-License-Identifier: {name}"))
        )
        return next(
            (match for match in self._winners(words) if match.merit == len(words)), None
        )

    def _winners(self, words: Words) -> Iterator[_Alignment]:
        covered_positions = set()
        for match in sorted(
            self._confirmed(words), key=lambda a: (-a.merit, -a.saved_bytes)
        ):
            if covered_positions.isdisjoint(
                positions := range(match.first, match.last + 1)
            ):
                covered_positions.update(positions)
                yield match

    def _confirmed(self, words: Words) -> Iterator[_Alignment]:
        match_ends = defaultdict(lambda: -1)
        for anchor, word in enumerate(words):
            if word in self._by_cue:
                candidates = [t for t in self._by_cue[word] if match_ends[t] < anchor]
                ranked = sorted(
                    self._savings(words, anchor, candidates), key=lambda pair: -pair[0]
                )
                aligned = (
                    (t, t.align(words, anchor, saved_bytes))
                    for saved_bytes, t in ranked
                )
                for template, match in islice(
                    (pair for pair in aligned if pair[1]), _TOP_K_TEMPLATES
                ):
                    match_ends[template] = match.last
                    yield match

    def _savings(
        self, words: Words, anchor: int, templates: list[_CompiledTemplate]
    ) -> list[tuple[int, _CompiledTemplate]]:
        contexts = {
            radius: set(_get_context_window(words, anchor, radius))
            for radius in {t.reach for t in templates}
        }
        if not (
            candidates := [t for t in templates if t.could_match(contexts[t.reach])]
        ):
            return []
        block = _encode_words(
            _get_context_window(words, anchor, max(t.reach for t in candidates))
        )
        baseline_size = len(self._plain.compress(block))
        return [
            (baseline_size - len(t.compressor.compress(block)), t) for t in candidates
        ]


def _get_context_window(words: Words, anchor: int, radius: int) -> Words:
    return words[max(anchor - radius, 0) : anchor + radius]


def _encode_words(words: Words) -> bytes:
    return f" {' '.join(words)} ".encode()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add `notices`: all verified license notices in the text, in order. Requires no shuffle.

    Each notice has a `license_id`, the matched `wording` with character offsets `start` and `end`,
    `saved_bytes`, the `missing` and `added` words relative to the template, and `similarity`, the
    fraction of all aligned words that match. Case, punctuation and line breaks are ignored. A
    notice is rejected if it is negated or has a different version or license name. Overlapping
    notices are resolved by most matched words minus differences, then by most bytes saved. A null
    or empty text has no notices.

    A tag such as `SPDX-License-Identifier: Apache-2.0 AND MIT` or `License: MIT` produces a notice
    for each identifier that exactly matches a template's. Unrecognized identifiers in an SPDX tag
    are reported verbatim, with zero `saved_bytes`.
    """
    make_scanner = partial(_LicenseScanner, tuple(templates), min_similarity)
    return unnest_columns(
        nest_columns(docs, notices=map_texts("text", _NOTICES_SCHEMA, make_scanner)),
        "notices",
    )
