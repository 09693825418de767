"""Benchmark contamination detection using SimHash over item-sized sliding windows.

Words are runs of letters and digits, or single characters in scripts without spaces. They are
compared case-insensitively and weighted by their IDF in the benchmark. Items of similar length
share a window size, at least two thirds of their length for items of up to 2048 words. Every such
window of an item is indexed, so document windows can use a stride of several words and still match
one exactly wherever the item is copied. Multi-index hashing (Norouzi, Punjani and Fleet, 2012)
returns every indexed fingerprint within the Hamming radius, and each candidate is then verified
exactly against the whole item.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.tasks import (
    to_numpy_array,
    batch_by_weight,
    map_text_lists,
    map_texts,
    concat_ranges,
)
from chartspark.llm.words import TermHasher, powers
from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.workspace import new_intermediate_path, materialize, read_folders, save

logger = logging.getLogger(__name__)

_BLOCK_EDGES = (0, 22, 43, 64)
# Together these limits keep a window's total weight within 15 bits.
_MAX_WEIGHT, _MAX_WINDOW = 15, 2048
_EACH_LANE = 0x0001_0001_0001_0001
_WORDS_AT_ONCE = 1 << 11
_WINDOWS_AT_ONCE = 1 << 15
# Windows per indexed section of an item. An item's sections may be assigned to different blocks.
_SECTION_WINDOWS = 512


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: windows within `radius` bits are verified by weighted Jaccard similarity.

    With the defaults, an item of about 15 words still meets the threshold with one word changed.
    """

    radius: int = 8
    shingle_words: int = 3
    min_similarity: float = 0.6


class HammingIndex:
    """An index for finding all `fingerprints` within Hamming distance `radius` of a query.

    A match differs by at most a third of the radius in one of three bit blocks. Each fingerprint is
    indexed under all block values within that distance, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(_BLOCK_EDGES):
            flip_masks = self._flips(high - low, radius)
            mask = (1 << high - low) - 1
            keys = (
                ((fingerprints >> low & mask)[:, None] ^ flip_masks)
                .astype(np.int32)
                .ravel()
            )
            offsets = np.bincount(keys + 1, minlength=mask + 2).cumsum(dtype=np.int32)
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            # Most lookups miss; this bitmap detects empty buckets and fits in the CPU cache.
            occupancy = np.packbits(offsets[1:] > offsets[:-1], bitorder="little")
            self._tables.append((low, mask, occupancy, offsets, entries))

    @classmethod
    def entries_each(cls, radius: int) -> int:
        return sum(
            len(cls._flips(high - low, radius)) for low, high in pairwise(_BLOCK_EDGES)
        )

    @staticmethod
    def _flips(bits: int, radius: int) -> np.ndarray:
        flip_counts = range(radius // (len(_BLOCK_EDGES) - 1) + 1)
        bit_masks = [1 << bit for bit in range(bits)]
        return np.array(
            [sum(masks) for n in flip_counts for masks in combinations(bit_masks, n)]
        )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (distance, query index, entry index) for each hit, once per matching block."""
        for low, mask, occupancy, offsets, entries in self._tables:
            keys = queries >> low & mask
            query_idx = np.flatnonzero(
                (occupancy.take(keys >> 3) >> (keys.astype("u1") & 7) & 1) > 0
            )
            starts = offsets.take(keys := keys.take(query_idx))
            sizes = offsets.take(keys + 1) - starts
            query_idx, entry_idx = query_idx.repeat(sizes), entries.take(
                concat_ranges(starts, sizes)
            )
            differences = queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
            distances = np.bitwise_count(differences.view(np.uint64))
            if (in_radius := distances <= self._radius).any():
                yield from zip(
                    *(
                        column[in_radius].tolist()
                        for column in (distances, query_idx, entry_idx)
                    )
                )


def window_shape(item_words: int) -> tuple[int, int]:
    """Return a window size and stride such that any copy of the item contains a full window."""
    num_words = min(item_words, _MAX_WINDOW)
    num_words -= num_words % (1 << max(num_words.bit_length() - 3, 0))
    stride = math.ceil(num_words / 8)
    return num_words - stride + 1, stride


class Passage:
    """Prefix sums over weighted words, giving any window's SimHash with a single subtraction."""

    def __init__(self, words: np.ndarray, weights: np.ndarray) -> None:
        # Each word adds or subtracts its weight for every bit. Four 16-bit counters are packed
        # into one integer, and the carries between them cancel in the subtraction.
        bit_weights = (
            np.unpackbits(words.view(np.uint8))
            .astype(np.uint16)
            .view(np.int64)
            .reshape(-1, 16)
        )
        self._sums = np.zeros((len(words) + 1, 16), np.int64)
        bit_weights *= 2
        bit_weights -= _EACH_LANE
        bit_weights *= weights[:, None]
        bit_weights.cumsum(axis=0, out=self._sums[1:])

    def fingerprints(self, size: int, starts: np.ndarray) -> np.ndarray:
        counters = self._sums.take(starts + size, axis=0)
        counters -= self._sums.take(starts, axis=0)
        # This offset sets a counter's top bit if and only if the counter is positive.
        counters += 0x7FFF * _EACH_LANE
        return np.packbits(counters.view(np.int16) < 0).view(np.int64)


class _Matcher:
    """Matches texts against an index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        weights: pd.Series,
        max_weight: int,
        matching: MatchConfig,
    ) -> None:
        self._matching = matching
        self._terms = _terms()
        self._weighted = weights.index
        self._weights = np.append(weights.to_numpy(), max_weight).astype(np.int64)
        self._ids = items["item_id"].to_pylist()
        self._items = to_numpy_array(items["words"])
        self._shapes = sorted({window_shape(len(words)) for words in self._items})
        fingerprints, self._origins = [], []
        for item_idx, (words, sections) in enumerate(
            zip(self._items, items["sections"].to_pylist())
        ):
            size = window_shape(len(words))[0]
            for offset in sections:
                section = words[offset : offset + _SECTION_WINDOWS + size - 1]
                starts = np.arange(len(section) - size + 1)
                fingerprints.append(
                    Passage(section, self._weigh(section)).fingerprints(size, starts)
                )
                self._origins += [
                    (item_idx, offset + start) for start in starts.tolist()
                ]
        self._index = HammingIndex(np.concatenate(fingerprints), matching.radius)

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        docs = [self._terms(text) for text in texts]
        doc_offsets = np.cumsum([0, *map(len, docs)])
        candidates = defaultdict(set)
        matches = [[] for _ in docs]
        windows = self._windows(np.concatenate(docs), doc_offsets.tolist())
        for batch in batch_by_weight(
            windows, lambda group: len(group[0]), _WINDOWS_AT_ONCE
        ):
            starts, fingerprints = map(np.concatenate, zip(*batch))
            for _, window_idx, entry_idx in self._index.search(fingerprints):
                doc_idx = doc_offsets.searchsorted(starts[window_idx], "right") - 1
                item_idx, item_offset = self._origins[entry_idx]
                candidates[doc_idx, item_idx].add(
                    starts[window_idx] - doc_offsets[doc_idx] - item_offset
                )
        for (doc_idx, item_idx), starts in candidates.items():
            if match := self._verify(docs[doc_idx], item_idx, starts):
                matches[doc_idx].append((self._ids[item_idx], *match))
        return matches

    def _weigh(self, words: np.ndarray) -> np.ndarray:
        return self._weights.take(self._weighted.get_indexer(words))

    def _windows(
        self, words: np.ndarray, doc_offsets: list[int]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start offsets and fingerprints of all windows within document boundaries.

        Short documents are batched and long ones are split into sections to fit the CPU cache.
        """
        weights = self._weigh(words)
        max_size = self._shapes[-1][0]
        sections = (
            (start, min(start + _WORDS_AT_ONCE, doc_end), doc_end)
            for doc_start, doc_end in pairwise(doc_offsets)
            for start in range(doc_start, doc_end, _WORDS_AT_ONCE)
        )
        for batch in batch_by_weight(
            sections, lambda section: section[1] - section[0], _WORDS_AT_ONCE
        ):
            section_starts, section_ends, doc_ends = np.array(batch).T
            span = slice(
                section_starts[0], min(section_ends[-1] + max_size, doc_ends[-1])
            )
            passage = Passage(words[span], weights[span])
            for size, stride in self._shapes:
                counts = (
                    np.minimum(section_ends - 1, doc_ends - size) - section_starts
                ) // stride + 1
                starts = concat_ranges(section_starts, np.maximum(counts, 0), stride)
                yield starts, passage.fingerprints(size, starts - section_starts[0])

    def _verify(
        self, words: np.ndarray, item_idx: int, starts: set[int]
    ) -> tuple | None:
        """Return (start, end, similarity) of the best item-sized match near `starts`, if any.

        Counting every occurrence of a shared shingle gives a similarity upper bound for all windows
        in one pass. Exact similarity is computed only where the bound could improve the result.
        """
        size = len(self._items[item_idx])
        margin = window_shape(size)[1]
        length = min(size, len(words))
        first, last = np.clip(
            [min(starts) - margin, max(starts) + margin], 0, len(words) - length
        )
        width = min(self._matching.shingle_words, size)
        if (span := length - width + 1) < 1:
            return None
        item_weights = _sum_shingle_weights(
            *self._shingles(self._items[item_idx], width)
        )
        shingles, weights = self._shingles(words[first : last + length], width)
        prefix_sums = np.cumulative_sum(
            [weights * np.isin(shingles, list(item_weights)), weights],
            axis=1,
            include_initial=True,
        )
        overlap, window_totals = prefix_sums[:, span:] - prefix_sums[:, :-span]
        overlap = np.minimum(overlap, item_weights.total())
        pair_totals = window_totals + item_weights.total()
        upper_bounds = overlap / (pair_totals - overlap)
        best = None
        for i in np.argsort(-upper_bounds, kind="stable"):
            if upper_bounds[i] < self._matching.min_similarity or (
                best and upper_bounds[i] <= best[-1]
            ):
                break
            intersection = (
                item_weights
                & _sum_shingle_weights(shingles[i : i + span], weights[i : i + span])
            ).total()
            similarity = intersection / (pair_totals[i] - intersection)
            if similarity >= self._matching.min_similarity and (
                not best or similarity > best[-1]
            ):
                best = (first + i, first + i + length, similarity)
        return best

    def _shingles(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's hash and weight (the sum of its word weights)."""
        hashes = sliding_window_view(words, width) @ powers(width)
        return hashes, sliding_window_view(self._weigh(words), width).sum(axis=1)


def _terms() -> TermHasher:
    return TermHasher(split_unspaced=True)


def _compute_item_stats(terms: TermHasher, text: str) -> tuple[np.ndarray, int]:
    """Return an item's word hashes and window count."""
    words = terms(text)
    return words, len(words) - window_shape(len(words))[0] + 1


def _sum_shingle_weights(shingles: np.ndarray, weights: np.ndarray) -> Counter:
    totals = Counter()
    for shingle, weight in zip(shingles.tolist(), weights.tolist()):
        totals[shingle] += weight
    return totals


def unindexed_items(benchmark: DataFrame) -> DataFrame:
    """Return the benchmark rows that can never match because they contain no words."""
    return benchmark.where(F.size(map_texts("text", "array<long>", _terms)) == 0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_entries: int = 20_000_000,
) -> DataFrame:
    """Add `contaminated` and `matches`, the best window for each benchmark item found in the text.

    `benchmark` has `item_id` and `text`. A match has `item_id`, `first_word`, `end_word` and
    `similarity`. Copies that differ only in case, spacing or punctuation are always found; edited
    copies are found if a window stays within the radius. Items with identical words are
    deduplicated to their smallest id, and an item shorter than a shingle counts as one shingle.
    Only `unindexed_items`, including null and empty ones, can never match; their count is logged.

    The benchmark is sent to tasks in blocks of at most roughly `max_index_entries` index entries.
    Each additional block requires another scan of the texts, but only its hits are written.
    """
    df = _with_matches(docs, benchmark, matching, max_index_entries)

    def add_sort_key(match: Column) -> Column:
        return F.struct(
            match["item_id"].alias("id"), -match["similarity"], match.alias("match")
        )

    def is_best_match(entry: Column, index: Column) -> Column:
        return (index == 0) | ~entry["id"].eqNullSafe(F.get("ranked", index - 1)["id"])

    df = df.withColumn("ranked", F.sort_array(F.transform("matches", add_sort_key)))
    best_matches = F.filter("ranked", is_best_match)
    result_cols = {
        "contaminated": F.size("ranked") > 0,
        "matches": best_matches["match"],
    }
    return unnest_columns(df.withColumns(result_cols), *result_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_index_entries: int = 20_000_000,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no match, unchanged."""
    df = _with_matches(docs, benchmark, matching, max_index_entries)
    return unnest_columns(df.where(F.size("matches") == 0))


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, max_index_entries: int
) -> DataFrame:
    item_stats = map_texts(
        "text",
        "words array<long>, windows int",
        lambda: partial(_compute_item_stats, _terms()),
    )
    items = materialize(
        benchmark.select("item_id", item_stats.alias("item"))
        .groupBy("item.words", "item.windows")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("copies")),
        "items",
    )
    is_indexed = F.col("windows") > 0
    num_items, num_windows, num_unindexed = items.agg(
        F.count_if(is_indexed),
        F.sum("windows"),
        F.sum(F.when(~is_indexed, F.col("copies"))),
    ).first()
    if num_unindexed:
        logger.warning(
            "%d benchmark items have no word and cannot be found", num_unindexed
        )
    items = items.where(is_indexed)
    num_entries = (num_windows or 0) * HammingIndex.entries_each(matching.radius)
    num_blocks = max(math.ceil(num_entries / max_index_entries), 1)
    weights, max_weight = _compute_idf_weights(items, num_items)

    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<item_id: {id_type}, first_word: int, end_word: int, similarity: double>>"

    def search_block(block_id: int) -> Column:
        start = (
            F.pmod(F.hash("words").cast("long") + block_id, F.lit(num_blocks))
            * _SECTION_WINDOWS
        )
        sections = F.sequence(
            start, F.col("windows") - 1, F.lit(num_blocks * _SECTION_WINDOWS)
        )
        block = (
            items.where(start < F.col("windows"))
            .withColumn("sections", sections)
            .toArrow()
        )
        if not len(block):
            return F.array().cast(return_type)
        return map_text_lists(
            "text", return_type, partial(_Matcher, block, weights, max_weight, matching)
        )

    df = nest_columns(docs, matches=search_block(0))
    return (
        df
        if num_blocks == 1
        else _append_matches(df, docs, map(search_block, range(1, num_blocks)))
    )


def _append_matches(
    rows: DataFrame, docs: DataFrame, search_exprs: Iterable[Column]
) -> DataFrame:
    """Append more search results to `matches`, sequentially so each task holds only one index."""
    base_path = new_intermediate_path(docs.sparkSession, "hits")
    block_paths = []
    for block_id, search_expr in enumerate(search_exprs):
        hits = docs.select(
            F.sha2("text", 256).alias("digest"),
            F.explode_outer(search_expr).alias("hit"),
        )
        block_paths.append(f"{base_path}/block-{block_id}")
        schema = save(hits.dropna(), block_paths[-1]).schema
    hits = save(
        read_folders(docs.sparkSession, schema, block_paths).distinct(),
        f"{base_path}/all",
    )
    hits_by_digest = hits.groupBy("digest").agg(F.collect_list("hit").alias("hits"))
    return (
        rows.withColumn("digest", F.sha2("row.text", 256))
        .transform(lookup, broadcast_if_small(hits)(hits_by_digest), ["digest"])
        .select(
            "row", F.coalesce(F.concat("matches", "hits"), "matches").alias("matches")
        )
    )


def _compute_idf_weights(items: DataFrame, num_items: int) -> tuple[pd.Series, int]:
    """Return the IDF weights, in whole bits, of words below the maximum weight, and that maximum.

    Each such word occurs in at least about one in 2**14 items, so the result has no more words than
    2**14 average items, regardless of benchmark size.
    """
    max_weight = min(1 + round(math.log2(max(num_items, 1))), _MAX_WEIGHT)
    common_words = (
        items.select(F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg((1 + F.round(F.log2(num_items / F.count("*")))).alias("weight"))
        .where(F.col("weight") < max_weight)
        .toArrow()
    )
    return (
        pd.Series(
            to_numpy_array(common_words["weight"]), to_numpy_array(common_words["word"])
        ),
        max_weight,
    )
