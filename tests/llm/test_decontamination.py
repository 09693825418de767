"""Tests for benchmark decontamination, using injected items and brute-force references."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from chartspark.llm import decontamination, queries
from chartspark.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    Passage,
    drop_contaminated,
    find_contamination,
    unindexed_items,
    window_shape,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, prose, words
from tests.support import assert_rows_equal, to_dicts, make_df, read_stored_rows

ITEMS_SCHEMA = "item_id long, text string"


def get_matches(spark, docs, items, **options):
    result_df = find_contamination(
        documents(spark, docs), make_df(spark, ITEMS_SCHEMA, items), **options
    )
    return result_df.selectExpr("doc_id", "inline(matches)")


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_hamming_index_returns_exactly_the_entries_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 11, False)) for n in range(3000)
    ]
    query_hashes = np.resize(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(query_hashes[:, None] ^ indexed)
    expected = {
        (distances[q, e], q, e) for q, e in zip(*np.nonzero(distances <= radius))
    }
    assert (
        set(HammingIndex(indexed.view("i8"), radius).search(query_hashes.view("i8")))
        == expected
    )


def test_prefix_sum_fingerprints_match_per_window_simhash():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, size=9000)
    weights = rng.integers(1, 16, size=9000)
    signed_weights = (2 * (hashes[:, None] >> np.arange(64) & 1) - 1) * weights[:, None]
    for size, stride in ((13, 2), (1793, 256), (9001, 3)):
        starts = np.arange(0, 9001 - size, stride)
        sums = (signed_weights[start : start + size].sum(axis=0) for start in starts)
        expected = [((total > 0) << np.arange(64)).sum() for total in sums]
        assert Passage(hashes, weights).fingerprints(size, starts).tolist() == expected


def test_window_fits_item_at_any_offset_and_covers_most_of_it():
    for length in range(1, 2049):
        size, stride = window_shape(length)
        assert size + stride - 1 <= length <= 1.5 * size


@pytest.mark.parametrize("max_index_entries", [20_000_000, 700_000])
def test_finds_exact_copies_at_any_length_and_offset(spark, max_index_entries):
    items = {
        n: words(1000 + n, length)
        for n, length in enumerate([*range(5, 70), 300, 2500])
    }
    offsets = {
        n: [0, 8192 - len(item) // 2, 20_000, n][min(n % 9, 3)]
        for n, item in items.items()
    }
    docs = [
        (
            n,
            f"{prose(n, offsets[n])}\n“{',  '.join(item).upper()}” {prose(n + 100, n % 3 * 20)}",
        )
        for n, item in items.items()
    ]
    item_rows = [(n, " ".join(item)) for n, item in items.items()]
    assert_rows_equal(
        get_matches(
            spark, docs + EDGE_CASE_DOCS, item_rows, max_index_entries=max_index_entries
        ),
        [(n, n, offsets[n], offsets[n] + len(item), 1.0) for n, item in items.items()],
    )


def test_edited_copies_are_filtered_by_exact_similarity(spark):
    items = [[f"w{n}x{i}" for i in range(84)] for n in range(40)]

    def replace_words(item, *positions):
        return " ".join(
            "other" if i in positions else word for i, word in enumerate(item)
        )

    docs = [
        (n, f"{prose(n)} {replace_words(item, 40)} {prose(n)}")
        for n, item in enumerate(items)
    ]
    docs += [(100 + n, replace_words(item, 20, 60)) for n, item in enumerate(items)]
    docs += [(200 + n, " ".join(reversed(item))) for n, item in enumerate(items)]
    item_rows = enumerate(map(" ".join, items))
    strict_config = MatchConfig(shingle_words=5, min_similarity=0.8)
    matches = to_dicts(get_matches(spark, docs, item_rows, matching=strict_config))
    assert len(matches) >= 38
    assert all(row["doc_id"] == row["item_id"] for row in matches)
    assert [row["similarity"] for row in matches] == pytest.approx(
        [75 / 85] * len(matches)
    )


def test_skips_only_empty_items_and_deduplicates_identical_items(spark):
    items = [(1, None), (2, ""), (3, "word"), (5, prose(9009)), (4, prose(9009))]
    items.append((None, prose(9010)))
    matches_df = get_matches(spark, EDGE_CASE_DOCS, items).select("doc_id", "item_id")
    assert_rows_equal(matches_df, [(9004, 3), (9008, 4), (None, None)])
    assert_rows_equal(unindexed_items(make_df(spark, ITEMS_SCHEMA, items)), items[:2])
    assert_rows_equal(
        drop_contaminated(
            documents(spark, EDGE_CASE_DOCS), make_df(spark, ITEMS_SCHEMA, items)
        ),
        [
            row
            for row in EDGE_CASE_DOCS
            if row[1] not in ("word", prose(9009), prose(9010))
        ],
    )


def test_finds_short_items_and_items_without_spaces(spark):
    # These questions are synthetic test data.
    items = ["一列火车每小时行驶六十公里三小时后它行驶了多远", "แมวมีกี่ขา"]
    items += ["Who wrote blue Monday?", "zig zag"]
    docs = [(n, f"{prose(n)} 题目{item}答案") for n, item in enumerate(items)] + [
        (0, items[0])
    ]
    matches_df = get_matches(
        spark, [*docs, (9, "zag zig, who wrote 火车?")], enumerate(items)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "item_id", "similarity"),
        [(n, n, 1.0) for n, _ in docs],
    )


def test_long_item_is_split_into_blocks_within_index_limit(spark, monkeypatch):
    window_counts = []
    original_map_text_lists = decontamination.map_text_lists

    def spy_map_text_lists(text, data_type, factory):
        window_counts.append(len(factory()._origins))
        return original_map_text_lists(text, data_type, factory)

    monkeypatch.setattr(decontamination, "map_text_lists", spy_map_text_lists)
    item = prose(1, 100_000)
    options = {"matching": MatchConfig(radius=2), "max_index_entries": 80_000}
    matches_df = get_matches(
        spark, [(1, f"{prose(2, 7)} {item}"), (2, prose(2))], [(5, item)], **options
    )
    assert_rows_equal(matches_df, [(1, 5, 7, 100_007, 1.0)])
    assert sum(window_counts) == 100_001 - window_shape(100_000)[0]
    assert max(window_counts) * HammingIndex.entries_each(2) <= 80_000


def test_single_word_edit_similarity_matches_brute_force(spark, sample_dir):
    items = [
        re.findall(r"\w+", row["text"].lower())
        for row in read_stored_rows(sample_dir, "benchmark")
    ]
    doc_freq = Counter(word for item in items for word in set(item))

    def weighted_shingles(tokens):
        weights = [
            1 + round(math.log2(len(items) / max(doc_freq[word], 1))) for word in tokens
        ]
        trigrams = enumerate(zip(tokens, tokens[1:], tokens[2:]))
        return Counter(
            trigram for i, trigram in trigrams for _ in range(sum(weights[i : i + 3]))
        )

    docs, expected = [], {}
    for n, item in enumerate(items):
        middle, item_shingles = len(item) // 2, weighted_shingles(item)
        doc = [
            *words(n, n % 7),
            *item[:middle],
            "changed",
            *item[middle + 1 :],
            *words(-n, 3),
        ]
        windows = (
            weighted_shingles(doc[i : i + len(item)])
            for i in range(len(doc) - len(item) + 1)
        )
        expected[n] = max(
            (window & item_shingles).total() / (window | item_shingles).total()
            for window in windows
        )
        docs.append((n, " ".join(doc)))
    matches = to_dicts(get_matches(spark, docs, enumerate(map(" ".join, items))))
    assert len(matches) >= 0.9 * len(items)
    assert all(row["doc_id"] == row["item_id"] for row in matches)
    assert all(
        row["similarity"] == pytest.approx(expected[row["doc_id"]]) for row in matches
    )


def test_splitting_benchmark_into_blocks_preserves_results(spark):
    items = [words(2000 + n, 90) for n in range(12)]
    items_df = make_df(
        spark, ITEMS_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    edited = " ".join(word for item in items for word in [*item[:-1], items[0][0]])
    docs = documents(
        spark,
        [(1, edited), (1, edited), (1, prose(1)), (None, edited), *EDGE_CASE_DOCS],
    )
    single_block_df = find_contamination(docs, items_df).selectExpr(
        "doc_id", "inline_outer(matches)"
    )
    multi_block_df = find_contamination(docs, items_df, max_index_entries=100_000)
    assert single_block_df.filter("similarity < 1").count() > len(items)
    assert_rows_equal(
        multi_block_df.selectExpr("doc_id", "inline_outer(matches)"), single_block_df
    )


def test_query_flags_contaminated_documents_in_sample_data(spark, sample_dir):
    items = [row["text"] for row in read_stored_rows(sample_dir, "benchmark")]
    docs = read_stored_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], any(item in doc["text"] for item in items)) for doc in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)
