"""Tests for sequence packing: token ID round trips, and best fit checked against a linear search."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartspark.llm import packing, queries
from chartspark.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_DOCS, documents, prose
from tests.support import to_dicts, make_df, read_stored_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, text, *suffix_ids):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


def get_validated_sequence_lengths(pieces):
    """Return the token count per sequence, asserting that its pieces are contiguous from offset 0."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return sequence_lengths


def test_packing_matches_reference_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(1, 101), k=1500)
    expected = []
    for length in sorted(lengths, reverse=True):
        if best_fit := max(
            (used for used in expected if used + length <= 100), default=0
        ):
            expected.remove(best_fit)
        expected.append(best_fit + length)
    packed_df = packing.pack_pieces(
        make_df(spark, "length long", zip(lengths)).repartition(3), 100
    )
    assert sorted(
        get_validated_sequence_lengths(to_dicts(packed_df)).values()
    ) == sorted(expected)


@pytest.mark.parametrize("window", [1, 64, 100])
def test_packer_selects_best_fit_sequence(window):
    rng = random.Random(window)
    packer = packing.BestFitPacker(window)
    remaining = {}
    for length in (rng.randint(1, window) for _ in range(2000)):
        best_fit = min(
            (capacity for capacity in remaining.values() if capacity >= length),
            default=window,
        )
        sequence_id, offset = packer.place(length)
        assert remaining.get(sequence_id, window) == best_fit == window - offset
        remaining[sequence_id] = best_fit - length
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(window + 1)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(0)
    encode = Encoder(tokenizer_path(name))
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + ["\u180e", "\u200b"]
    fragments = [
        *"   \n\n..,,'!é漢🌙_1\u0301",
        "'s",
        "'ll",
        "the",
        "A",
        "2.5",
        "x" * 70,
    ]
    for _ in range(4000):
        text = "".join(
            rng.choices(fragments + rng.sample(whitespace, 4), k=rng.randint(0, 14))
        )
        assert encode(text) == reference_token_ids(tokenizer, text), repr(text)
    for text in (
        "a <|endoftext|>. b",
        "<|never used|>",
        "x" * 100_000,
        f"a{' ' * 1_100_000}b",
    ):
        assert encode(text) == reference_token_ids(tokenizer, text)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = (
        [(n, prose(n, n % 40)) for n in range(300)]
        + EDGE_CASE_DOCS
        + [(7000, " a" * 127)]
    )
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(rows)]
    )
    pieces_df = packing.chunk_documents(docs_df, tokenizer_path(), end_id=1, window=128)
    packed_df = packing.pack_pieces(pieces_df, window=128, shard_size=600)
    sequences = {
        r["sequence_id"]: r
        for r in to_dicts(packing.assemble_sequences(packed_df, 0, 128))
    }
    packed_pieces = to_dicts(packed_df.orderBy("start"))
    restored_ids = defaultdict(bytes)
    for piece in packed_pieces:
        assert piece["length"] == min(128, piece["doc_tokens"] - piece["start"])
        ids = sequences[piece["sequence_id"]]["ids"]
        restored_ids[piece["doc_id"]] += ids[4 * piece["offset"] :][
            : 4 * piece["length"]
        ]

    tokenizer = Tokenizer.from_file(tokenizer_path())
    assert restored_ids == {
        n: reference_token_ids(tokenizer, text, 1) for n, (_, text) in enumerate(rows)
    }
    for sequence_id, num_tokens in get_validated_sequence_lengths(
        packed_pieces
    ).items():
        padding = 0 if num_tokens.bit_count() == 1 else 128 - num_tokens
        assert sequences[sequence_id]["ids"][4 * num_tokens :] == bytes(4 * padding)


def test_identical_pieces_are_balanced_across_shards(spark):
    pieces_df = make_df(spark, "doc_id long, length long", [(None, 3)] * 4000)
    packed_df = packing.pack_pieces(pieces_df, window=9, shard_size=1000)
    shard_sizes = [
        row["count"]
        for row in to_dicts(packed_df.groupBy(F.col("sequence_id") % 4).count())
    ]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) < 1150


def test_query_packs_sample_with_minimal_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids_by_doc = {
        r["doc_id"]: reference_token_ids(tokenizer, r["text"], 1)
        for r in read_stored_rows(sample_dir, "documents")
    }
    pieces = to_dicts(queries.best_fit_packing(spark, sample_dir))
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(expected_ids) // 4
        assert piece["ids_crc32"] == zlib.crc32(
            expected_ids[4 * piece["start"] :][: 4 * piece["length"]]
        )
    sequence_lengths = get_validated_sequence_lengths(pieces)
    assert sequence_lengths.total() == sum(map(len, ids_by_doc.values())) // 4
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
