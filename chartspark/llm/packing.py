"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Token ids are stored as binary, each a four-byte little-endian unsigned integer.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.tasks import Batches, limit_arrow_batch_size, map_texts, runs
from chartspark.llm.tokens import ID_BYTES, Encoder, ids_to_bytes
from chartspark.workspace import materialize


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into `window`-sized chunks and a remainder.

    Returns one row per chunk: the input columns except `text`, then `doc_tokens`, `start` (the
    chunk's token offset in the document), `length` and `ids`. A document that fits in one window is
    never split, and null or empty text yields only `end_id`. `tokenizer_path` is read only on the
    driver.
    """
    encoder = Encoder(tokenizer_path)
    chunks = map_texts(
        "text",
        "array<struct<doc_tokens: long, start: long, length: long, ids: binary>>",
        lambda: partial(_chunk_text, encoder, ids_to_bytes([end_id]), window),
    )
    chunks_df = nest_columns(docs, "text", pieces=chunks).select(
        "row", F.inline_outer("pieces")
    )
    return unnest_columns(chunks_df, *chunks_df.columns[1:])


def _chunk_text(encode: Encoder, end: bytes, window: int, text: str) -> list[tuple]:
    ids = encode(text) + end
    n_tokens = len(ids) // ID_BYTES
    spans = (
        (start, min(start + window, n_tokens)) for start in range(0, n_tokens, window)
    )
    return [(n_tokens, a, b - a, ids[a * ID_BYTES : b * ID_BYTES]) for a, b in spans]


class BestFitPacker:
    """A best-fit bin packer that indexes open sequences by remaining capacity in a segment tree.

    A leaf stores its own index if any sequence has that capacity, otherwise zero. Each internal
    node stores the maximum of its children, so finding the best fit takes one root-to-leaf descent.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._opened = 0
        self._most_room = [0] * (2 * self._leaves)
        self._sequences = [[] for _ in range(window + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence and return the sequence id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(f"A piece of {length} tokens does not fit {self._window}.")
        if self._most_room[1] < length:
            sequence_id, capacity = self._opened, self._window
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._most_room[2 * node] < length)
            capacity = node - self._leaves
            sequence_id = self._sequences[capacity].pop()
            self._update(capacity)
        if capacity > length:
            self._sequences[capacity - length].append(sequence_id)
            self._update(capacity - length)
        return sequence_id, self._window - capacity

    def _update(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        tree[node] = capacity if self._sequences[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_pieces(
    chunks: DataFrame, window: int = 2048, shard_size: int = 20_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks with a `length` from 1 to `window`.

    Chunks are hash-partitioned into shards of about `shard_size`, regardless of id or content, and
    each shard is packed longest first, with ties in input order. Each shard adds less than one
    window of waste compared with global packing. Sequence ids are unique but may have gaps.
    """
    limit_arrow_batch_size()
    nested_df = nest_columns(
        chunks, length=F.col("length"), serial=F.monotonically_increasing_id()
    )
    nested_df = materialize(nested_df, "pieces")
    shards = max(math.ceil(nested_df.count() / shard_size), 1)
    sharded_df = nested_df.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(shards))
    )
    packed_df = (
        sharded_df.repartition("shard")
        .sortWithinPartitions("shard", F.desc("length"), "serial")
        .mapInArrow(
            partial(_pack_shards, window, shards),
            nested_df.select("row")
            .schema.add("sequence_id", "long")
            .add("offset", "long"),
        )
    )
    return unnest_columns(packed_df, "sequence_id", "offset")


def _pack_shards(window: int, shards: int, batches: Batches) -> Batches:
    for (shard,), shard_batches in runs(batches, ["shard"]):
        packer = BestFitPacker(window)
        for batch in shard_batches:
            local_ids, offsets = np.array(
                [packer.place(n) for n in batch["length"].to_pylist()]
            ).T
            assignments = {"sequence_id": local_ids * shards + shard, "offset": offsets}
            yield pa.record_batch({"row": batch["row"], **assignments})


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `boundaries` (chunk offsets) and `ids`.

    Sequences are padded to `window`, unless their length is a power of two, in which case they can
    be batched as is.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window) * ID_BYTES
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("boundaries"),
            F.rpad(ids, padded_bytes.cast("int"), F.lit(ids_to_bytes([pad_id]))).alias(
                "ids"
            ),
        )
    )
