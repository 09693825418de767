"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.groups import with_component_ids
from chartspark.llm.tasks import map_texts
from chartspark.llm.vantage import hamming_links
from chartspark.llm.words import tokenize_on_whitespace
from chartspark.operators.graph import connected_components
from chartspark.operators.joins import broadcast_if_small, lookup
from chartspark.workspace import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Repeated shingles count each time. A text shorter than a shingle is treated as one shingle, and
    null or blank text has a fingerprint of zero.
    """
    return map_texts(text, "long", lambda: partial(_compute_simhash, shingle_words))


def _compute_simhash(shingle_words: int, text: str) -> int:
    words = tokenize_on_whitespace(text)
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 250_000,
) -> DataFrame:
    """Replace `text` with a hex `fingerprint` and `component_id`, the component's smallest id.

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives. They
    are deduplicated before the search. Null and blank texts all have fingerprint zero and so share
    a component. Rows are linked only by text, so duplicate ids do not merge components. A component
    whose ids are all null has a null `component_id`.
    """
    fingerprinted = _with_fingerprints(docs, shingle_words, "text")
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min("id").alias("first_id")), "distinct"
    )
    components = with_component_ids(
        nodes, hamming_links(nodes, max_distance, shard_size)
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0"))
    labelled = lookup(fingerprinted, components, ["node"], "inner").withColumn(
        "fingerprint", hex_fingerprint
    )
    return unnest_columns(labelled, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 250_000,
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, choosing the smallest `doc_id`.

    Identical rows are deduplicated too. A row with a null id is kept only if every id in its
    component is null.
    """
    fingerprinted = _with_fingerprints(docs, shingle_words)
    sort_key = F.struct(F.col("id").isNull().alias("unnamed"), "id", "serial")
    nodes = materialize(
        fingerprinted.groupBy("node").agg(F.min(sort_key).alias("best")), "distinct"
    )
    components = connected_components(hamming_links(nodes, max_distance, shard_size))
    representatives = (
        nodes.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(F.min("best").getField("serial").alias("serial"))
    )
    duplicates = materialize(
        fingerprinted.select("serial").join(representatives, "serial", "left_anti"),
        "copies",
    )
    return unnest_columns(
        fingerprinted.join(
            broadcast_if_small(duplicates)(duplicates), "serial", "left_anti"
        )
    )


def _with_fingerprints(
    docs: DataFrame, shingle_words: int, *drop_cols: str
) -> DataFrame:
    """Add each row's fingerprint as `node`, and a `serial` that is unique even for identical rows.

    The result is materialized so that `serial` stays stable across task retries.
    """
    fingerprinted = nest_columns(
        docs, *drop_cols, id=F.col("doc_id"), node=fingerprint("text", shingle_words)
    )
    return materialize(
        fingerprinted.withColumn("serial", F.monotonically_increasing_id()),
        "fingerprints",
    )
