"""Scalable set similarity join that avoids an all-pairs comparison."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.functions.spelling import jaccard
from chartspark.operators.joins import add_join_tiles, lookup
from chartspark.workspace import materialize, spread, tasks_for

_HASHES_PER_BAND = 5
_BITMAP_WORDS = 4
_HASH_SEED = 20230102
_KEY = ["bucket", "gram"]


def find_similar_pairs(
    sets: DataFrame,
    threshold: float,
    miss_rate: float = 0.003,
    crowd: int = 32,
    block_size: int = 512,
) -> DataFrame:
    """Return pairs (`id_a`, `id_b`) whose `grams` have a Jaccard `similarity` >= `threshold`.

    `sets` must have a unique `id` and a non-empty array of distinct `grams`, and is scanned several
    times. MinHash LSH generates candidate pairs, which are then verified exactly. The false
    negative rate is at most `miss_rate` at the threshold and much lower for more similar pairs.

    Skewed buckets with more than `crowd` sets, such as one artist's catalogue, are split by their
    members' rarest n-grams. This does not reduce recall, because two sets that meet the threshold
    must share one of them. Sets that still share a key are compared in blocks of about
    `block_size`.
    """
    num_bands = 1
    if threshold < 1:
        num_bands = math.ceil(
            math.log(miss_rate) / math.log1p(-(threshold**_HASHES_PER_BAND))
        )
    size = F.size("grams").alias("size")
    bucket = F.explode(_lsh_band_keys(num_bands)).alias("bucket")
    banded = spread(sets, "id").select("id", size, bucket)
    num_partitions = tasks_for(sets, weight=4)
    members = materialize(
        _filter_shared_keys(banded, ["bucket"], num_partitions), "buckets"
    )

    skewed = members.filter(F.col("count") > crowd)
    split = skewed.join(
        _rank_grams_by_frequency(sets.join(skewed, "id", "left_semi")), "id"
    )
    unsplit = members.filter(F.col("count") <= crowd).withColumns(
        {"gram": F.lit(""), "rest": F.col("size")}
    )
    bitmaps = materialize(
        _build_bitmaps(sets.join(members, "id", "left_semi")), "bitmaps"
    )
    min_ratio = Fraction(str(threshold))
    prefixes = split.unionByName(unsplit).filter(
        _meets_min_ratio(F.col("rest"), F.col("size"), min_ratio)
    )
    prefixes = materialize(
        _filter_shared_keys(prefixes, _KEY, num_partitions), "prefixes"
    )
    candidates = _candidates(prefixes, bitmaps, min_ratio, block_size)

    grams = sets.select("id", "grams")
    with_left_grams = lookup(candidates, grams.toDF("id_a", "a"), ["id_a"])
    return (
        lookup(with_left_grams, grams.toDF("id_b", "b"), ["id_b"])
        .select("id_a", "id_b", jaccard(F.col("a"), F.col("b")).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _filter_shared_keys(
    rows: DataFrame, key: list[str], num_partitions: int
) -> DataFrame:
    """Keep rows whose `key` occurs more than once and add the per-key `count`, in one shuffle."""
    key_count = F.count("*").over(Window.partitionBy(*key))
    return (
        rows.repartition(num_partitions, *key)
        .withColumn("count", key_count)
        .filter(F.col("count") > 1)
    )


def _lsh_band_keys(num_bands: int) -> Column:
    """Return one LSH bucket key per band, computed as a digest of the band's MinHash values."""
    rng = np.random.default_rng(_HASH_SEED)
    multipliers = (
        2 * rng.integers(2**63, size=(num_bands, _HASHES_PER_BAND), dtype=np.uint64) + 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_bands(hashed_grams: pa.Array) -> pa.Array:
        hashes = hashed_grams.flatten().to_numpy().view(np.uint64)
        offsets = hashed_grams.offsets.to_numpy()
        digests = np.zeros((len(hashed_grams), num_bands), np.uint64)
        for band, row in np.ndindex(multipliers.shape):
            min_hashes = np.minimum.reduceat(
                hashes * multipliers[band, row], offsets[:-1] - offsets[0]
            )
            digests[:, band] = (digests[:, band] ^ min_hashes) * multipliers[band, row]
        output_offsets = np.arange(0, digests.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(output_offsets, digests.ravel().view(np.int64))

    return hash_bands(F.transform("grams", lambda gram: F.xxhash64(gram)))


def _rank_grams_by_frequency(sets: DataFrame) -> DataFrame:
    """Explode each set's n-grams and rank them from 1 as `rest`, most frequent first."""
    grams = sets.select("id", F.explode("grams").alias("gram"))
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "gram")
    with_counts = lookup(grams, grams.groupBy("gram").count(), ["gram"])
    return with_counts.select(
        "id", "gram", F.row_number().over(frequency_window).alias("rest")
    )


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Build an XOR bitmap, `bits`, for each set by toggling one bit per n-gram.

    Shared n-grams cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    word_index = F.shiftright("position", 6)
    mask = F.expr("shiftleft(1L, position % 64)")
    words = (
        F.bit_xor(F.when(word_index == n, mask).otherwise(0))
        for n in range(_BITMAP_WORDS)
    )
    return (
        sets.select("id", F.explode("grams").alias("gram"))
        .withColumn("position", F.pmod(F.hash("gram"), F.lit(64 * _BITMAP_WORDS)))
        .groupBy("id")
        .agg(F.array(*words).alias("bits"))
    )


def _meets_min_ratio(count: Column, total: Column, share: Fraction) -> Column:
    return (
        count.cast("long") * share.denominator >= total.cast("long") * share.numerator
    )


def _candidates(
    keyed: DataFrame, bitmaps: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return candidate pairs that share a join key and pass the prefix, size and bitmap filters.

    The prefix filter is from Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). The bitmap filter runs inside the join, so pruned pairs are never emitted.
    """

    def build_join_side(alias: str, rows: DataFrame) -> DataFrame:
        sort_key = F.struct("size", "id").alias(alias)
        bits = F.col("bits").alias(f"{alias}_bits")
        return rows.join(bitmaps, "id").select(*_KEY, "tile", sort_key, bits)

    # Convert the Jaccard threshold to a Dice coefficient: 2 * overlap / (size_a + size_b).
    min_dice = 2 * threshold / (1 + threshold)
    total_size = F.col("a.size") + F.col("b.size")
    hamming_distance = sum(
        F.bit_count(F.col("a_bits")[n].bitwiseXOR(F.col("b_bits")[n]))
        for n in range(_BITMAP_WORDS)
    )
    short_prefixes = keyed.filter(
        _meets_min_ratio(F.col("rest"), F.col("size"), min_dice)
    )
    left, right = add_join_tiles(short_prefixes, keyed, _KEY, "id", block_size)
    return (
        build_join_side("a", left)
        .join(build_join_side("b", right), [*_KEY, "tile"])
        .filter(
            (F.col("a") < F.col("b"))
            & _meets_min_ratio(F.col("a.size"), F.col("b.size"), threshold)
        )
        .filter(_meets_min_ratio(total_size - hamming_distance, total_size, min_dice))
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )
