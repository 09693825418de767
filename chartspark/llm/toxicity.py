"""Toxicity scoring with two interpolated Kneser-Ney bigram models, for toxic and ordinary text.

Independently trained models differ randomly on every rare word, and that noise outweighs the few
informative words. The classes therefore share backoff counts. Each class retains a fraction of each
n-gram's count, which grows with the evidence that the n-gram is a class marker. The remainder is
pooled and redistributed using the class proportions of the next lower order: bigrams back off to
words, words to *stems*, and stems to the whole corpus. No n-grams are pruned. Standard absolute
discounting is then applied to each class's counts, with continuation counts for unigrams.

A small model is sent to every task. A large one is stored as a table and joined with the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import (
    logistic,
    nest_columns,
    unnest_columns,
    with_struct_fields,
)
from chartspark.llm.tasks import (
    Batches,
    to_numpy_array,
    batch_by_weight,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
)
from chartspark.llm.words import TermHasher
from chartspark.operators.entries import union_sources
from chartspark.operators.joins import lookup
from chartspark.workspace import (
    new_intermediate_path,
    save_and_clean_shuffle,
    scratch_folder,
    tasks_for,
)

# This sample size keeps the model small enough to send to every task: ~25 MB for 500-word texts.
EXAMPLES_PER_CLASS = 1500
# Maximum number of n-grams sent to a task. Models with more bigrams are stored as a table.
MAX_GRAMS_PER_TASK = 2_000_000

# Ordered by label value.
_CLASSES = ("ordinary", "toxic")
_STEM_LETTERS = 5
# A token's upper 32 bits hold its stem hash. A token whose lower 32 bits are zero represents any
# unseen word with that stem, and an all-zero token represents a word with an unseen stem.
_STEM_HALF = -(1 << 32)
_UNKNOWN = 0
# Sentinel token marking the start and end of a text.
_BOUNDARY = -1
_ROWS_PER_BATCH = 1 << 17
# Large n-gram shuffles run in sequential slices, so only one slice uses disk space at a time.
_COUNT_SLICES, _LOOKUP_SLICES = 2, 4


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory model, one column per class. The last row of `pair_mass` is for unseen bigrams."""

    words: pd.Index
    continuation: np.ndarray
    backoff: np.ndarray
    pairs: pd.Index
    pair_mass: np.ndarray

    def probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return P(word | context) per class. Both arguments are indices into `self.words`."""
        tokens = self.words.to_numpy()
        pair_indices = self.pairs.get_indexer((tokens[contexts] << 1) ^ tokens[words])
        backoff_probs = self.backoff.take(contexts, 0) * self.continuation.take(
            words, 0
        )
        return self.pair_mass.take(pair_indices, 0) + backoff_probs

    def log_likelihoods(self, terms: np.ndarray) -> np.ndarray:
        """Return each class's mean natural log probability per token, including the end token."""
        tokens = np.concatenate([[_BOUNDARY], terms, [_BOUNDARY]])
        indices = self.words.get_indexer(tokens)
        stem_indices = self.words.get_indexer(tokens[indices < 0] & _STEM_HALF)
        indices[indices < 0] = np.where(
            stem_indices < 0, self.words.get_loc(_UNKNOWN), stem_indices
        )
        return np.log(self.probabilities(indices[:-1], indices[1:])).mean(
            axis=0, dtype=np.float64
        )


@dataclass(frozen=True)
class StoredToxicityModel:
    """Table-backed model with weights per `key` and class that sum to a text's log probability.

    Each token starts with the log probability of an `unknown` word. Weights for its stem, word and
    bigram with the preceding word are added if they were seen in training. The most frequent keys
    are in `common`, with one row of `common_weights` each; the rest are in the `rare` table.
    """

    unknown: np.ndarray
    common: pd.Index
    common_weights: np.ndarray
    rare: DataFrame

    def tally(self, terms: np.ndarray) -> tuple:
        """Return the token count, both class sums excluding rare weights, and unmatched keys."""
        tokens = np.concatenate([[_BOUNDARY], terms, [_BOUNDARY]])
        words = tokens[1:]
        keys = np.concatenate([words & _STEM_HALF, words, (tokens[:-1] << 1) ^ words])
        indices = self.common.get_indexer(keys)
        sums = self.common_weights.take(indices[indices >= 0], 0).sum(
            axis=0, dtype=np.float64
        )
        return (
            len(words),
            *(sums + len(words) * self.unknown).tolist(),
            keys[indices < 0],
        )


def _hash_tokens(hasher: TermHasher, text: str) -> np.ndarray:
    words, stems = hasher.with_stems(text, _STEM_LETTERS)
    return (stems & _STEM_HALF) | (words & ~_STEM_HALF) | 1


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel | StoredToxicityModel,
    margin: float = 0.005,
    sharpness: float = 100.0,
) -> DataFrame:
    """Add per-token `ordinary_loglik` and `toxic_loglik`, a `score` and a boolean `toxic` flag.

    A text is toxic (score >= 0.5) if its log-likelihood ratio per token is at least `margin`.
    The score is `logistic(sharpness * (log_ratio - margin))`. A text with no words provides no
    evidence and is not toxic. Only a stored model requires a shuffle.
    """
    if isinstance(model, StoredToxicityModel):
        ordinary_col, toxic_col = (f"{c}_loglik" for c in _CLASSES)
        log_ratio = F.when(
            F.col("tokens") > 1, F.col(toxic_col) - F.col(ordinary_col)
        ).otherwise(0.0)
        likelihoods = _compute_stored_likelihoods(docs, model).hint("shuffle_hash")
        scored = (
            lookup(nest_columns(docs, digest=_text_digest()), likelihoods, ["digest"])
            .withColumn("score", logistic(sharpness * (log_ratio - margin)))
            .withColumn("toxic", F.col("score") >= 0.5)
        )
        return unnest_columns(scored, ordinary_col, toxic_col, "score", "toxic")

    def score_text(hasher: TermHasher, text: str) -> tuple:
        ordinary_loglik, toxic_loglik = model.log_likelihoods(
            terms := _hash_tokens(hasher, text)
        ).tolist()
        log_ratio = toxic_loglik - ordinary_loglik if len(terms) else 0.0
        score = float(np.exp(-np.logaddexp(0, sharpness * (margin - log_ratio))))
        return ordinary_loglik, toxic_loglik, score, score >= 0.5

    schema = "ordinary_loglik double, toxic_loglik double, score double, toxic boolean"
    return with_struct_fields(
        docs, map_texts("text", schema, lambda: partial(score_text, TermHasher()))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text("text"), 256))


def _compute_stored_likelihoods(
    docs: DataFrame, model: StoredToxicityModel
) -> DataFrame:
    """Return the `digest`, `tokens` count and both mean log-likelihoods for each distinct text."""

    def compute_partial_sums(hasher: TermHasher, text: str) -> tuple:
        return task_model.tally(_hash_tokens(hasher, text))

    def sum_rare_weights(texts: DataFrame, wanted: Column) -> DataFrame:
        keys = texts.select("number", F.explode("keys").alias("key")).where(wanted)
        num_partitions = tasks_for(model.rare, 1 / _LOOKUP_SLICES)
        weights = (
            model.rare.where(wanted)
            .repartition(num_partitions, "key")
            .hint("shuffle_hash")
        )
        return keys.join(weights, "key").groupBy("number").agg(*sum_exprs)

    spark = docs.sparkSession
    sum_exprs = [F.sum(c).alias(c) for c in _CLASSES]
    task_model = replace(model, rare=None)
    schema = "tokens long, ordinary double, toxic double, keys array<long>"
    partial_sums = map_texts(
        "text", schema, lambda: partial(compute_partial_sums, TermHasher())
    ).alias("tally")
    partial_sums_df = docs.select(_text_digest().alias("digest"), partial_sums).select(
        F.monotonically_increasing_id().alias("number"), "digest", "tally.*"
    )
    with scratch_folder(spark, "toxicity") as folder:
        texts = save_and_clean_shuffle(partial_sums_df, f"{folder}/texts")
        rare_sums = _materialize_in_slices(
            lambda n: sum_rare_weights(
                texts, F.pmod(F.xxhash64("key"), F.lit(_LOOKUP_SLICES)) == n
            ),
            _LOOKUP_SLICES,
            f"{folder}/sums",
        )
        totals = (
            rare_sums.union(texts.select("number", *_CLASSES))
            .groupBy("number")
            .agg(*sum_exprs)
        )
        mean_exprs = (
            F.min(F.col(c) / F.col("tokens")).alias(f"{c}_loglik") for c in _CLASSES
        )
        likelihoods = (
            texts.select("number", "digest", "tokens")
            .join(totals, "number")
            .groupBy("digest", "tokens")
            .agg(*mean_exprs)
        )
        return save_and_clean_shuffle(
            likelihoods, new_intermediate_path(spark, "likelihoods")
        )


def _materialize_in_slices(
    build_slice: Callable[[int], DataFrame], slices: int, folder: str
) -> DataFrame:
    return union_sources(
        *(
            save_and_clean_shuffle(build_slice(n), f"{folder}/{n}")
            for n in range(slices)
        )
    )


def fit_toxicity(
    examples: DataFrame,
    discount: float = 0.75,
    marker_odds: float = 20.0,
    doubt: float = 9.0,
) -> ToxicityModel | StoredToxicityModel:
    """Fit on all n-grams of any number of examples with `text` and `label` (1 if toxic, else 0).

    Each bigram is counted once per class and distinct preceding word, so duplicates count once. The
    fraction of a count that the classes retain is the posterior probability that the n-gram is a
    class marker, meaning one class uses it `marker_odds` times as often as the lower order
    predicts. The prior log odds are `-doubt`. If either class has no examples, the two models are
    identical and no text is classified as toxic.
    """
    spark = examples.sparkSession
    slices = (
        _COUNT_SLICES
        if tasks_for(examples) > spark.sparkContext.defaultParallelism
        else 1
    )
    with scratch_folder(spark, "toxicity") as folder:
        counts = _materialize_in_slices(
            partial(_count_pairs, examples, slices), slices, f"{folder}/counts"
        )
        words, pairs = _with_toxic_shares(counts, marker_odds, doubt, folder)
        contexts = save_and_clean_shuffle(
            _aggregate_context_stats(pairs, discount), f"{folder}/contexts"
        )
        build_model = (
            _build_kneser_ney_model
            if pairs.count() <= MAX_GRAMS_PER_TASK
            else _build_stored_model
        )
        return build_model(words, pairs, contexts, discount)


def _with_toxic_shares(
    pairs: DataFrame, marker_odds: float, doubt: float, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return word and bigram counts with the `share` of `uses` assigned to the toxic class."""
    uses = F.col("uses")
    toxic_uses = F.col("toxic_uses")
    word = F.col("word")
    (global_share,) = pairs.agg(F.sum(toxic_uses) / F.sum(uses)).first()
    if global_share in (None, 0, 1):
        global_share, doubt = 0.5, math.inf

    def with_share(counts: DataFrame, lower_share: Column) -> DataFrame:
        log_ratios = (
            toxic_uses * math.log(odds) - uses * F.log1p(lower_share * (odds - 1))
            for odds in (marker_odds, 1 / marker_odds)
        )
        weight = logistic(F.greatest(*log_ratios) - doubt) * uses / (uses + 1)
        return counts.withColumn(
            "share", weight * toxic_uses / uses + (1 - weight) * lower_share
        )

    def interpolate(
        counts: DataFrame, lower_order: DataFrame, join_key: str
    ) -> DataFrame:
        lower_stats = lower_order.select(join_key, "uses", "share").toDF(
            join_key, "lower_uses", "lower_share"
        )
        return with_share(lookup(counts, lower_stats, [join_key]), F.col("lower_share"))

    words = pairs.groupBy(word, word.bitwiseAND(_STEM_HALF).alias("stem")).agg(
        F.count("*").alias("uses"), F.sum(toxic_uses / uses).alias("toxic_uses")
    )
    stems = (
        words.groupBy("stem")
        .sum("uses", "toxic_uses")
        .toDF("stem", "uses", "toxic_uses")
    )
    words = save_and_clean_shuffle(
        interpolate(words, with_share(stems, F.lit(global_share)), "stem"),
        f"{folder}/words",
    )
    return words, save_and_clean_shuffle(
        interpolate(pairs, words, "word"), f"{folder}/pairs"
    )


def _count_pairs(examples: DataFrame, slices: int, wanted: int) -> DataFrame:
    limit_arrow_batch_size()
    extract_trigrams = partial(_extract_trigrams, slices, wanted)
    return (
        examples.select("label", sanitize_text("text").alias("text"))
        .mapInArrow(extract_trigrams, "label int, before long, context long, word long")
        .distinct()
        .groupBy("context", "word")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("label") == 1).alias("toxic_uses"),
        )
    )


def _extract_trigrams(slices: int, wanted: int, batches: Batches) -> Batches:
    hasher = TermHasher()

    def build_trigram_batch(label: int, text: str) -> pa.RecordBatch:
        tokens = np.concatenate(
            [[_BOUNDARY] * 2, _hash_tokens(hasher, text), [_BOUNDARY]]
        )
        starts = np.flatnonzero(((tokens[1:-1] ^ tokens[2:]) >> 1) % slices == wanted)
        columns = [
            np.full(len(starts), label, np.int32),
            *(tokens[starts + n] for n in range(3)),
        ]
        return pa.record_batch(columns, ["label", "before", "context", "word"])

    for batch in batches:
        trigram_batches = map(
            build_trigram_batch, batch["label"].to_pylist(), batch["text"].to_pylist()
        )
        yield from map(
            pa.concat_batches, batch_by_weight(trigram_batches, len, _ROWS_PER_BATCH)
        )


def _parts(share: str = "share") -> dict[str, Column]:
    return dict(zip(_CLASSES, (1 - F.col(share), F.col(share))))


def _pair_key() -> Column:
    return F.shiftleft("context", 1).bitwiseXOR(F.col("word")).alias("key")


def _aggregate_context_stats(pairs: DataFrame, discount: float) -> DataFrame:
    """Compute the total bigram count and backoff weight for each context and class."""
    uses, shares = F.col("uses"), _parts()
    totals = (F.sum(uses * shares[c]).alias(f"{c}_total") for c in _CLASSES)
    backoff_weights = (
        (discount * F.sum(shares[c]) / F.sum(uses * shares[c])).alias(c)
        for c in _CLASSES
    )
    return pairs.groupBy("context").agg(*totals, *backoff_weights)


def _build_kneser_ney_model(
    words: DataFrame, pairs: DataFrame, contexts: DataFrame, discount: float
) -> ToxicityModel:
    """Build an in-memory Kneser-Ney model, splitting `uses` between classes by the toxic `share`.

    Half of a word's discounted mass goes to unseen words with its stem, and half to unseen stems.
    """
    uses, shares = F.col("uses"), _parts()

    def select_class_weights(
        df: DataFrame, key: Column, weight: Column | float
    ) -> DataFrame:
        return df.select(
            key.alias("key"), *((weight * shares[c]).alias(c) for c in _CLASSES)
        )

    def collect_arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        key_col, *value_cols = df.columns
        table = df.select(
            key_col, *(F.col(name).cast("float") for name in value_cols)
        ).toArrow()
        return to_numpy_array(table[0]), np.column_stack(
            [to_numpy_array(col) for col in table.columns[1:]]
        )

    unseen = select_class_weights(
        words, F.explode(F.array("stem", F.lit(_UNKNOWN))), discount / 2
    )
    seen = select_class_weights(words, F.col("word"), uses - discount)
    tokens, weights = collect_arrays(seen.union(unseen.groupBy("key").sum(*_CLASSES)))
    if not len(tokens):
        tokens = np.array([_UNKNOWN])
        weights = np.ones((1, len(_CLASSES)), np.float32)
    vocabulary = pd.Index(tokens)
    backoff = np.ones_like(weights)
    weights /= weights.sum(axis=0, dtype=np.float64)

    context_tokens, backoff_weights = collect_arrays(
        contexts.select("context", *_CLASSES)
    )
    backoff[vocabulary.get_indexer(context_tokens)] = backoff_weights

    mass_exprs = (
        ((uses - discount) * shares[c] / F.col(f"{c}_total")).alias(c) for c in _CLASSES
    )
    keys, mass = collect_arrays(
        lookup(pairs, contexts, ["context"]).select(_pair_key(), *mass_exprs)
    )
    return ToxicityModel(
        vocabulary, weights, backoff, pd.Index(keys), np.pad(mass, ((0, 1), (0, 0)))
    )


def _build_stored_model(
    words: DataFrame, pairs: DataFrame, contexts: DataFrame, discount: float
) -> StoredToxicityModel:
    """Store each `_build_kneser_ney_model` probability as a log ratio to its backoff estimate.

    Every token in a text also occurs once as a context, so a word's weight includes its backoff.
    """
    uses = F.col("uses")
    shares = _parts()
    word_shares = _parts("lower_share")

    def map_classes(
        build_expr: Callable[[str], Column], suffix: str = ""
    ) -> list[Column]:
        return [build_expr(c).cast("float").alias(c + suffix) for c in _CLASSES]

    def compute_lift(c: str) -> Column:
        continuation = (
            (F.col("lower_uses") - discount) * word_shares[c] / sums[f"{c}_total"]
        )
        return (uses - discount) * shares[c] / continuation

    unseen_mass = map_classes(lambda c: F.sum(shares[c]) * discount / 2, "_spare")
    sums = words.agg(
        *unseen_mass, *map_classes(lambda c: F.sum(uses * shares[c]), "_total")
    ).first()
    stems = words.groupBy("stem").agg(F.sum(uses).alias("uses"), *unseen_mass)
    stem_weights = stems.select(
        F.col("stem").alias("key"),
        uses,
        *map_classes(lambda c: F.log(F.col(f"{c}_spare") / sums[f"{c}_spare"])),
    )
    word_weights = (
        lookup(words, stems.drop("uses"), ["stem"])
        .join(contexts, F.col("word") == F.col("context"))
        .select(
            F.col("word").alias("key"),
            uses,
            *map_classes(
                lambda c: F.log(
                    (uses - discount) * shares[c] * F.col(c) / F.col(f"{c}_spare")
                )
            ),
        )
    )
    lifts = pairs.select("context", "word", uses, *map_classes(compute_lift, "_lift"))
    pair_weights = lookup(lifts, contexts, ["context"]).select(
        _pair_key(),
        uses,
        *map_classes(
            lambda c: F.log1p(F.col(f"{c}_lift") / F.col(f"{c}_total") / F.col(c))
        ),
    )
    folder = new_intermediate_path(words.sparkSession, "toxicity-weights")
    weights = save_and_clean_shuffle(
        union_sources(stem_weights, word_weights, pair_weights), folder
    )

    min_frequency, total_ngrams = math.inf, 0
    for frequency, num_ngrams in sorted(
        weights.groupBy(uses).count().collect(), reverse=True
    ):
        if (total_ngrams := total_ngrams + num_ngrams) <= MAX_GRAMS_PER_TASK:
            min_frequency = frequency
    common = weights.where(uses >= min_frequency).drop("uses").toArrow()
    return StoredToxicityModel(
        np.log([sums[f"{c}_spare"] / sums[f"{c}_total"] for c in _CLASSES]),
        pd.Index(to_numpy_array(common["key"])),
        np.column_stack([to_numpy_array(common[c]) for c in _CLASSES]),
        weights.where(uses < min_frequency).drop("uses"),
    )
