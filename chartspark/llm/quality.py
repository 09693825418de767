"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartspark.functions.text import strip_text
from chartspark.llm.frames import (
    document_labels,
    logistic,
    nest_columns,
    unnest_columns,
)
from chartspark.llm.tasks import Batches, map_texts, to_numpy_matrix, sanitize_text
from chartspark.llm.words import CharacterClassifier, TermHasher, code_points, powers
from chartspark.operators.joins import prefilter_by_keys
from chartspark.workspace import materialize, save, scratch_folder

_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_END, _STOP, _COMMA, _EXCLAMATION, _SYMBOL = range(
    9
)
_KIND_OF_MARK = {
    "\n": _LINE_END,
    ".": _STOP,
    "?": _STOP,
    ",": _COMMA,
    "!": _EXCLAMATION,
}
_KIND_OF_CATEGORY = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "Z": _SPACE}
_SHORT_WORD = 3
_PHRASE_WORDS = 3
# Lookback windows for repeats, in words. Without a bound, repetition would grow with text length.
_WORD_REACHES = (1, 32)
_PHRASE_REACHES = (32, 512)
_NEWTON_STEPS = 50
_WEIGHT_DIGITS = 10
_HISTOGRAM_BINS = 4096


class QualityFeatureExtractor:
    """Extracts language-agnostic character, word shape and repetition features from a full text."""

    def __init__(self) -> None:
        self._kinds = CharacterClassifier(_kind_of)
        self._terms = TermHasher()

    def __call__(self, text: str) -> np.ndarray:
        word_lengths = np.fromiter(map(len, text.split()), np.int64)
        terms = self._terms(text)
        lines = [line for line in text.splitlines() if line.strip()]
        ngrams = np.convolve(terms, powers(_PHRASE_WORDS)) if len(terms) else terms
        char_counts = np.bincount(self._kinds(code_points(text)), minlength=_SYMBOL + 1)
        ratios = np.concatenate(
            [
                char_counts / max(len(text), 1),
                _repetition_ratios(terms, _WORD_REACHES),
                _repetition_ratios(ngrams, _PHRASE_REACHES),
                [(len(lines) - len(set(lines))) / max(len(lines), 1)],
                [
                    np.count_nonzero(word_lengths <= _SHORT_WORD)
                    / max(len(word_lengths), 1)
                ],
            ]
        )
        log_sizes = np.log1p(
            [len(terms), word_lengths.sum() / max(len(word_lengths), 1)]
        )
        return np.concatenate([ratios, ratios**2, log_sizes, [1 / (len(terms) + 1)]])


def _repetition_ratios(items: np.ndarray, window_sizes: tuple[int, ...]) -> list[float]:
    """Return the fraction of items that repeat an earlier item within each lookback window."""
    order = items.argsort(kind="stable")
    gaps = np.diff(order)[np.diff(items[order]) == 0]
    return [
        np.count_nonzero(gaps <= size) / max(len(items), 1) for size in window_sizes
    ]


def _kind_of(character: str) -> int:
    category = unicodedata.category(character)
    default_kind = (
        _UPPER if category == "Lu" else _KIND_OF_CATEGORY.get(category[0], _SYMBOL)
    )
    return _KIND_OF_MARK.get(character, default_kind)


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model: preference probability is the logistic of the strength difference.

    Features are clipped to the `lowest` and `highest` values seen in training. Documents with a
    strength below `threshold` are rejected.
    """

    weights: np.ndarray | float = 0.0
    lowest: np.ndarray | float = -math.inf
    highest: np.ndarray | float = math.inf
    threshold: float = 0.0

    def strength(self, text: str = "text") -> Column:
        return map_texts(
            text, "double", lambda: partial(self._strength, QualityFeatureExtractor())
        )

    def measured_strength(self, features_col: str = "features") -> Column:
        """Compute the same value as `strength` from precomputed `QualityFeatureExtractor` output."""

        @F.arrow_udf("double")
        def compute_strength(batch: pa.Array) -> pa.Array:
            return pa.array(map(self._weigh, to_numpy_matrix(batch)), pa.float64())

        return compute_strength(features_col)

    def _strength(self, extractor: QualityFeatureExtractor, text: str) -> float:
        return self._weigh(extractor(text))

    def _weigh(self, features: np.ndarray) -> float:
        return math.fsum(features.clip(self.lowest, self.highest) * self.weights)


def featurize_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `label`, `features` and a text hash for every labelled document.

    Pairing, fitting and calibration all accept these rows in place of raw text, so each text is
    featurized once and never shuffled. Labels are resolved by `document_labels`.
    """
    doc_labels = document_labels(docs, labels)
    return materialize(
        _featurize_docs(docs, doc_labels.select("doc_id")).join(doc_labels, "doc_id"),
        "examples",
    )


def _featurize_docs(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return `features` and the text hash `draw` for `ids`, taking the minimum for duplicate ids."""
    if "text" in docs.columns:
        features = map_texts("text", "array<double>", QualityFeatureExtractor).alias(
            "features"
        )
        docs = (
            prefilter_by_keys(docs.select("doc_id", "text"), ids)
            .select("doc_id", F.struct(features, _draw(docs)).alias("measures"))
            .groupBy("doc_id")
            .agg(F.min("measures").alias("measures"))
            .select("doc_id", "measures.*")
        )
    return docs.join(ids, "doc_id")


def _draw(docs: DataFrame) -> Column:
    return F.xxhash64("text").alias("draw") if "text" in docs.columns else F.col("draw")


def preferences_from_labels(examples: DataFrame, num_rounds: int = 8) -> DataFrame:
    """Build pairs of `winner_id` (label 1) and `loser_id` (label 0) from labelled examples.

    Each round hashes the examples into small buckets and pairs each with an example of the opposite
    label from its bucket. Returns no pairs if either class is missing.
    """
    is_positive = F.col("label") == 1
    num_buckets = max(
        min(examples.agg(F.count_if(is_positive), F.count_if(~is_positive)).first())
        // 2,
        1,
    )
    bucketed = (
        examples.select("doc_id", "label", _draw(examples))
        .withColumn("turn", F.explode(F.lit(list(range(num_rounds)))))
        .withColumn("draw", F.xxhash64("draw", "turn"))
        .withColumn("group", F.pmod("draw", F.lit(num_buckets)))
    )
    counterparts = bucketed.groupBy(
        "turn", "group", (1 - F.col("label")).alias("label")
    ).agg(F.min(F.struct("draw", "doc_id")).getField("doc_id").alias("rival"))
    return bucketed.join(counterparts, ["turn", "group", "label"]).select(
        F.when(is_positive, F.col("doc_id"))
        .otherwise(F.col("rival"))
        .alias("winner_id"),
        F.when(is_positive, F.col("rival"))
        .otherwise(F.col("doc_id"))
        .alias("loser_id"),
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, *, ridge: float = 1e-3
) -> Ranker:
    """Fit a ranker by minimising the logistic loss on the feature differences of all pairs.

    `preferences` has `winner_id` and `loser_id`. Pairs are deduplicated, and those with an unknown
    id are ignored. If no pairs remain, every document gets the same strength.
    """
    id_cols = "winner_id", "loser_id"
    with scratch_folder(docs.sparkSession, "ranker") as scratch_dir:
        pairs = save(
            preferences.select(*id_cols).dropna().distinct(), f"{scratch_dir}/pairs"
        )
        ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
        features = save(
            _featurize_docs(docs, ids).select("doc_id", "features"),
            f"{scratch_dir}/features",
        )
        differences = save(
            pairs.join(features.toDF("winner_id", "winner"), "winner_id")
            .join(features.toDF("loser_id", "loser"), "loser_id")
            .select(
                F.zip_with(
                    "winner", "loser", lambda winner, loser: winner - loser
                ).alias("lead")
            ),
            f"{scratch_dir}/differences",
        )
        if differences.isEmpty():
            return Ranker()
        by_feature = features.select(F.posexplode("features")).groupBy("pos")
        _, min_values, max_values = zip(
            *sorted(by_feature.agg(F.min("col"), F.max("col")).collect())
        )
        return Ranker(
            _fit_logistic(differences, ridge),
            np.array(min_values),
            np.array(max_values),
        )


def _fit_logistic(differences: DataFrame | np.ndarray, ridge: float) -> np.ndarray:
    """Fit logistic regression by Newton's method, scaling features so they are penalised equally.

    Each iteration is one pass over all differences. Weights are rounded so that scores do not
    depend on the order in which the tasks' partial sums are added.
    """
    moments = _sum_over_rows(
        differences, lambda rows: np.append((rows**2).sum(axis=0), len(rows))
    )
    count = moments[-1]
    scales = np.sqrt(moments[:-1] / count) + 1e-2
    weights = np.zeros(len(scales))
    for _ in range(_NEWTON_STEPS):
        means = (
            _sum_over_rows(differences, partial(_gradient_and_hessian, scales, weights))
            / count
        )
        gradient = ridge * weights + means[0]
        hessian = means[1:]
        step = np.linalg.solve(hessian + ridge * np.eye(len(scales)), gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            break
    return weights.round(_WEIGHT_DIGITS) / scales


def _gradient_and_hessian(
    scales: np.ndarray, weights: np.ndarray, differences: np.ndarray
) -> np.ndarray:
    """Return the gradient (first row) and Hessian (remaining rows) of these pairs' summed loss."""
    scaled = differences / scales
    error_probs = np.exp(-np.logaddexp(0, scaled @ weights))
    return np.vstack(
        [-error_probs @ scaled, (scaled.T * (error_probs * (1 - error_probs))) @ scaled]
    )


def _sum_over_rows(
    rows: DataFrame | np.ndarray, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `sum_fn` to a local matrix, or to an array column using per-partition partial sums."""
    if isinstance(rows, np.ndarray):
        return sum_fn(rows)

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(
            sum_fn(to_numpy_matrix(batch[0])) for batch in batches if len(batch)
        )
        if np.ndim(partial_sum):
            yield pa.record_batch(
                {"shape": [partial_sum.shape], "share": [partial_sum.ravel()]}
            )

    partial_sums = rows.mapInArrow(
        sum_partition, "shape array<long>, share array<double>"
    ).collect()
    return np.sum([row.share for row in partial_sums], axis=0).reshape(
        partial_sums[0].shape
    )


def calibrate(
    ranker: Ranker, reference: DataFrame, quantile: float | None = None
) -> Ranker:
    """Return the ranker with its threshold at a `quantile` of the `reference` documents' strengths.

    `reference` may be a whole corpus. If no quantile is given, it must have a `label` column, and
    the quantile with the fewest misclassifications is used. The threshold lies midway between the
    strength at the quantile and the next lower one, so ties are never split.
    """
    label_cols = ["label"] if quantile is None else []
    strength = (
        ranker.strength() if "text" in reference.columns else ranker.measured_strength()
    )
    strengths = materialize(
        reference.select(strength.alias("strength"), *label_cols), "strengths"
    )
    quantile = _find_threshold_quantile(strengths) if quantile is None else quantile
    min_accepted = exact_quantile(strengths.select("strength"), quantile)
    (max_rejected,) = (
        strengths.filter(F.col("strength") < min_accepted)
        .agg(F.max("strength"))
        .first()
    )
    return replace(
        ranker,
        threshold=(
            min_accepted if max_rejected is None else (max_rejected + min_accepted) / 2
        ),
    )


def _find_threshold_quantile(strengths: DataFrame) -> float:
    """Find the strength quantile that minimises misclassifications.

    A split gains one for each negative example below it and loses one for each positive example.
    Each range partition finds its own best split, and only those are compared on the driver.
    """
    window = Window.partitionBy("range").orderBy("strength")
    gain_below, count_below = (
        F.sum(name).over(window) - F.col(name) for name in ("gain", "size")
    )
    partition_stats = (
        strengths.groupBy("strength")
        .agg(F.sum(1 - 2 * F.col("label")).alias("gain"), F.count("*").alias("size"))
        .repartitionByRange("strength")
        .withColumn("range", F.spark_partition_id())
        .withColumn(
            "cut", F.struct((-gain_below).alias("loss"), count_below.alias("below"))
        )
        .groupBy("range")
        .agg(F.min("cut"), F.sum("gain"), F.sum("size"))
    )
    best_split, total_gain, total_count = (0, 0), 0, 0
    for _, split, partition_gain, partition_size in sorted(partition_stats.collect()):
        best_split = min(
            best_split, (split.loss - total_gain, split.below + total_count)
        )
        total_gain = total_gain + partition_gain
        total_count = total_count + partition_size
    return best_split[1] / max(total_count, 1)


def score_quality(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Replace `text` with `strength`, `score` and `kept`, without a shuffle.

    `score` is the probability of being preferred to a document at the calibrated threshold, and
    `kept` is true when it is at least 0.5. Rows are scored independently, so a clean corpus keeps
    every row and an entirely low-quality one keeps none. Null or blank text scores zero.
    """
    has_text = strip_text(sanitize_text("text")) != ""
    with_strength = nest_columns(
        docs, "text", strength=ranker.strength(), written=has_text.cast("int")
    )
    scored = with_strength.withColumn(
        "score",
        logistic(with_strength.strength - ranker.threshold) * with_strength.written,
    )
    return unnest_columns(
        scored.withColumn("kept", F.col("score") >= 0.5), "strength", "score", "kept"
    )


def exact_quantile(values: DataFrame, quantile: float) -> float:
    """Return the exact `quantile` of a single column of finite values, or zero if it has none.

    Narrows the range with successive histograms, which avoids sorting the data and collects only
    the bins.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("A quantile must be between 0 and 1.")
    value = values[0]
    total, low, high = values.agg(F.count(value), F.min(value), F.max(value)).first()
    rank = min(round(quantile * total), total - 1)
    while low != high:
        bins = (
            values.filter(value.between(low, high))
            .groupBy(F.floor((value - low) / (high - low) * _HISTOGRAM_BINS))
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(bins.collect()):
            if rank < count:
                break
            rank -= count
    return low or 0.0
