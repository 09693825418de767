"""Document likelihood under a subword lattice model, with a word-unigram baseline.

Pieces never span whitespace, so a text's marginal probability is the product of the probabilities
of its words and the end-of-text marker. Each distinct word in the corpus is thus scored only once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.lattice import (
    END,
    PieceTrie,
    Vocabulary,
    expected_counts,
    log_marginals,
)
from chartspark.llm.tasks import Batches, to_numpy_array, batch_by_weight, map_texts
from chartspark.llm.words import tokenize_on_whitespace
from chartspark.workspace import materialize

_MAX_WORDS_IN_MEMORY = 500_000
_LATTICE_BYTES = 1 << 17
_TYPICAL_WORD_BYTES = 32


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """Count each distinct `word` in all documents (`uses`) and in training documents (`count`).

    Words are split on ASCII whitespace, with A-Z lowercased. An empty word marks each text's end.
    """
    flagged_docs = docs.select(
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
        training.alias("training"),
    )
    return (
        flagged_docs.mapInArrow(
            _count_partition_words, "word binary, uses long, count long"
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def _count_partition_words(batches: Batches) -> Batches:
    counts, held_out = Counter(), Counter()

    def flush() -> pa.RecordBatch:
        totals = np.fromiter(counts.values(), np.int64)
        train_counts = totals - np.fromiter(
            map(held_out.get, counts, repeat(0)), np.int64
        )
        words = pa.array(list(counts), pa.binary())
        counts.clear()
        held_out.clear()
        return pa.record_batch({"word": words, "uses": totals, "count": train_counts})

    for batch in batches:
        for text, is_training in zip(batch["text"], batch["training"].to_pylist()):
            tokens = [*tokenize_on_whitespace(text.as_py()), END]
            counts.update(tokens)
            if not is_training:
                held_out.update(tokens)
            if len(counts) >= _MAX_WORDS_IN_MEMORY:
                yield flush()
    yield flush()


def adapt_vocabulary(vocabulary: Vocabulary, word_counts: DataFrame) -> Vocabulary:
    """Re-estimate the piece weights from the training word counts, keeping the same pieces.

    Runs one expectation-maximization (EM) step, with the existing weights as a prior worth one
    observation per piece. The weights are unchanged if there are no training words.
    """

    def count_pieces(batches: Batches) -> Batches:
        trie = PieceTrie(vocabulary)
        piece_counts = np.zeros(len(vocabulary.pieces))
        for batch in batches:
            rows = zip(batch["word"].to_pylist(), batch["count"].to_pylist())
            for chunk in batch_by_weight(rows, lambda row: len(row[0]), _LATTICE_BYTES):
                words, counts = zip(*chunk)
                piece_counts += expected_counts(trie, words, np.array(counts))
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "used": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        word_counts.filter(F.col("count") > 0)
        .mapInArrow(count_pieces, "piece long, used double")
        .groupBy("piece")
        .agg(F.sum("used").alias("used"))
        .toArrow()
    )
    weights = len(vocabulary.pieces) * np.exp(vocabulary.log_weights)
    weights[to_numpy_array(totals["piece"])] += to_numpy_array(totals["used"])
    return Vocabulary(dict(zip(vocabulary.pieces, weights)))


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column | None = None,
    adapt: bool = False,
    max_common_words: int = 2_000_000,
) -> DataFrame:
    """Replace `text` with `score`, its log10 probability marginalized over all segmentations.

    Also adds a baseline fitted on the rows where `training` is true (all by default): `n_tokens`,
    the word count including the end marker; `n_known`, the tokens seen in training; `train_tokens`;
    and `base_score`, the log10 unigram probability with add-0.5 smoothing. With `adapt`, the piece
    weights are first fitted to those rows too, and `unadapted_score` uses the original weights. A
    null or blank text is scored as just the end marker. Memory is bounded for words of any length.

    Words with a relative frequency of at least 1 / `max_common_words` use a map-side lookup, which
    therefore has at most that many entries. The threshold scales with length for long words, which
    also bounds the lookup's size in bytes. The remaining words have no hot keys and are joined.
    """
    words = materialize(
        count_words(docs, F.lit(True) if training is None else training), "words"
    )
    totals = words.agg(F.sum("uses"), F.sum("count"), F.count_if(words["count"] > 0))
    total_tokens, train_tokens, train_vocab_size = totals.fillna(0).first()
    models = {"score": vocabulary}
    if adapt:
        models = {
            "score": adapt_vocabulary(vocabulary, words),
            "unadapted_score": vocabulary,
        }
    sum_cols = ("n_known", "base_score", *models)
    smoothed_prob = (words["count"] + 0.5) / (
        train_tokens + 0.5 * (train_vocab_size + 1)
    )
    length_factor = F.greatest(F.length("word") / _TYPICAL_WORD_BYTES, F.lit(1))
    is_common = words["uses"] >= length_factor * max(2, total_tokens / max_common_words)
    scored_words = materialize(
        words.select(
            "word",
            is_common.alias("common"),
            (words["count"] > 0).cast("long").alias("n_known"),
            F.log10(smoothed_prob).alias("base_score"),
            *(
                _log10_marginal(model)("word").alias(name)
                for name, model in models.items()
            ),
        ),
        "word-scores",
    )

    partial_scores = map_texts(
        "text",
        "n_tokens long, sums array<double>, rare array<struct<word: binary, times: int>>",
        partial(
            _common_word_sums, scored_words.filter("common").drop("common").toArrow()
        ),
    )
    nested_df = nest_columns(docs, "text", split=partial_scores).select(
        "row", "split.*"
    )
    nested_df = materialize(
        nested_df.withColumn("serial", F.monotonically_increasing_id()), "rare-words"
    )
    rare_sums = (
        nested_df.select("serial", F.inline("rare"))
        .join(scored_words.filter(~F.col("common")), "word")
        .groupBy("serial")
        .agg(*(F.sum(F.col("times") * F.col(name)).alias(name) for name in sum_cols))
    )
    sums = {
        name: F.col("sums")[i] + F.coalesce(name, F.lit(0))
        for i, name in enumerate(sum_cols)
    }
    sums["n_known"] = sums["n_known"].cast("long")
    scored_docs = nested_df.join(rare_sums, "serial", "left").withColumns(
        {**sums, "train_tokens": F.lit(train_tokens).cast("long")}
    )
    return unnest_columns(
        scored_docs, "n_tokens", "n_known", "train_tokens", "base_score", *models
    )


def _log10_marginal(vocabulary: Vocabulary) -> Callable[[str], Column]:
    @F.arrow_udf("double")
    def log10_marginal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trie = PieceTrie(vocabulary)
        for batch in batches:
            for chunk in batch_by_weight(batch.to_pylist(), len, _LATTICE_BYTES):
                yield pa.array(log_marginals(trie, chunk) / math.log(10))

    return log10_marginal


def _common_word_sums(common: pa.Table) -> Callable[[str], tuple]:
    word_to_index = {word: i for i, word in enumerate(common["word"].to_pylist())}
    values = np.column_stack([to_numpy_array(column) for column in common.columns[1:]])

    def score_common_words(text: str) -> tuple:
        tokens = [*tokenize_on_whitespace(text), END]
        indices = np.fromiter(
            map(word_to_index.get, tokens, repeat(-1)), np.int64, len(tokens)
        )
        rare_counts = Counter(compress(tokens, (indices < 0).tolist()))
        return (
            len(tokens),
            values[indices[indices >= 0]].sum(axis=0),
            list(rare_counts.items()),
        )

    return score_common_words
