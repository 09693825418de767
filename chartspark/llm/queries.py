"""Queries that run each operator on a full table in a data directory, with production parameters.

The directory holds `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each as
`<name>.parquet`. Vocabulary files are read from `tokenizer_dir`, by default `$TOKENIZER_DIR`.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.llm import (
    decontamination,
    embeddings,
    fingerprints,
    infilling,
    licenses,
    likelihood,
    packing,
    quality,
    simhash,
    toxicity,
    url_filters,
    warc,
    whitening,
)
from chartspark.llm.frames import sample_labelled_examples, labelled_texts
from chartspark.llm.lattice import Vocabulary
from chartspark.workspace import new_intermediate_path, save, spread

logger = logging.getLogger(__name__)

# End-of-document token id, appended to every packed document.
END_ID = 1

# Site rules as (verdict, host, path).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Patterns for spam and non-content pages, applied to URLs that match no site rule.
BLOCKED_PATTERNS = (
    "^casino^",
    "^porn^",
    "^viagra^",
    "/wp-login.php^",
    "/cart/*^checkout^",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {filename}."
        )
    return os.path.join(directory, filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_held_out(label_col: str) -> Column:
    return {"quality": _in_fold(1, 3), "toxic": _in_fold(0, 5)}[label_col]


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~_is_held_out(label_col))


def _select_predictions(
    scored: DataFrame, label_col: str, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def with_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    max_per_class: int | None = None,
) -> DataFrame:
    """Score `docs` with toxicity models fitted on all training labels in `data_dir`.

    If `max_per_class` is set, train on at most that many documents per label instead.
    """
    corpus = read(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "toxic")
    if max_per_class is None:
        examples = labelled_texts(corpus, labels)
    else:
        examples = sample_labelled_examples(corpus, labels, max_per_class)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples))


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score `docs` with a quality ranker fitted on all training labels in `data_dir`."""
    labels = _read_training_labels(spark, data_dir, "quality")
    examples = quality.featurize_examples(_read_texts(spark, data_dir), labels)
    ranker = quality.fit_ranker(examples, quality.preferences_from_labels(examples))
    return quality.score_quality(docs, quality.calibrate(ranker, examples))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split `docs` into chunks of at most 2048 tokens, with their token `ids` and a checksum."""
    tokenizer_path = _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    chunks = packing.chunk_documents(
        docs.select("doc_id", "text"), tokenizer_path, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata.

    Writes `archives`, their `catalog` and a `quarantine` log of damaged spans under `out_dir`.
    """
    base_dir = out_dir or new_intermediate_path(spark, "warc")
    logger.info("Archives and their logs go to %s", base_dir)
    pages = spread(read(spark, data_dir, "pages"), "page_id")
    num_written = warc.write_archives(pages, f"{base_dir}/archives")
    spans = warc.read_archives(spark, f"{base_dir}/archives")
    entries = save(warc.catalog(spans), f"{base_dir}/catalog")
    save(warc.get_quarantined_spans(entries), f"{base_dir}/quarantine")
    if (num_read := entries.filter(F.isnull("damage")).count()) != num_written:
        raise OSError(
            f"Wrote {num_written} records but read {num_read}. See {base_dir}/quarantine."
        )
    return warc.resolve_revisits(entries).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    texts = _read_texts(spark, data_dir)
    return simhash.near_duplicates(texts, shingle_words=4, max_distance=4)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component within its label."""
    vectors = read(spark, data_dir, "embeddings")
    clustered = embeddings.near_duplicates(vectors, threshold=0.98, within="label")
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under models trained on 80% of the documents."""
    model_path = _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    docs = _read_texts(spark, data_dir).withColumn("held_out", _in_fold(1, 5))
    vocabulary = Vocabulary.from_sentencepiece(model_path)
    return likelihood.score_documents(docs, vocabulary, ~F.col("held_out"), adapt=True)


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on two thirds of the labels."""
    scored = with_quality(spark, _read_texts(spark, data_dir), data_dir)
    return _select_predictions(scored, "quality", "strength")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and their distinct license ids."""
    license_ids = F.array_sort(F.array_distinct("notices.license_id")).alias("licenses")
    scanned = licenses.scan_licenses(_read_texts(spark, data_dir))
    return scanned.select(
        "doc_id", F.size("notices").alias("n_notices"), license_ids, "notices"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, returning one row per chunk."""
    return packing.pack_pieces(
        token_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using 80% of the labels as the training split."""
    scored = with_toxicity(
        spark, _read_texts(spark, data_dir), data_dir, toxicity.EXAMPLES_PER_CLASS
    )
    return _select_predictions(scored, "toxic", "toxic_loglik", "ordinary_loglik")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and return the match locations."""
    benchmark = read(spark, data_dir, "benchmark")
    scanned = decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark
    )
    similarity = F.coalesce(F.array_max("matches.similarity"), F.lit(0.0))
    return scanned.select(
        "doc_id", "contaminated", similarity.alias("similarity"), "matches"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each page's URL, with the site `rule` or `pattern` that decided it."""

    def create_literal_df(rows: list[tuple[str, ...]], *columns: str) -> DataFrame:
        literals = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
        return spark.range(1, numPartitions=1).select(F.inline(literals)).toDF(*columns)

    sites = create_literal_df(list(SITE_RULES), "verdict", "host", "path")
    patterns = create_literal_df(
        [("block", pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
    )
    rules = url_filters.compile_site_rules(sites).union(
        url_filters.compile_pattern_rules(patterns)
    )
    verdicts = url_filters.judge_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    is_site_rule = F.col("rule_kind") == "site"
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level split points, with hashes of its output and restored text."""
    indexed = infilling.index_boundaries(_read_texts(spark, data_dir), unit="line")
    restored = infilling.restore_text(F.col("output"), F.col("form"))
    return infilling.fill_in_middle(
        indexed, seed=7, percent=100, spm_percent=50
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, sampled from its words weighted by term frequency."""
    return fingerprints.fingerprint_texts(_read_texts(spark, data_dir)).drop("text")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite vector's first four whitened components, one row per vector and component.

    Vectors are quantised in steps of 1/256 and then deduplicated for the fit, so duplicates cannot
    bias it. `deviation` is the exact squared distance from the mean times the square of `n`, or
    null if that overflows 64 bits.
    """
    embedding = F.col("embedding")
    quantized = whitening.quantize_vector(embedding, 256).alias("embedding")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantized)
    model = whitening.fit_whitening(vectors.select(embedding).distinct(), 4)
    whitened = whitening.whiten(vectors, model).dropna(subset="whitened")
    first_whitened = F.array(
        *(F.first(F.get("whitened", axis)) for axis in range(len(model.variances)))
    )
    error = whitening.identity_error(
        whitened.groupBy(embedding).agg(first_whitened.alias("whitened"))
    )

    count = F.lit(model.count).cast("long")
    deviation = whitening.exact_deviation(embedding, model)
    components = whitened.withColumn("deviation", deviation).select(
        "*", F.posexplode("whitened")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


QUERIES = (
    warc_round_trip,
    simhash_near_duplicates,
    embedding_near_duplicates,
    lattice_likelihood,
    quality_ranking,
    license_scan,
    best_fit_packing,
    toxicity_scores,
    benchmark_contamination,
    url_verdicts,
    fill_in_middle,
    document_fingerprints,
    embedding_whitening,
)
