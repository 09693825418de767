"""Turn raw documents into packed training sequences, writing one table per stage.

Every stage takes a session, the previous stage's output, and the data directory that contains the
labelled documents and the benchmark. All stages but the last only filter rows, preserving every
input column and its values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.llm import decontamination, packing, queries, simhash
from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.workspace import (
    HadoopFileSystem,
    new_intermediate_path,
    own_intermediates,
    new_sortable_id,
    save,
    spread,
)

logger = logging.getLogger(__name__)

_FINISHED = "_FINISHED"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts more likely under the toxic language model. Keep null, empty or duplicate rows."""
    scored_df = queries.with_toxicity(spark, _select_text_and_row(docs), sf_dir)
    return unnest_columns(scored_df.filter(~F.col("toxic")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those scoring below a quantile of the labelled documents.

    Duplicate rows are either all kept or all dropped.
    """
    return unnest_columns(
        queries.with_quality(spark, _select_text_and_row(docs), sf_dir).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or SimHash duplicates. Null and blank texts are one group."""
    return simhash.drop_near_duplicates(
        spread(docs, "doc_id"), shingle_words=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep null, empty or duplicate rows."""
    benchmark_df = queries.read(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(spread(docs, "doc_id"), benchmark_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text becomes one EOS token.

    Every row is packed, even with a duplicate or null ID. Chunks keep their token `ids`, which
    `packing.assemble_sequences` concatenates and pads.
    """
    packed_df = packing.pack_pieces(
        queries.token_pieces(spread(docs, "doc_id")), shard_size=5000
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage is checkpointed, so executor loss does not recompute earlier stages. With `out_dir`,
    all checkpoints are kept, and a rerun on the same input resumes after the last completed stage.
    Otherwise they are written under the shared root, and each is deleted once the next is complete.
    """
    docs = queries.read(spark, sf_dir, "documents")
    previous_dir = None
    root = out_dir or new_intermediate_path(spark, "pipeline")
    fs = HadoopFileSystem(spark, root)
    for name, stage in STAGES:
        if not previous_dir and (markers := fs.find(f"{root}/{name}/*/{_FINISHED}")):
            docs = spark.read.parquet(markers[-1].removesuffix(_FINISHED))
            continue
        stage_dir = f"{root}/{name}/{new_sortable_id()}"
        with own_intermediates(spark):
            docs = save(stage(spark, docs, sf_dir), stage_dir)
        fs.mark(f"{stage_dir}/{_FINISHED}")
        logger.info("Wrote the stage %s to %s", name, stage_dir)
        if previous_dir and not out_dir:
            fs.remove(previous_dir)
        previous_dir = stage_dir
    return docs


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row, so score columns cannot overwrite input columns."""
    return nest_columns(spread(docs, "doc_id"), text=F.col("text"))
