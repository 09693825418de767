"""DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.workspace import (
    new_intermediate_path,
    materialize,
    save_and_clean_shuffle,
)

_HASH_RANGE = 2**62


def nest_columns(df: DataFrame, *drop_cols: str, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with temporary columns."""
    row = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in df.drop(*drop_cols).columns)
    )
    return df.select(
        row.alias("row"), *(column.alias(name) for name, column in temp_cols.items())
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append `result_cols`, which replace any of the same name."""
    names = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in names), *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    expanded_df = nest_columns(df, result=struct_col).select("row", "result.*")
    return unnest_columns(expanded_df, *expanded_df.columns[1:])


def logistic(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def sample(distinct_df: DataFrame, size: int, total: int | None = None) -> DataFrame:
    """Sample at most `size` of the `total` rows by hash, independently of partitioning."""
    total = distinct_df.count() if total is None else total
    row_hash = F.pmod(F.xxhash64(*distinct_df.columns), F.lit(_HASH_RANGE))
    # Without the filter, every partition would send `size` rows to the task applying the limit.
    fraction = (2 * size + 64) / max(total, 1)
    return (
        distinct_df.filter(row_hash < fraction * _HASH_RANGE)
        .orderBy(row_hash)
        .limit(size)
    )


def document_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `label` for each labelled `doc_id` in `docs`.

    `labels` has `doc_id` and `label`; values other than 0 and 1 are ignored. Conflicting labels
    for an id resolve to 1.
    """
    return materialize(
        labels.filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label")),
        "labels",
    )


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `label` and `text` for every labelled document.

    Labels are resolved by `document_labels`. An id with several texts keeps the first in sort order.
    """
    doc_labels = document_labels(docs, labels).hint("shuffle_hash")
    labelled_docs = docs.select("doc_id", "text").join(doc_labels, "doc_id")
    texts = labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return save_and_clean_shuffle(
        texts, new_intermediate_path(docs.sparkSession, "labelled")
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, per_class: int = 5000
) -> DataFrame:
    """Sample at most `per_class` training documents per label, as `doc_id`, `label` and `text`.

    Labels are resolved by `document_labels`. An id with several texts keeps the first in sort order.
    """
    doc_labels = document_labels(docs, labels)
    class_counts = doc_labels.select(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    negatives, positives = (
        sample(doc_labels.filter(F.col("label") == label), per_class, count)
        for label, count in enumerate(class_counts)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text")),
        "sample",
    )
