"""Helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

_CHARACTERS_PER_BATCH = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured.

    Each batch has several off-heap copies, in the JVM and in Python, and both retain that memory
    afterwards. Batches of full texts would always reach Spark's default of 64 MB.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "2m")


def sanitize_text(col_name: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def map_texts(
    text: str, returns: str, prepare: Callable[[], Callable[[str], object]]
) -> Column:
    """Apply a function to each value of a text column. `prepare` builds it once per task."""
    return map_text_lists(text, returns, lambda: partial(map, prepare()))


def map_text_lists(
    text: str, returns: str, prepare: Callable[[], Callable[[list[str]], Iterable]]
) -> Column:
    """Like `map_texts`, but the function maps a list of texts, a few MB in total, to their results.

    Texts are sent to Python in Arrow batches. Nulls become empty strings, and invalid UTF-8 becomes
    replacement characters.
    """
    limit_arrow_batch_size()
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or prepare()
            texts = (value.as_py() for value in batch)
            for chunk in batch_by_weight(texts, len, _CHARACTERS_PER_BATCH):
                yield pa.array(list(batch_fn(chunk)), arrow_type)

    return process_batches(sanitize_text(text))


def batch_by_weight(
    items: Iterable, weight_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive `items` into batches, yielding each once its weight reaches `limit`."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= limit:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def runs(batches: Batches, key_cols: Sequence[str]) -> Iterator[tuple[tuple, Batches]]:
    """Yield each key with its rows. Batches must be sorted by the integer columns `key_cols`."""

    def split_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack(
                [to_numpy_array(batch[name]) for name in key_cols]
            )
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(key_values[start].tolist()), batch[start:end]

    for key, group in groupby(split_by_key(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that begin at `starts[i]` and are `step` apart."""
    offsets = counts.cumsum() - counts
    return (starts - offsets * step).repeat(counts) + np.arange(
        0, counts.sum() * step, step
    )


def to_numpy_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_numpy_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return to_numpy_array(list_array.flatten()).reshape(len(list_array), -1)
