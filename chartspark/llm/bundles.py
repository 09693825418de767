"""Vector bundles: batches of vectors serialized into one binary row each, a few MB at most.

Spark converts, validates and writes arrays element by element, but copies binary values in bulk. A
bundle holds `size` vectors of the same `width`, with their `sums` and `values`. `task` is the task
that created it, and `before` is the number of vectors of that width the task had already packed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartspark.llm.tasks import Batches, to_numpy_array, limit_arrow_batch_size

_BUNDLE_SCHEMA = (
    "width long, size long, before long, sums array<double>, values binary, rows binary"
)
# By default, Parquet would buffer 100 bundles before its first size check.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#values": False,
    "parquet.column.statistics.enabled#rows": False,
}


def bundle(vectors: DataFrame) -> DataFrame:
    """Pack the `vector` column into `values` and all other columns into `rows`, without a shuffle.

    A vector that is null or contains a null or non-finite element gets width zero.
    """
    limit_arrow_batch_size()
    double_vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    return double_vectors.mapInArrow(_pack_bundles, _BUNDLE_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )


def save_bundles(bundles: DataFrame, path: str) -> DataFrame:
    """Write bundles to a new Parquet path in small row groups and read them back."""
    bundles.write.options(**_SMALL_ROW_GROUPS).parquet(path, compression="zstd")
    return bundles.sparkSession.read.schema(bundles.schema).parquet(path)


def finite_widths(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's length, or zero if it is null or has a null or non-finite element."""
    widths = to_numpy_array(vectors.value_lengths().fill_null(0)).copy()
    invalid_indices = np.flatnonzero(~np.isfinite(to_numpy_array(vectors.flatten())))
    widths[widths.cumsum().searchsorted(invalid_indices, "right")] = 0
    return widths


def unpack_values(values: pa.BinaryScalar, size: int, width: int) -> np.ndarray:
    buffer = values.as_buffer()
    return np.frombuffer(buffer, f"<f{len(buffer) // (size * width)}").reshape(
        size, width
    )


def unpack_rows(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def to_list_array(values: np.ndarray, widths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `widths`. Empty lists become null."""
    offsets = pa.array(np.append(0, widths.cumsum()), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=pa.array(widths == 0))


def _pack_bundles(batches: Batches) -> Batches:
    counts_by_width = Counter()
    for batch in batches:
        for rows, matrix in _group_by_width(batch):
            size, width = matrix.shape
            metadata = {
                "width": width,
                "size": size,
                "before": counts_by_width[width],
                "sums": matrix.sum(0),
            }
            payload = {"values": _pack_values(matrix), "rows": _pack_rows(rows)}
            yield pa.RecordBatch.from_pylist([metadata | payload])
            counts_by_width[width] += size


def _group_by_width(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    widths = finite_widths(batch["vector"])
    for width in np.unique(widths):
        mask = widths == width
        rows = batch if mask.all() else batch.filter(mask)
        values = to_numpy_array(rows["vector"].flatten()) if width else np.zeros(0)
        yield rows.drop_columns("vector"), values.reshape(len(rows), width)


def _pack_values(matrix: np.ndarray) -> bytes:
    """Serialize the matrix as float32 if that is lossless, otherwise as float64."""
    with np.errstate(over="ignore"):
        as_float32 = matrix.astype("<f4")
    return (
        as_float32 if (as_float32 == matrix).all() else matrix.astype("<f8")
    ).tobytes()


def _pack_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()
