"""Range partitioning that shuffles rows as compressed Parquet bundles.

Chart rows have highly repetitive names and keys, so a row-based shuffle is several times larger
than the same data in columnar form. To reduce shuffle size, the rows that one task sends to
another are serialized together as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# With more ranges, bundles may be too small to justify their Parquet metadata overhead.
MAX_BUNDLED_RANGES = 4000

_CHUNK_BYTES = 32 << 20
_SAMPLES_PER_RANGE = 100
_TIE_BREAK = "_tie_break"


def repartition_by_range_bundled(
    df: DataFrame, num_ranges: int, sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition `df` like `repartitionByRange`, but allow a skewed key to span partitions."""
    # Parquet rejects a null struct whose fields are declared non-nullable.
    nullable_schema = df.schema.toNullable()
    df = df.withColumns(
        {field.name: df[field.name].cast(field.dataType) for field in nullable_schema}
    )
    keyed_df = df.withColumn(_TIE_BREAK, F.hash(*df.columns))
    sort_keys = [*sort_cols, _TIE_BREAK]
    fraction = min(_SAMPLES_PER_RANGE * num_ranges / max(df.count(), 1), 1.0)
    sample = keyed_df.sample(fraction, seed=0).select(*sort_keys).toArrow()
    if not len(sample):
        return df
    limits = sample.take(
        _sort_indices(sample)[np.arange(1, num_ranges) * len(sample) // num_ranges]
    )
    bundles = keyed_df.mapInArrow(
        partial(_serialize_bundles, limits), "range int, bundle binary"
    )
    return bundles.repartitionById(num_ranges, "range").mapInArrow(
        _deserialize_bundles, df.schema
    )


def _sort_indices(keys: pa.Table) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(keys, sort_keys, null_placement="at_start").to_numpy()


def _assign_range_ids(chunk: pa.Table, limits: pa.Table) -> np.ndarray:
    """Return each row's range ID: the number of boundaries in `limits` at or below its key."""
    keys = chunk.select(limits.column_names).cast(limits.schema)
    sorted_indices = _sort_indices(pa.concat_tables([limits, keys]).combine_chunks())
    range_ids = np.empty(len(sorted_indices), np.int32)
    range_ids[sorted_indices] = np.cumsum(sorted_indices < len(limits))
    return range_ids[len(limits) :]


def _chunk_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_bundles(limits: pa.Table, batches: Batches) -> Batches:
    for chunk in _chunk_batches(batches):
        range_ids = _assign_range_ids(chunk, limits)
        # Drop the tie-breaker: it is an incompressible hash and is not used downstream.
        sorted_chunk = chunk.drop_columns(_TIE_BREAK).take(
            range_ids.argsort(kind="stable")
        )
        sizes = np.bincount(range_ids)
        offsets = sizes.cumsum() - sizes
        for range_id in np.flatnonzero(sizes):
            range_rows = sorted_chunk.slice(offsets[range_id], sizes[range_id])
            sink = pa.BufferOutputStream()
            pq.write_table(range_rows, sink, compression="zstd", write_statistics=False)
            bundle = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"range": pa.array([range_id], pa.int32()), "bundle": [bundle]}
            )


def _deserialize_bundles(batches: Batches) -> Batches:
    for batch in batches:
        for bundle in batch["bundle"]:
            parquet_file = pq.ParquetFile(pa.BufferReader(bundle.as_buffer()))
            yield from parquet_file.iter_batches(use_threads=False)
