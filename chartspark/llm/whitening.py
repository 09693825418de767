"""PCA whitening for embeddings: centre, project onto principal axes and scale to unit variance.

The scatter matrix and the projection use distributed block matrix multiplication. Only a d x d
matrix, where d is the embedding dimension, is collected to the driver for eigendecomposition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from chartspark.llm.blocks import iter_matrix_chunks
from chartspark.llm.bundles import (
    bundle,
    finite_widths,
    to_list_array,
    save_bundles,
    unpack_rows,
)
from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.tasks import Batches, to_numpy_array, limit_arrow_batch_size
from chartspark.workspace import new_intermediate_path, read_folders, scratch_folder

# Variances below this fraction of the largest are indistinguishable from rounding error.
_VARIANCE_TOLERANCE = 1e-12
# The largest double that fits in an int64.
_MAX_INT64_FLOAT = np.nextafter(2.0**63, 0)


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on `count` vectors.

    `sums` holds the per-dimension totals. The columns of `axes` are the principal axes, ordered
    by descending `variances`.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.count

    @property
    def matrix(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def quantize_vector(vector: Column, scale: int) -> Column:
    """Scale a vector and floor it to integers, so near-duplicates match and sums are exact.

    Return null if the vector is null, empty or contains a null or non-finite value.
    """
    limit_arrow_batch_size()

    @F.arrow_udf("array<long>")
    def quantize(vectors: pa.Array) -> pa.Array:
        widths = finite_widths(vectors)
        max_abs = _MAX_INT64_FLOAT / scale
        values = to_numpy_array(vectors.filter(widths > 0).flatten()).clip(
            -max_abs, max_abs
        )
        return to_list_array(np.floor(scale * values).astype(np.int64), widths)

    return quantize(vector.cast("array<double>"))


def exact_deviation(quantized_vector: Column, model: WhiteningModel) -> Column:
    """Return an integer vector's squared distance from the mean, multiplied by `model.count**2`.

    Return null on int64 overflow, or if the vector is null or not of the fitted dimension.
    """
    count, sums = model.count, model.sums
    int_sums = np.array([int(total) % 2**64 for total in sums], np.uint64).view(
        np.int64
    )

    @F.arrow_udf("long")
    def compute_deviation(vectors: pa.Array) -> pa.Array:
        is_valid = finite_widths(vectors) == (len(sums) or -1)
        matrix = to_numpy_array(vectors.filter(is_valid).flatten()).reshape(
            is_valid.sum(), len(sums)
        )
        # Integer arithmetic wraps modulo 2**64, so detect overflow with a floating-point estimate.
        wrapped = np.square(count * matrix - int_sums).sum(axis=1)
        estimate = np.square(float(count) * matrix - sums).sum(axis=1)
        exact = np.full(len(vectors), -1, np.int64)
        exact[is_valid] = np.where(estimate < 1.5 * 2**63, wrapped, -1)
        return pa.array(exact, mask=exact < 0)

    return compute_deviation(quantized_vector.cast("array<long>"))


def fit_whitening(
    vectors: DataFrame, max_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to `max_components` axes on all finite vectors of the most common dimension.

    Every row contributes, so deduplicate first if needed. Zero-variance axes are dropped, so an
    empty input or a single vector yields none. Equal variances get arbitrary orthogonal axes, and
    each axis is signed so that its largest-magnitude entry is positive. Ties for the most common
    dimension go to the larger one.
    """
    count, sums, covariance = _compute_moments(vectors, column)
    variances, axes = np.linalg.eigh(covariance)
    rounding_error = (_VARIANCE_TOLERANCE * np.linalg.norm(sums / max(count, 1))) ** 2
    significant = np.flatnonzero(
        variances > _VARIANCE_TOLERANCE * variances.max(initial=0) + rounding_error
    )
    selected = significant[::-1][:max_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[selected]]
    return WhiteningModel(
        count,
        sums,
        variances[selected],
        axes[:, selected] * signs,
        float(covariance.trace()),
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a `whitened` array column with one value per component.

    It is null for vectors that are null, non-finite or not of the fitted dimension. Duplicate rows
    are preserved. Output is written to shared storage in chunks to limit recomputation after an
    executor failure.
    """
    spark = vectors.sparkSession
    rows = nest_columns(vectors, vector=F.col(column))
    is_valid = (F.col("width") == len(model.sums)) & (F.col("width") > 0)
    has_axes = bool(len(model.variances))
    output_dir = new_intermediate_path(spark, "whitened")
    with scratch_folder(spark, "vectors") as scratch_dir:
        bundles = save_bundles(bundle(rows), scratch_dir)
        paths = [f"{output_dir}/unprojected"]
        empty_product = F.when(is_valid, F.array().cast("array<binary>")).alias(
            "product"
        )
        unprojected = save_bundles(
            bundles.filter(~(is_valid & has_axes)).select("rows", empty_product),
            paths[0],
        )
        for chunk in (
            iter_matrix_chunks(bundles.filter(is_valid), model.mean) if has_axes else ()
        ):
            projected = chunk.bundles.join(
                chunk.times(model.matrix).hint("merge"), "index"
            )
            paths.append(f"{output_dir}/slab-{len(paths)}")
            save_bundles(projected.select(*unprojected.columns), paths[-1])
    schema = StructType([rows.schema["row"]]).add("whitened", ArrayType(DoubleType()))
    return unnest_columns(
        read_folders(spark, unprojected.schema, paths).mapInArrow(
            _unpack_batches, schema
        ),
        "whitened",
    )


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices."""
    covariance = _compute_moments(vectors, column)[2]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _compute_moments(
    vectors: DataFrame, column: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count, per-dimension sums and population covariance matrix."""
    with scratch_folder(vectors.sparkSession, "vectors") as scratch_dir:
        bundles = save_bundles(
            bundle(vectors.select(F.col(column).alias("vector"))), scratch_dir
        )
        width_counts = (
            bundles.filter(F.col("width") > 0)
            .groupBy("width")
            .agg(F.sum("size").alias("count"))
        )
        if not (
            most_common := width_counts.orderBy(
                F.desc("count"), F.desc("width")
            ).first()
        ):
            return 0, np.zeros(0), np.zeros((0, 0))
        width, count = most_common
        valid_bundles = bundles.filter(F.col("width") == width)
        totals = (
            valid_bundles.select(F.posexplode("sums"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
        sums = np.array([total for _, total in sorted(totals)])
        return (
            count,
            sums,
            sum(
                chunk.scatter()
                for chunk in iter_matrix_chunks(valid_bundles, sums / count)
            )
            / count,
        )


def _unpack_batches(batches: Batches) -> Batches:
    for batch in batches:
        for packed_rows, product_blocks in zip(
            batch["rows"], batch["product"].to_pylist()
        ):
            rows = unpack_rows(packed_rows)
            values = np.frombuffer(b"".join(product_blocks or ()))
            if product_blocks:
                whitened = to_list_array(
                    values, np.full(len(rows), len(values) // len(rows))
                )
            else:
                whitened = pa.array(
                    [product_blocks] * len(rows), pa.list_(pa.float64())
                )
            yield rows.append_column("whitened", whitened)
