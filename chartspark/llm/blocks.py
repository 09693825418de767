"""Tall matrices of vectors as MLlib block matrices, laid out to balance multiplication across tasks.

`BlockMatrix.multiply` assigns each task one square region of the result and holds all blocks of
that region in memory. With a single block column, one task would compute the whole scatter matrix.
Blocks are therefore arranged on a square grid, so that each task processes exactly one block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartspark.llm.bundles import unpack_values
from chartspark.llm.tasks import Batches, to_numpy_array, batch_by_weight

BLOCK_VALUES = 1 << 20
# Approximate block limit per multiplication, since each one lists its blocks on the driver.
BLOCKS_PER_CHUNK = 4096

_BLOCK_SCHEMA = StructType().add("number", "long").add("block", MatrixUDT())
_DENSE_MATRIX_TYPE = 1


class MatrixChunk:
    """A block matrix of `count` vectors centred on `mean`, from `bundles` with a contiguous `index`.

    Blocks are passed to and from MLlib as DataFrames, using the same calls that `BlockMatrix` makes
    internally. Its RDD interface would pickle every element.
    """

    def __init__(self, bundles: DataFrame, count: int, mean: np.ndarray) -> None:
        self.bundles, self._width = bundles, len(mean)
        self._context = bundles.sparkSession.sparkContext
        target_blocks = max(
            count * self._width / BLOCK_VALUES, self._context.defaultParallelism
        )
        self._side = math.ceil(math.sqrt(target_blocks))
        self._height = math.ceil(count / self._side**2)
        self._parts = _parts(bundles, self._height)
        row_bytes = F.length("values") / F.col("size")
        values = _slice_packed_rows("values", F.col("skipped"), row_bytes).alias(
            "values"
        )
        self._blocks = (
            self._parts.select("number", "place", "taken", values)
            .repartitionById(self._side**2, F.col("number").cast("int"))
            .mapInArrow(
                partial(_build_centred_blocks, self._height, mean), _BLOCK_SCHEMA
            )
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix X^T X. Each block's partial product gets its own grid cell."""
        left, right = (
            self._placed(self._side**2, F.col("number"), coord)
            for coord in self._cell()
        )
        partial_products = left.transpose().multiply(right).blocks
        return partial_products.map(lambda block: block[1].toArray()).treeReduce(
            add, depth=3
        )

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Multiply by `matrix` and return each bundle's `index` and `product`.

        `product` holds packed doubles, one slice per block. `matrix` is replicated per grid column.
        """
        side, height, (width, output_width) = self._side, self._height, matrix.shape
        factor = DenseMatrix(width, output_width, matrix.ravel("F"))
        replicas = self._context.range(side, numSlices=side).map(
            lambda i: ((i, i), factor)
        )
        diagonal = BlockMatrix(
            replicas, width, output_width, side * width, side * output_width
        )
        product = self._placed(side, *self._cell()).multiply(diagonal)

        def pack_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for (row, column), block in zip(
                    map(dict.values, batch[0].to_pylist()), batch[1]
                ):
                    values = (
                        to_numpy_array(block["values"].values)
                        .reshape(output_width, height)
                        .T.tobytes()
                    )
                    yield pa.record_batch(
                        {"number": [row * side + column], "values": [values]}
                    )

        blocks = callMLlibFunc(
            "getMatrixBlocks", product._java_matrix_wrapper._java_model
        )
        values = _slice_packed_rows(
            "values", F.col("place"), F.lit(8 * output_width)
        ).alias("values")
        sorted_slices = F.sort_array(F.collect_list(F.struct("number", "values")))[
            "values"
        ]
        return (
            self._parts.select("index", "number", "place", "taken")
            .join(
                blocks.mapInArrow(pack_blocks, "number long, values binary"), "number"
            )
            .select("index", "number", values)
            .repartition(side**2, "index")
            .groupBy("index")
            .agg(sorted_slices.alias("product"))
        )

    def _cell(self) -> tuple[Column, Column]:
        return F.floor(F.col("number") / self._side), F.col("number") % self._side

    def _placed(self, grid_rows: int, row: Column, column: Column) -> BlockMatrix:
        blocks = self._blocks.select(F.struct(row, column), "block")
        block_shape = self._height, self._width
        matrix_shape = grid_rows * self._height, self._side * self._width
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", blocks, *block_shape, *matrix_shape),
            *block_shape,
        )


def _parts(bundles: DataFrame, height: int) -> DataFrame:
    """Explode each bundle into one row per block `number` that it overlaps.

    Each row maps `taken` vectors from offset `skipped` in the bundle to offset `place` in the block.
    """
    bundle_start = F.col("index")
    bundle_end = F.col("index") + F.col("size")
    block_start = F.col("number") * height
    block_ids = F.sequence(
        F.floor(bundle_start / height), F.floor((bundle_end - 1) / height)
    )
    start = F.greatest(bundle_start, block_start)
    length = F.least(bundle_end, block_start + height) - start
    spans = {
        "skipped": start - bundle_start,
        "taken": length,
        "place": start - block_start,
    }
    return bundles.withColumn("number", F.explode(block_ids)).withColumns(spans)


def _slice_packed_rows(packed_col: str, start_row: Column, row_bytes: Column) -> Column:
    start, length = (
        (num_rows * row_bytes).cast("int") for num_rows in (start_row, F.col("taken"))
    )
    return F.substr(packed_col, start + 1, length)


def _build_centred_blocks(height: int, mean: np.ndarray, batches: Batches) -> Batches:
    """Build mean-centred blocks. The last block is zero-padded, which does not affect products."""
    blocks = defaultdict(lambda: np.zeros((height, len(mean))))
    for batch in batches:
        spans = (batch[name].to_pylist() for name in ("number", "place", "taken"))
        for block_id, offset, num_rows, values in zip(*spans, batch["values"]):
            vectors = unpack_values(values, num_rows, len(mean))
            np.subtract(vectors, mean, out=blocks[block_id][offset : offset + num_rows])
    metadata = {
        "type": _DENSE_MATRIX_TYPE,
        "numRows": height,
        "numCols": len(mean),
        "isTransposed": True,
    }
    for block_id, block in blocks.items():
        matrix = {**metadata, "values": block.ravel()}
        yield pa.record_batch(
            [[block_id], [matrix]], schema=to_arrow_schema(_BLOCK_SCHEMA)
        )


def iter_matrix_chunks(bundles: DataFrame, mean: np.ndarray) -> Iterator[MatrixChunk]:
    """Split saved bundles of a single width into consecutive chunks of bounded size.

    One count per writer task is enough to assign each bundle the `index` of its first vector.
    """
    task = F.col("task")
    task_sizes = sorted(bundles.groupBy(task).sum("size").collect())
    for chunk in batch_by_weight(
        task_sizes, itemgetter(1), BLOCKS_PER_CHUNK * BLOCK_VALUES // len(mean)
    ):
        task_ids, counts = zip(*chunk)
        offsets = np.zeros(task_ids[-1] - task_ids[0] + 1, np.int64)
        for task_id, offset in zip(task_ids, accumulate(counts, initial=0)):
            offsets[task_id - task_ids[0]] = offset
        chunk_bundles = bundles.where(task.between(task_ids[0], task_ids[-1]))
        index = F.get(F.lit(offsets), task - task_ids[0]) + F.col("before")
        yield MatrixChunk(chunk_bundles.withColumn("index", index), sum(counts), mean)
