"""Streaming sink tables, stored as one directory per micro-batch and compacted periodically."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartspark.workspace import HadoopFileSystem, read_folders

# Compaction fan-in: this many directories of one tier are merged into one of the next tier.
FOLD_WIDTH = 8


class MicroBatchLog:
    """An append-only table in which each micro-batch is written exactly once.

    Each directory is named after the range of micro-batch ids it contains, and supersedes any
    directory whose range falls within its own.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folders = HadoopFileSystem(spark, path)
        self._written_here: set[range] = set()

    def write(self, rows: DataFrame, micro_batch_id: int) -> DataFrame:
        """Write a micro-batch idempotently and read back the committed rows."""
        span = range(micro_batch_id, micro_batch_id + 1)
        self._store(span, rows)
        return self._rows([span])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those preceding the in-progress micro-batch `before`."""
        return self._rows(
            [span for span in self._live() if before is None or span.stop <= before]
        )

    def fold(
        self,
        before: int,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact earlier directories, keeping the rows that `transform` returns.

        Call this first in each micro-batch. Compaction is tiered, so a row is rewritten only once
        per power of `FOLD_WIDTH`. Superseded directories from an earlier run are moved to
        `_replaced` instead of being deleted.
        """
        size = 1
        while before and before % (size * FOLD_WIDTH) == 0:
            size *= FOLD_WIDTH
        if size == 1:
            return
        target_span = range(before - size, before)
        source_spans = [span for span in self._live() if span.start in target_span]
        self._store(target_span, transform(self._rows(source_spans)).hint("rebalance"))
        for superseded in set(self._spans()) - set(self._live()):
            if superseded in self._written_here:
                self._folders.remove(self._folder(superseded))
            else:
                self._folders.move(
                    self._folder(superseded), self._folder(superseded, "_replaced/")
                )

    def _store(self, span: range, rows: DataFrame) -> None:
        if span not in self._spans():
            staging_path = f"{self.path}/_attempt-{uuid.uuid4().hex}"
            rows.to(self.schema).write.parquet(staging_path)
            self._folders.move(staging_path, self._folder(span))
            self._written_here.add(span)

    def _rows(self, spans: Sequence[range]) -> DataFrame:
        return read_folders(
            self.spark, self.schema, [self._folder(span) for span in spans]
        )

    def _folder(self, span: range, within: str = "") -> str:
        return f"{self.path}/{within}{span.start}-{span.stop}"

    def _spans(self) -> list[range]:
        names = (
            name for name in self._folders.children(self.path) if name[0].isdigit()
        )
        return [range(*map(int, name.split("-"))) for name in names]

    def _live(self) -> list[range]:
        spans = self._spans()
        return [
            a for a in spans if not any(a.start in b and len(b) > len(a) for b in spans)
        ]


class UpsertLog:
    """A merge-on-read table of the latest row per key. Micro-batches write only changed keys."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, key: Sequence[str]
    ) -> None:
        self._log = MicroBatchLog(spark, path, f"{columns}, delivery bigint")
        self._key = key

    def update(self, updates: DataFrame, micro_batch_id: int) -> None:
        self._log.fold(micro_batch_id, self._latest)
        self._log.write(
            updates.withColumn("delivery", F.lit(micro_batch_id)), micro_batch_id
        )

    def read(self) -> DataFrame:
        return self._latest(self._log.read()).drop("delivery")

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = (name for name in rows.columns if name not in self._key)
        latest_values = (
            F.max_by(name, "delivery").alias(name) for name in value_columns
        )
        return rows.groupBy(*self._key).agg(*latest_values).select(*rows.columns)
