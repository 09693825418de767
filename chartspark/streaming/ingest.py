"""Streaming ingestion of chart pages and staged load batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from chartspark.sites import SITES, Site
from chartspark.sources.loads import check_batches, rejected_batches
from chartspark.sources.pages import (
    EXTRACTED,
    PAGE_COLUMNS,
    extract_page_items,
    validate_rows,
)
from chartspark.sources.schemas import SCHEMAS
from chartspark.streaming import runner
from chartspark.streaming.logs import MicroBatchLog
from chartspark.warehouse.loading import load_batches
from chartspark.warehouse.raw import ChartTable
from chartspark.workspace import run_concurrently

_EXTRACTED_COLUMNS = (
    "page_id bigint, run_id bigint, site string, country_code string, position int, music_rank int,"
    " music_id string, music_name string, artist_name string, status string"
)


class PageExtractor:
    """Extracts chart rows from a stream of pages from all sites, with exactly-once output.

    Chart rows and pages without rows go to one file sink, partitioned by page status, so each page
    is parsed once and both outputs are committed together.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sites: Sequence[Site] = SITES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.sites = sites

    def start(self, pages: DataFrame, every: str | None = None) -> StreamingQuery:
        parsed = validate_rows(extract_page_items(pages), self.sites)
        rows = parsed.select(*PAGE_COLUMNS, F.inline_outer("rows"), "status").drop(
            "complete"
        )
        writer = rows.writeStream.partitionBy("status").option(
            "path", f"{self.folder}/pages"
        )
        return runner.start(self.spark, writer.format("parquet"), self.folder, every)

    def rows(self) -> DataFrame:
        return self._written().filter(F.col("status") == EXTRACTED).drop("status")

    def barren_pages(self) -> DataFrame:
        """Return the pages that produced no rows, with the reason in `status`."""
        return (
            self._written()
            .filter(F.col("status") != EXTRACTED)
            .select(*PAGE_COLUMNS, "status")
        )

    def _written(self) -> DataFrame:
        return self.spark.read.schema(_EXTRACTED_COLUMNS).parquet(
            f"{self.folder}/pages"
        )


class BatchLoader:
    """Loads incoming batches into raw tables, using each site's write mode.

    Runs the batch loader once per micro-batch. Applied batch ids and latest versions are tracked in
    each table's load log rather than in streaming state, so late batches, redeliveries and restarts
    produce the same table as a single full load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tables: Sequence[ChartTable]
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = tables
        schema = StructType(
            [*SCHEMAS["load_batches"], StructField("verdict", StringType())]
        )
        self._rejected = MicroBatchLog(spark, f"{folder}/rejected_batches", schema)

    def start(self, batches: DataFrame, every: str | None = None) -> StreamingQuery:
        return runner.start_foreach_batch(batches, self._load, self.folder, every)

    def rejected_batches(self) -> DataFrame:
        """Return the rejected batches from all sites in full, with the reason in `verdict`."""
        return self._rejected.read().dropDuplicates(["batch_id"])

    def _load(self, batches: DataFrame, micro_batch_id: int) -> None:
        self._rejected.fold(micro_batch_id)
        self._rejected.write(rejected_batches(check_batches(batches)), micro_batch_id)
        run_concurrently(
            self.spark, lambda table: load_batches(table, batches), self.tables
        )
