"""Read input tables from a data directory, where each is a file or directory `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from chartspark.operators.entries import conform_entries, with_default_chart_id
from chartspark.sites import SITES, Site
from chartspark.sources.default_templates import default_page_templates
from chartspark.sources.schemas import SCHEMAS
from chartspark.workspace import HadoopFileSystem, spread


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Files without a `chart_id` get the default one."""
    return _fill_default_chart_id(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def _fill_default_chart_id(df: DataFrame) -> DataFrame:
    return with_default_chart_id(df) if "chart_id" in df.columns else df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return bool(HadoopFileSystem(spark, data_dir).find(f"{data_dir}/{name}.parquet"))


def has_only_pages(spark: SparkSession, data_dir: str) -> bool:
    """Check whether `data_dir` has pages but no chart history, as after importing saved pages."""
    return not has_table(spark, data_dir, "*_chart") and has_table(
        spark, data_dir, "chart_pages"
    )


def read_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page templates, falling back to the defaults if the table does not exist."""
    if has_table(spark, data_dir, "page_templates"):
        return read_table(spark, data_dir, "page_templates")
    return default_page_templates(spark)


def read_entries(
    spark: SparkSession, data_dir: str, sites: Iterable[Site] = SITES
) -> DataFrame:
    """Read the chart history of `sites` into a single DataFrame of entries."""
    return conform_entries(
        {site: read_table(spark, data_dir, site.table) for site in sites}
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved pages and distribute them across partitions.

    HTML compresses so well that a week of pages can fit in a single input split.
    """
    return spread(read_table(spark, data_dir, "chart_pages"), "page_id")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob can also match a single file.
    return _fill_default_chart_id(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def stream_entries(
    spark: SparkSession,
    data_dir: str,
    sites: Iterable[Site] = SITES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the chart rows of `sites` as a single stream of entries."""
    return conform_entries(
        {
            site: stream_table(spark, data_dir, site.table, files_per_batch)
            for site in sites
        }
    )
