"""Intermediate extraction steps as standalone queries, for debugging dropped pages and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartspark.functions import dates, text
from chartspark.sites import BILLBOARD, BUGS, SPOTIFY, Site
from chartspark.sources import pages
from chartspark.sources.tables import read_pages, read_table

_ITEM = ("page_id", "position")


def reporting_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spotify run's week key (Monday) and requested page date (Thursday)."""
    monday, thursday = dates.reporting_week(F.col("run_date"))
    runs = read_table(spark, data_dir, "crawl_runs").filter(
        F.col("site") == SPOTIFY.name
    )
    return runs.select(
        "run_id", "run_date", monday.alias("week_key"), thursday.alias("page_date")
    )


def drop_unavailable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages available for parsing, with the HTML replaced by its length."""
    available = pages.drop_unavailable_pages(read_table(spark, data_dir, "chart_pages"))
    return available.select(*pages.PAGE_COLUMNS, F.length("html").alias("html_length"))


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's validation status, item count and output row count."""
    parsed_pages = pages.extract_page_items(read_pages(spark, data_dir))
    validated = pages.validate_rows(
        parsed_pages.withColumn("item_count", F.array_size("items"))
    )
    return validated.select(
        *pages.PAGE_COLUMNS, "status", "item_count", F.size("rows").alias("row_count")
    )


def first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Billboard items within the chart depth as raw, unvalidated text."""
    parsed_pages = _read_page_items(spark, data_dir, BILLBOARD).withColumn(
        "items", pages.first_items(F.col("items"))
    )
    return _items(parsed_pages).select(*_ITEM, "rank", "title", "artist")


def id_from_handler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bugs item's click handler and the song ID extracted from it."""
    onclick = F.get("id_sources", 0)
    return _items(_read_page_items(spark, data_dir, BUGS)).select(
        *_ITEM,
        onclick.alias("onclick"),
        text.id_from_handler(onclick).alias("music_id"),
    )


def id_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spotify item's track link and the untruncated ID extracted from it."""
    link = pages.track_link(F.col("id_sources"))
    return _items(_read_page_items(spark, data_dir, SPOTIFY)).select(
        *_ITEM, link.alias("href"), text.id_from_url(link).alias("music_id")
    )


def join_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spotify item's untruncated credit, or null if it has no artist list."""
    return _items(_read_page_items(spark, data_dir, SPOTIFY)).select(
        *_ITEM,
        F.array_size("artists").alias("names_found"),
        text.join_artists(F.col("artists")).alias("credit"),
    )


def field_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Spotify item's raw rank and title, flagging missing primary elements."""
    return _items(_read_page_items(spark, data_dir, SPOTIFY)).select(
        *_ITEM,
        text.field_fallback(F.col("rank"), F.col("spare_rank")).alias("rank"),
        text.field_fallback(F.col("title"), F.col("spare_title")).alias("title"),
        F.isnull("rank").alias("rank_fell_back"),
        F.isnull("title").alias("title_fell_back"),
    )


def fit_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each Spotify item's rank and title to the schema, flagging truncated titles."""
    title = text.strip_text(F.col("title"))
    return field_fallback(spark, data_dir).select(
        *_ITEM,
        text.parse_rank(text.strip_text(F.col("rank"))).alias("music_rank"),
        text.truncate_to_length(title, SPOTIFY.title_length).alias("music_name"),
        (F.length(title) > SPOTIFY.title_length).alias("title_was_cut"),
    )


def _read_page_items(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    return pages.extract_page_items(
        read_pages(spark, data_dir).filter(F.col("site") == site.name)
    )


def _items(parsed_pages: DataFrame) -> DataFrame:
    exploded = parsed_pages.select(
        "page_id", F.posexplode("items").alias("index", "item")
    )
    return exploded.select("page_id", (F.col("index") + 1).alias("position"), "item.*")
