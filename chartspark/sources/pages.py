"""Parse saved chart pages into chart rows, in one pass and without a shuffle.

Invalid items are handled per site. For Billboard and Spotify, only the item is dropped. For Bugs,
an incomplete item is dropped, but an invalid rank fails the page. For Genie, any invalid item
fails the page.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chartspark.functions import text
from chartspark.operators.joins import prefilter_by_keys
from chartspark.sites import BILLBOARD, BUGS, CHART_DEPTH, GENIE, SITES, SPOTIFY, Site
from chartspark.sources import markup
from chartspark.workspace import spread

# Spotify's English and Korean messages for a week that has no chart.
NO_DATA_NOTICES = ("No data available", "데이터를 사용할 수 없습니다")
# Spotify's placeholder for an unknown title or artist.
UNKNOWN_NAME = "N/A"

# Page statuses. Only an extracted page has rows.
EXTRACTED = "extracted"
NO_ITEMS = "no_items"
BROKEN = "broken"
NO_DATA = "no_data"
HTTP_ERROR = "http_error"
FETCH_FAILED = "fetch_failed"
UNKNOWN_SITE = "unknown_site"

PAGE_COLUMNS = ("page_id", "run_id", "site", "country_code")

_MAX_FILTER_FILES = 20_000

_IdAndNames = tuple[Column, Column, Column]


def unavailable_status() -> Column:
    """Return the reason to skip parsing a page, or null. HTTP status is checked only for Bugs."""
    site, html = F.col("site"), F.col("html")
    has_english_notice, has_korean_notice = (
        html.contains(notice) for notice in NO_DATA_NOTICES
    )
    return (
        F.when(~site.isin(*(known_site.name for known_site in SITES)), UNKNOWN_SITE)
        .when(html.isNull(), FETCH_FAILED)
        .when((site == BUGS.name) & (F.col("http_status") >= 400), HTTP_ERROR)
        .when(
            (site == SPOTIFY.name) & (has_english_notice | has_korean_notice), NO_DATA
        )
    )


def drop_unavailable_pages(pages: DataFrame) -> DataFrame:
    return pages.where(unavailable_status().isNull())


def filter_pages_by_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Prefilter pages to those of `runs` without shuffling the full archive.

    The run ids are broadcast if there are few enough. Otherwise the result may include pages from
    other runs, which are dropped by the joins that follow parsing.
    """
    ids = runs.select("run_id")
    return spread(
        prefilter_by_keys(_filter_to_run_files(pages, ids), ids), "page_id", scan=pages
    )


def _filter_to_run_files(pages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Prune input files by scanning only `run_id`, to avoid reading HTML from unrelated files."""
    if len(pages.inputFiles()) < 2:
        return pages
    try:
        file_path = pages.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return pages
    run_files = pages.select("run_id", file_path.alias("file")).join(
        run_ids, "run_id", "left_semi"
    )
    files = [
        row.file
        for row in run_files.select("file").distinct().take(_MAX_FILTER_FILES + 1)
    ]
    return (
        pages.where(file_path.isin(files)) if len(files) <= _MAX_FILTER_FILES else pages
    )


def extract_page_items(pages: DataFrame) -> DataFrame:
    """Replace `html` with its raw `items`, recording any skip reason in `unavailable`."""
    flagged = pages.withColumn("unavailable", unavailable_status()).withColumn(
        "html", F.when(F.col("unavailable").isNull(), F.col("html"))
    )
    schema = flagged.drop("html").schema.add(
        "items", from_arrow_type(markup.ITEMS_TYPE)
    )
    return flagged.mapInArrow(markup.find_items, schema)


def first_items(items: Column, count: int = CHART_DEPTH) -> Column:
    """Take the first `count` items in document order. Later items never replace dropped ones."""
    return F.slice(items, 1, count)


def item_count() -> Column:
    """Return how many of a page's raw `items` are expected to become rows."""
    items = F.when(F.col("site") == BILLBOARD.name, first_items(F.col("items")))
    return F.coalesce(F.array_size(items.otherwise(F.col("items"))), F.lit(0))


def track_link(links: Column, site: Site = SPOTIFY) -> Column:
    """Return the first track URL among an item's links."""
    return F.get(F.filter(links, lambda href: href.contains(site.track_link)), 0)


def parse_pages(pages: DataFrame, site: Site | None = None) -> DataFrame:
    """Parse the pages of `site` (default: all sites), replacing `html` with `status` and `rows`."""
    if site is None:
        return validate_rows(extract_page_items(pages))
    return validate_rows(
        extract_page_items(pages.where(F.col("site") == site.name)), [site]
    )


def validate_rows(page_items: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Clean each page's raw items and apply its site's validation rules."""

    def by_site(expression: Callable[[Site], Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("site") == site.name, expression(site)) for site in sites)
        )

    validated = page_items.withColumn("items", by_site(_clean_items)).withColumns(
        {"spoiled": by_site(_has_fatal_item), "rows": F.filter("items", _is_valid)}
    )
    is_valid = ~F.coalesce("spoiled", F.lit(True))
    status = (
        F.when(~is_valid, BROKEN)
        .when(F.size("rows") > 0, EXTRACTED)
        .otherwise(NO_ITEMS)
    )
    return validated.withColumns(
        {
            "status": F.coalesce("unavailable", status),
            "rows": F.when(is_valid, F.col("rows")).otherwise(F.array()),
        }
    ).drop("items", "spoiled", "unavailable")


def explode_page_rows(parsed: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode parsed pages into chart rows, retaining `keep_columns` (default: `PAGE_COLUMNS`)."""
    # With a plain inline, Spark would infer a filter that re-evaluates all the cleaning.
    rows = parsed.select(*(keep_columns or PAGE_COLUMNS), F.inline_outer("rows"))
    return rows.dropna(subset="position").drop("complete")


def extract_rows(parsed: DataFrame, site: Site) -> DataFrame:
    """Explode one site's pages into chart rows, dropping columns that are always null for it."""
    rows = explode_page_rows(parsed).drop("site")
    rows = rows if site.has_markets else rows.drop("country_code")
    return rows if site.has_ids else rows.drop("music_id")


def is_broken() -> Column:
    """Check whether a page failed fetching, parsing or validation, as opposed to being empty."""
    return F.col("status").isin(BROKEN, FETCH_FAILED)


def get_broken_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(is_broken()).drop("rows")


def _clean_items(site: Site) -> Column:
    """Convert raw items to numbered rows; `complete` means rank, title and artist are present."""

    def clean_item(item: Column, index: Column) -> Column:
        rank = text.field_fallback(item["rank"], item["spare_rank"])
        music_id, title, artist = _FIELD_CLEANERS[site.name](item, site)
        return F.struct(
            (index + 1).alias("position"),
            text.parse_rank(text.strip_text(rank)).alias("music_rank"),
            music_id.alias("music_id"),
            title.alias("music_name"),
            artist.alias("artist_name"),
            (rank.isNotNull() & title.isNotNull() & artist.isNotNull()).alias(
                "complete"
            ),
        )

    items = F.col("items")
    return F.transform(
        first_items(items) if site.name == BILLBOARD.name else items, clean_item
    )


def _is_valid(row: Column) -> Column:
    return row["complete"] & row["music_rank"].isNotNull()


def _has_fatal_item(site: Site) -> Column:
    """Check whether an invalid item fails the whole page; null if required markup is missing."""
    fatal_checks = {
        BUGS.name: lambda row: row["complete"] & row["music_rank"].isNull(),
        GENIE.name: lambda row: ~_is_valid(row),
    }
    return F.exists("items", fatal_checks.get(site.name, lambda row: F.lit(False)))


def _billboard_fields(item: Column, site: Site) -> _IdAndNames:
    null_id = F.lit(None).cast("string")
    return null_id, text.strip_text(item["title"]), text.strip_text(item["artist"])


def _bugs_fields(item: Column, site: Site) -> _IdAndNames:
    music_id = text.id_from_handler(F.get(item["id_sources"], 0))
    return music_id, text.strip_text(item["title"]), text.strip_text(item["artist"])


def _genie_fields(item: Column, site: Site) -> _IdAndNames:
    title = text.replace_text(item["title"], "\n", "")
    return (
        F.get(item["id_sources"], 0),
        text.strip_text(title),
        text.strip_text(item["artist"]),
    )


def _spotify_fields(item: Column, site: Site) -> _IdAndNames:
    music_id = text.id_from_url(track_link(item["id_sources"], site))
    title = text.strip_text(text.field_fallback(item["title"], item["spare_title"]))
    joined_artists = text.join_artists(item["artists"])
    credit = text.field_fallback(joined_artists, text.strip_text(item["artist"]))
    return (
        text.truncate_to_length(music_id, site.length_limits["music_id"]),
        F.when(
            title != UNKNOWN_NAME, text.truncate_to_length(title, site.title_length)
        ),
        F.when(
            ~credit.isin("", UNKNOWN_NAME),
            text.truncate_to_length(credit, site.credit_length),
        ),
    )


_FIELD_CLEANERS = {
    BILLBOARD.name: _billboard_fields,
    BUGS.name: _bugs_fields,
    GENIE.name: _genie_fields,
    SPOTIFY.name: _spotify_fields,
}
