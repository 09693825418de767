"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chartspark.sites import SITES, Site

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def raw_schema(site: Site) -> StructType:
    """Return the schema of a site's raw table.

    Each row is a song's rank on one chart in one period. `basedt` is a string, normally yyyyMMdd.
    """
    market_columns = {"country_code": TEXT} if site.has_markets else {}
    return _columns(
        basedt=TEXT,
        **market_columns,
        music_id=TEXT,
        music_name=TEXT,
        music_rank=INT,
        artist_name=TEXT,
        chart_id=LONG,
    )


_STAGED_RECORD = _columns(
    country_code=TEXT, music_id=TEXT, music_name=TEXT, rank_text=TEXT, artist_name=TEXT
)

SCHEMAS = {
    **{site.table: raw_schema(site) for site in SITES},
    "crawl_runs": _columns(
        run_id=LONG,
        site=TEXT,
        chart_id=LONG,
        run_kind=TEXT,
        run_date=DATE,
        range_end=DATE,
        grain=TEXT,
        started_at=TIME,
    ),
    "chart_pages": _columns(
        page_id=LONG,
        run_id=LONG,
        site=TEXT,
        country_code=TEXT,
        page_no=INT,
        fetched_at=TIME,
        http_status=INT,
        html=TEXT,
    ),
    "load_batches": _columns(
        batch_id=LONG,
        site=TEXT,
        chart_id=LONG,
        basedt=TEXT,
        staged_at=TIME,
        records=ArrayType(_STAGED_RECORD),
    ),
    "song_pairs": _columns(
        pair_id=LONG,
        left_site=TEXT,
        left_title=TEXT,
        left_artist=TEXT,
        right_site=TEXT,
        right_title=TEXT,
        right_artist=TEXT,
        same_song=INT,
    ),
    "name_rules": _columns(
        rule_id=LONG,
        site=TEXT,
        field=TEXT,
        match_kind=TEXT,
        from_value=TEXT,
        only_title=TEXT,
        to_value=TEXT,
    ),
    "page_templates": _columns(
        template_id=LONG, site=TEXT, country_code=TEXT, page_no=INT, url_template=TEXT
    ),
}
