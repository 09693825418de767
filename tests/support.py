"""Helpers for building test data and comparing results."""

import re
import threading
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartspark.operators.entries import conform_entries
from chartspark.sites import SITES
from chartspark.sources.schemas import SCHEMAS

NOON = datetime(2025, 6, 2, 12, tzinfo=UTC)
# These jobs register their own tables under the same catalog names, so cannot run concurrently.
CATALOG_JOBS = (
    "create_raw_tables",
    "dashboard_period_filter",
    "load_by_sql",
    "publish_views",
    "seasonal_hits",
    "stored_analytics_views",
    "weekly_refresh",
)


def make_entry(
    site, basedt, rank, title, artist, market=None, music_id="id", chart_id=1
):
    return {
        "site": site,
        "basedt": basedt,
        "country_code": market or ("KR" if site == "spotify" else None),
        "music_id": None if site == "billboard" else music_id,
        "music_name": title,
        "music_rank": rank,
        "artist_name": artist,
        "chart_id": chart_id,
    }


def rule(rule_id, site, field, old_value, new_value, only_title=None, kind="exact"):
    values = (rule_id, site, field, kind, old_value, only_title, new_value)
    return dict(zip(SCHEMAS["name_rules"].names, values))


def record(rank, title, artist="Ann", market=None, music_id="id"):
    return {
        "country_code": market,
        "music_id": music_id,
        "music_name": title,
        "rank_text": None if rank is None else str(rank),
        "artist_name": artist,
    }


def batch(batch_id, site, records, basedt="20250602", minute=0, chart_id=1):
    values = (
        batch_id,
        site,
        chart_id,
        basedt,
        NOON + timedelta(minutes=minute),
        records,
    )
    return dict(zip(SCHEMAS["load_batches"].names, values))


def real_date(basedt):
    try:
        return (
            date.fromisoformat(basedt)
            if re.fullmatch("[0-9]{8}", basedt or "")
            else None
        )
    except ValueError:
        return None


def monday_of(basedt):
    day = real_date(basedt)
    return day and f"{day - timedelta(day.weekday()):%Y%m%d}"


def parse_artists(credit):
    return {name.strip(" ").upper() for name in (credit or "").split(",")} - {""}


def group_by_table(entries):
    return {
        site.table: [row for row in entries if row["site"] == site.name]
        for site in SITES
    }


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is an input table name or a DDL string."""
    schema = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def make_entries_df(spark, entries):
    tables = group_by_table(entries)
    return conform_entries(
        {site: make_df(spark, site.table, tables[site.table]) for site in SITES}
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table, and create any other missing table as empty."""
    for name, schema in SCHEMAS.items():
        path = Path(data_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, path / "_incoming")
            (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_entries(data_dir):
    return [
        {"site": site.name, **row}
        for site in SITES
        for row in read_stored_rows(data_dir, site.table)
    ]


def run_duckdb(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_dicts(rows):
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_multiset(rows, *columns):
    """Return the rows as a multiset of tuples, with floats rounded to ten significant digits."""

    def get_values(row):
        return [row[name] for name in columns or row] if isinstance(row, dict) else row

    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in get_values(row)
        )
        for row in to_dicts(rows)
    )


def assert_rows_equal(actual, expected):
    """Assert `actual` has exactly the `expected` rows, ignoring order and extra dict keys."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected, *actual.schema.names)
    assert (
        actual_rows == expected_rows
    ), f"missing {list(expected_rows - actual_rows)[:5]}, unexpected {list(actual_rows - expected_rows)[:5]}"


def submit_jobs(jobs):
    """Run named jobs concurrently, since each is too small to use all cores. Return futures."""
    catalog_lock = threading.Lock()

    def run_job(name):
        with catalog_lock if name in CATALOG_JOBS else nullcontext():
            return jobs[name]()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in jobs}


def list_data_files(directory, pattern="week_key=*/*.parquet"):
    return {(path.parent.name, path.name) for path in Path(directory).glob(pattern)}


def get_executed_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.toArrow()
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
