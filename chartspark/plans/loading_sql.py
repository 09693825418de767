"""DuckDB SQL equivalents of the jobs in `loading` that do not require page parsing."""

from chartspark.plans import common_sql as sql
from chartspark.plans import views_sql

_ROW_COLUMNS = "basedt, music_id, music_name, music_rank, artist_name, chart_id"
_UPSERT_KEY = "chart_id, basedt, country_code, music_rank"

_WITHIN_LENGTH_LIMITS = """(length(basedt) > 8 OR length(country_code) > 10 OR length(music_id) > 50
    OR length(music_name) > if(site = 'billboard', 200, 100)
    OR length(artist_name) > if(site IN ('billboard', 'genie'), 200, 100)
    OR site = 'spotify' AND (basedt IS NULL OR country_code IS NULL OR music_rank IS NULL)
) IS NOT TRUE"""
_ACCEPTED_ROWS = f"(FROM {sql.RAW_ROWS} WHERE {_WITHIN_LENGTH_LIMITS})"

CREATE_RAW_TABLES = f"""
SELECT site, basedt, count(*) AS row_count, count(DISTINCT chart_id) AS chart_count
FROM {_ACCEPTED_ROWS} GROUP BY site, basedt
"""

VALIDATE_BATCHES = f"SELECT batch_id, site, record_count, verdict FROM {sql.BATCHES}"

APPEND_SNAPSHOT = f"""
SELECT {_ROW_COLUMNS} FROM bugs_weekly_chart
UNION ALL SELECT {_ROW_COLUMNS} FROM {sql.VALID_RECORDS} WHERE site = 'bugs'
"""

REPLACE_PERIOD = f"""
WITH newest AS (
    SELECT site, chart_id, basedt, max(turn) AS turn FROM {sql.BATCHES}
    WHERE site = 'billboard' AND verdict = 'ok' OR site = 'genie' AND verdict IN ('ok', 'empty')
    GROUP BY ALL
)
SELECT site, {_ROW_COLUMNS} FROM {sql.RAW_ROWS} ANTI JOIN newest USING (site, chart_id, basedt)
WHERE site IN ('billboard', 'genie')
UNION ALL
SELECT site, basedt, if(site = 'genie', music_id, NULL),
    music_name, music_rank, artist_name, chart_id
FROM {sql.VALID_RECORDS} SEMI JOIN newest USING (turn)
"""

RELOAD_BY_SQL = REPLACE_PERIOD

UPSERT_BY_KEY = f"""
SELECT basedt, country_code, music_id, music_name, music_rank, artist_name, chart_id
FROM (
    SELECT *, 0 AS turn FROM spotify_weekly_chart
    UNION ALL BY NAME SELECT * FROM {sql.VALID_RECORDS} WHERE site = 'spotify'
)
QUALIFY turn = max(turn) OVER (PARTITION BY {_UPSERT_KEY})
"""

UPSERT_COUNTS = f"""
WITH inserts AS (
    SELECT min(turn) AS turn FROM {sql.VALID_RECORDS} ANTI JOIN spotify_weekly_chart USING ({_UPSERT_KEY})
    WHERE site = 'spotify' GROUP BY {_UPSERT_KEY}
)
SELECT batch_id, chart_id, basedt, count(inserts.turn) AS inserted,
    record_count - inserted AS updated, record_count::BIGINT AS affected
FROM {sql.BATCHES} LEFT JOIN inserts USING (turn)
WHERE site = 'spotify' AND verdict IN ('ok', 'empty')
GROUP BY batch_id, chart_id, basedt, record_count
"""


def _with_raw_tables(source: str, query: str) -> str:
    """Wrap `query` in CTEs that define each site's raw table from the all-site `source` relation."""
    return f"""
    WITH held AS (FROM {source})
    FROM (
        WITH billboard_weekly_chart AS (SELECT {_ROW_COLUMNS} FROM held WHERE site = 'billboard'),
            bugs_weekly_chart AS (SELECT {_ROW_COLUMNS} FROM held WHERE site = 'bugs'),
            genie_weekly_chart AS (SELECT {_ROW_COLUMNS} FROM held WHERE site = 'genie'),
            spotify_weekly_chart AS (SELECT {_ROW_COLUMNS}, country_code FROM held WHERE site = 'spotify')
        FROM ({query})
    )"""


def _with_loaded_tables(query: str) -> str:
    """Wrap `query` in CTEs that define the raw tables with the staged batches applied."""
    return f"""
    WITH appended AS ({APPEND_SNAPSHOT}), replaced AS ({REPLACE_PERIOD}),
        merged AS ({UPSERT_BY_KEY})
    FROM (
        WITH billboard_weekly_chart AS (SELECT {_ROW_COLUMNS} FROM replaced WHERE site = 'billboard'),
            bugs_weekly_chart AS (FROM appended),
            genie_weekly_chart AS (SELECT {_ROW_COLUMNS} FROM replaced WHERE site = 'genie'),
            spotify_weekly_chart AS (FROM merged)
        FROM ({query})
    )"""


_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count, count(DISTINCT music_name) AS titles,
        sum({column})::BIGINT AS total
    FROM ({getattr(views_sql, name.upper())})"""
    for name, column in {
        "integrated_chart": "score",
        "integrated_chart_summary": "total_rank",
        "all_chart_byperiod": "integrated_rank",
        "rank_summary": "music_rank",
        "top_one_monthly_chart": "top1_count",
        "top_five_monthly_chart_by_site": "top1_count",
        "kpop_in_foreign_chart": "music_rank",
    }.items()
)

STORED_ANALYTICS_VIEWS = _with_raw_tables(
    _ACCEPTED_ROWS,
    f"""SELECT 'before' AS stage, *
    FROM (WITH name_rules AS (FROM name_rules LIMIT 0) {_CONTROL_TOTALS})
    UNION ALL SELECT 'after', * FROM ({_with_loaded_tables(_CONTROL_TOTALS)})""",
)

_BY_PERIOD = f"""
SELECT CASE WHEN basedt <= DATE '2025-05-10' THEN 'earlier'
    WHEN basedt <= {sql.TODAY} THEN 'last_month' ELSE 'later' END AS period, *
FROM ({views_sql.ALL_CHART_BYPERIOD}) WHERE basedt IS NOT NULL
"""

DASHBOARD_PERIOD_FILTER = _with_raw_tables(
    _ACCEPTED_ROWS,
    f"""SELECT 'before' AS stage, * FROM ({_BY_PERIOD})
    UNION ALL SELECT 'after', * FROM ({_with_loaded_tables(_BY_PERIOD)})""",
)

SEASONAL_HITS = f"""
SELECT *, row_number() OVER (PARTITION BY {sql.SONG_KEY} ORDER BY year) AS seasons
FROM (
    SELECT year(basedt)::INT AS year, {sql.SONG_KEY}, count(*) AS chart_dates,
        min(integrated_rank) AS best_rank, max(avg_score) AS best_score
    FROM ({views_sql.ALL_CHART_BYPERIOD})
    WHERE month(basedt) = month({sql.TODAY}) AND integrated_rank <= 10 GROUP BY ALL
)
"""

_WITH_INSERTS = f"""(
    FROM {_ACCEPTED_ROWS} UNION ALL BY NAME
    FROM (
        SELECT site, verdict, basedt, music_id, {sql.SONG_KEY}, chart_id,
            if(site = 'spotify', country_code, NULL) AS country_code,
            try_cast(regexp_extract(rank_text, '^[0-9]{{1,8}}$') AS INT) AS music_rank
        FROM {sql.BATCHES} JOIN {sql.ALL_RECORDS} USING (batch_id)
    ) QUALIFY bool_and({_WITHIN_LENGTH_LIMITS}) OVER (PARTITION BY site, verdict)
)"""

_COVERAGE = f"""
SELECT site, basedt, count(*) AS row_count, count(DISTINCT chart_id) AS chart_count,
    count(monday) FILTER (music_rank <= 100 AND {sql.IS_HOME_MARKET}) AS dashboard_rows
FROM {sql.RAW_ROWS} LEFT JOIN {sql.CALENDAR_SPINE} USING (basedt) GROUP BY site, basedt
"""
_RELOADED = f"""(
    FROM ({REPLACE_PERIOD}) UNION ALL BY NAME FROM {sql.RAW_ROWS} WHERE site IN ('bugs', 'spotify')
)"""

LOAD_BY_SQL = _with_raw_tables(
    _WITH_INSERTS,
    f"""SELECT 'inserted' AS stage, * FROM ({_COVERAGE})
    UNION ALL SELECT 'reloaded', * FROM ({_with_raw_tables(_RELOADED, _COVERAGE)})""",
)

INCREMENTAL_SUMMARY_REFRESH = f"""
WITH earlier AS ({views_sql.INTEGRATED_CHART_SUMMARY}),
    later AS ({_with_loaded_tables(views_sql.INTEGRATED_CHART_SUMMARY)})
SELECT coalesce(a.music_name, b.music_name) AS music_name,
    coalesce(a.artist_name, b.artist_name) AS artist_name,
    a.total_score AS old_score, b.total_score AS new_score,
    a.total_rank AS old_rank, b.total_rank AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
        WHEN old_score IS NOT DISTINCT FROM new_score THEN 'same' ELSE 'changed' END AS change
FROM earlier a FULL JOIN later b ON a.music_name IS NOT DISTINCT FROM b.music_name
    AND a.artist_name IS NOT DISTINCT FROM b.artist_name
"""

REPAIR_REPEATED_LOADS = f"""
SELECT {_ROW_COLUMNS}, count(*) - 1 AS removed_copies FROM bugs_weekly_chart GROUP BY ALL
"""

REALIGN_WEEK_KEYS = f"""
SELECT site, strftime(week_start, '%Y%m%d') AS basedt, music_id, music_name, music_rank,
    artist_name, chart_id, e.basedt AS source_basedt
FROM {sql.ENTRIES} e WHERE site IN ('billboard', 'bugs')
QUALIFY chart_date = min(chart_date) OVER (PARTITION BY site, chart_id, week_start)
"""
