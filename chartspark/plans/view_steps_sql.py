"""DuckDB SQL equivalents of the queries in `view_steps`."""

from chartspark.plans import common_sql as sql
from chartspark.plans import views_sql

_ENTRY_KEY = f"{sql.FEED_KEY}, basedt, music_rank"
_TRIM_PATTERN = r"^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$"

SCAN_RAW = "SELECT * FROM spotify_weekly_chart"

UNION_SOURCES = f"""
SELECT {sql.FEED_KEY}, basedt, music_id, music_name, music_rank, artist_name FROM {sql.RAW_ROWS}
"""

CONFORM_SOURCE = f"{UNION_SOURCES} WHERE site = 'bugs'"

RANK_POINTS = f"SELECT {_ENTRY_KEY}, points FROM {sql.ENTRIES}"

RANK_CUTOFF = f"{UNION_SOURCES} WHERE music_rank <= 100"

MARKET_FILTER = f"{UNION_SOURCES} WHERE {sql.IS_HOME_MARKET}"

DATE_WINDOW = f"""
SELECT * FROM {sql.ENTRIES} WHERE chart_date BETWEEN {sql.TODAY} - INTERVAL 2 YEAR AND {sql.TODAY}
"""

REQUIRE_PRESENT = f"{UNION_SOURCES} WHERE music_id IS NOT NULL AND artist_name <> ''"

DISTINCT_ROWS = f"SELECT DISTINCT site, music_id, {sql.SONG_KEY} FROM {sql.RAW_ROWS}"

CANONICAL_TITLES = (
    f"SELECT * REPLACE ({sql.CANONICAL_TITLE_EXPR}) FROM ({UNION_SOURCES}) e"
)

CANONICAL_ARTISTS = (
    f"SELECT * REPLACE ({sql.CANONICAL_CREDIT_EXPR}) FROM ({UNION_SOURCES}) e"
)

REPLACE_TEXT = f"""
SELECT {_ENTRY_KEY}, music_name, replace(music_name, 'feat', 'Feat') AS replaced FROM {sql.RAW_ROWS}
"""

NORMALIZE_TEXT = f"""
SELECT {_ENTRY_KEY}, regexp_replace(music_name, '{_TRIM_PATTERN}', '', 'g') AS stripped_title,
    upper(trim(artist_name, ' ')) AS compared_credit
FROM {sql.RAW_ROWS}
"""

EXPLODE_ARTISTS = (
    f"SELECT {_ENTRY_KEY}, artist FROM (SELECT 'spotify' AS site, * FROM {sql.CREDITS})"
)

ARTIST_SEMI_JOIN = f"""
SELECT DISTINCT {_ENTRY_KEY}, {sql.SONG_KEY} FROM (SELECT 'spotify' AS site, * FROM {sql.CREDITS})
WHERE artist IN {sql.ROSTER}
"""

TOTAL_POINTS = f"""
SELECT {sql.SONG_KEY}, count(*) AS entries, sum(score)::BIGINT AS total_score
FROM ({views_sql.INTEGRATED_CHART}) GROUP BY ALL
"""

RANK_OVERALL = f"""
SELECT {sql.SONG_KEY}, entries, rank() OVER (ORDER BY entries DESC)::INT AS rank FROM ({TOTAL_POINTS})
"""

WEEKLY_MEAN_POINTS = f"""
SELECT chart_date, {sql.SONG_KEY}, {sql.MEAN_POINTS} AS avg_score
FROM {sql.ENTRIES} WHERE music_rank <= 100 GROUP BY ALL
"""

RANK_WITHIN = f"""
SELECT *, rank() OVER (PARTITION BY chart_date ORDER BY avg_score DESC)::INT AS rank
FROM ({WEEKLY_MEAN_POINTS})
"""

DENSE_RANK_WITHIN = f"""
SELECT *, dense_rank() OVER (PARTITION BY chart_date ORDER BY avg_score DESC)::INT AS rank
FROM ({WEEKLY_MEAN_POINTS})
"""

TOP_K_WITH_TIES = f"{RANK_WITHIN} QUALIFY rank <= 5"

MONTHLY_WIN_COUNTS = f"""
SELECT month_start, {sql.SONG_KEY}, count(*) AS top1_count, min(chart_date) AS first_win
FROM {sql.WEEKLY_WINNERS} GROUP BY ALL
"""

ORDER_BY_MONTH = f"""
SELECT strftime(month_start, '%Y-%m') AS month, {sql.SONG_KEY}, top1_count
FROM ({MONTHLY_WIN_COUNTS}) ORDER BY month NULLS LAST
"""

FIRST_MONTH = (
    f"SELECT min(month_start) AS first_month FROM {sql.ENTRIES} WHERE music_rank <= 100"
)

ATTACH_SCALAR = f"SELECT *, ({FIRST_MONTH}) AS first_month FROM ({MONTHLY_WIN_COUNTS})"

HALF_YEAR_BUCKET = f"""
SELECT {_ENTRY_KEY}, month_start, {sql.half_year_start("month_start", "anchor")} AS period_start,
    {sql.half_year_label("period_start")} AS month6
FROM (SELECT *, min(month_start) OVER () AS anchor FROM {sql.ENTRIES} WHERE music_rank <= 100)
"""

NEAREST_PERIOD = f"""
SELECT period_start, month6 FROM ({HALF_YEAR_BUCKET}) ORDER BY {sql.NEAREST_PERIOD_FIRST} LIMIT 1
"""

WEEK_OF_MONTH = f"""
SELECT basedt, monday, count(site) AS entries, week_of_month
FROM {sql.CALENDAR_SPINE} LEFT JOIN {sql.RAW_ROWS} USING (basedt) GROUP BY ALL
"""

WEEK_SPINE = f"SELECT basedt, monday, entries FROM ({WEEK_OF_MONTH})"

CALENDAR_JOIN = f"""
SELECT basedt, {sql.FEED_KEY}, music_id, music_name, music_rank, artist_name, monday
FROM {sql.RAW_ROWS} JOIN {sql.CALENDAR_SPINE} USING (basedt)
"""

DISPLAY_LABELS = f"""
SELECT {_ENTRY_KEY}, upper(site) AS site_label, {sql.WEEK_LABEL} AS week_label,
    music_rank || '등' AS rank_label
FROM {sql.RAW_ROWS} JOIN {sql.CALENDAR_SPINE} USING (basedt)
"""

PARSE_CHART_DATE = (
    f"SELECT DISTINCT site, chart_id, basedt, chart_date FROM {sql.ENTRIES}"
)

FORMAT_CHART_DATE = f"""
SELECT *, strftime(chart_date, '%Y%m%d') AS compact, strftime(chart_date, '%Y-%m-%d') AS iso,
    strftime(chart_date, '%Y-%m') AS year_month, strftime(chart_date, '%Y') AS "year",
    strftime(chart_date, '%m') AS "month"
FROM ({PARSE_CHART_DATE})
"""

PERIOD_START = f"""
SELECT *, date_trunc('week', chart_date)::DATE AS week_start,
    date_trunc('month', chart_date)::DATE AS month_start,
    date_trunc('quarter', chart_date)::DATE AS quarter_start,
    date_trunc('year', chart_date)::DATE AS year_start
FROM ({PARSE_CHART_DATE})
"""

SHIFT_DATE = f"""
SELECT *, chart_date + 7 AS next_week, (chart_date - INTERVAL 6 MONTH)::DATE AS six_months_back,
    (chart_date - INTERVAL 2 YEAR)::DATE AS two_years_back
FROM ({PARSE_CHART_DATE})
"""

DATE_DISTANCE = f"""
SELECT *, ({sql.TODAY} - chart_date)::INT AS days_old,
    datediff('month', chart_date, {sql.TODAY})::INT AS months_old
FROM ({PARSE_CHART_DATE})
"""
