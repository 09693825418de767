"""DuckDB SQL equivalents of the jobs in `streams`, once all input has been processed."""

from chartspark.plans import common_sql as sql
from chartspark.plans import loading_sql, views_sql

STREAM_APPEND_ONCE = loading_sql.APPEND_SNAPSHOT
STREAM_REPLACE_PERIOD = loading_sql.REPLACE_PERIOD
STREAM_UPSERT_BY_KEY = loading_sql.UPSERT_BY_KEY

STREAM_LEADERBOARD = f"""
SELECT {sql.SONG_KEY}, count(*) AS entries, sum(score)::BIGINT AS total_score,
    rank() OVER (ORDER BY sum(score) DESC NULLS LAST)::INT AS total_rank
FROM ({views_sql.INTEGRATED_CHART}) GROUP BY {sql.SONG_KEY}
"""

STREAM_WEEKLY_CHART = f"""
SELECT chart_id, week_start AS week, {sql.SONG_KEY}, count(*) AS entries, min(music_rank) AS best_rank,
    {sql.MEAN_POINTS} AS avg_score
FROM (SELECT DISTINCT * FROM {sql.ENTRIES})
WHERE chart_date IS NOT NULL AND music_rank <= 100 AND {sql.HAS_NAMES} AND {sql.IS_HOME_MARKET}
GROUP BY ALL
"""

STREAM_FOREIGN_HITS = f"""
SELECT DISTINCT basedt, country_code, music_id, music_name, music_rank, artist_name, chart_id
FROM {sql.CREDITS} WHERE country_code <> 'KR' AND music_id IS NOT NULL AND artist IN {sql.ROSTER}
"""

STREAM_RUN_COMPLETENESS = """
WITH due AS (
    SELECT r.run_id, r.site, template_id,
        bool_or(epoch_us(fetched_at) - epoch_us(started_at) BETWEEN 0 AND 10800000000) AS in_time
    FROM crawl_runs r LEFT JOIN page_templates t USING (site)
    LEFT JOIN (FROM chart_pages WHERE html IS NOT NULL) p ON p.run_id = r.run_id AND p.site = t.site
        AND p.country_code IS NOT DISTINCT FROM t.country_code AND p.page_no = t.page_no
    WHERE run_kind <> 'backfill' GROUP BY ALL
)
SELECT run_id, site, count(template_id)::INT AS expected,
    count(*) FILTER (in_time)::INT AS on_time, count(*) FILTER (NOT in_time)::INT AS out_of_time,
    CASE on_time WHEN 0 THEN 'missing' WHEN expected THEN 'complete' ELSE 'partial' END AS status
FROM due GROUP BY run_id, site
"""

STREAM_SONG_MILESTONES = f"""
SELECT country_code, music_id, milestone, chart_date AS reached_on, music_rank, chart_id
FROM (SELECT *, unnest([100, 10, 1]) AS milestone FROM {sql.MARKET_ENTRIES})
WHERE chart_date IS NOT NULL AND music_id <> '' AND music_rank BETWEEN 1 AND milestone
QUALIFY row_number() OVER (
    PARTITION BY country_code, music_id, milestone ORDER BY chart_date, music_rank, chart_id) = 1
"""
