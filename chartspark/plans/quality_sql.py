"""DuckDB SQL equivalents of the queries in `quality`."""

from chartspark.plans import common_sql as sql

MISSING_WEEKS = f"""
SELECT *, ((last_missing - first_missing) // 7 + 1)::INT AS weeks,
    first_missing - 1 AS range_start, last_missing + 5 AS range_end
FROM (
    SELECT {sql.FEED_KEY}, chart_date + 7 AS first_missing,
        lead(chart_date) OVER (PARTITION BY {sql.FEED_KEY} ORDER BY chart_date) - 7 AS last_missing
    FROM {sql.ENTRIES} WHERE isodow(chart_date) = 1
)
WHERE first_missing <= last_missing
"""

SNAPSHOT_AUDIT = f"""
SELECT {sql.FEED_KEY}, basedt,
    CASE WHEN chart_date IS NULL THEN 'invalid' WHEN isodow(chart_date) = 1 THEN 'monday'
        ELSE 'other_day' END AS date_status,
    count(*) AS row_count,
    count(*) - count(DISTINCT (music_id, music_rank, {sql.SONG_KEY})) AS repeated_rows,
    count(*) - count(music_rank) AS null_ranks,
    greatest(max(music_rank), 0) - count(DISTINCT music_rank) FILTER (music_rank > 0)
        AS missing_ranks,
    count(DISTINCT music_rank) FILTER (holders > 1) AS contested_ranks,
    count(*) FILTER (coalesce(music_name, '') = '' OR coalesce(artist_name, '') = '') AS blank_names
FROM (
    SELECT *,
        count(DISTINCT ({sql.SONG_KEY})) OVER (PARTITION BY {sql.FEED_KEY}, basedt, music_rank) AS holders
    FROM {sql.ENTRIES}
)
GROUP BY {sql.FEED_KEY}, basedt, chart_date
"""

STALE_SNAPSHOTS = f"""
WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY {sql.FEED_KEY}, week) AS placings,
        dense_rank() OVER (ORDER BY {sql.FEED_KEY}) AS feed_no
    FROM (SELECT DISTINCT {sql.FEED_KEY}, chart_date AS week, music_rank, {sql.SONG_KEY}
        FROM {sql.ENTRIES} WHERE {sql.IS_WEEKLY_ENTRY})
), compared AS (
    SELECT a.site, a.chart_id, a.country_code, a.week, b.week AS copied_week, a.placings,
        count(*) AS shared_placings
    FROM listed a JOIN listed b USING (feed_no, music_rank, {sql.SONG_KEY})
    WHERE b.week < a.week GROUP BY ALL
)
SELECT * FROM compared WHERE 5 * shared_placings >= 4 * placings
QUALIFY row_number() OVER (
    PARTITION BY {sql.FEED_KEY}, week ORDER BY shared_placings DESC, copied_week DESC) = 1
"""

RELOAD_CHANGE_LOG = f"""
WITH staged AS (
    SELECT * REPLACE (if(site = 'spotify', country_code, NULL) AS country_code)
    FROM {sql.VALID_RECORDS}
), sides AS (
    SELECT batch_id, site, country_code, {sql.SONG_KEY}, NULL AS was, music_rank AS becomes FROM staged
    UNION ALL
    SELECT batch_id, site, r.country_code, {sql.SONG_KEY}, music_rank, NULL
    FROM {sql.RAW_ROWS} r
    JOIN (SELECT DISTINCT batch_id, {sql.FEED_KEY}, basedt FROM staged) s USING (site, chart_id, basedt)
    WHERE r.country_code IS NOT DISTINCT FROM s.country_code
)
SELECT batch_id, site, country_code, {sql.SONG_KEY}, min(was) AS old_rank, min(becomes) AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped'
        ELSE 'moved' END AS change
FROM sides GROUP BY batch_id, site, country_code, {sql.SONG_KEY}
HAVING old_rank IS DISTINCT FROM new_rank
"""
