"""DuckDB reference SQL for the exact queries in `charts`."""

from chartspark.plans import common_sql as sql
from chartspark.plans import views_sql

PERIOD_LEADERBOARD = f"""
SELECT grain, period_start, {sql.SONG_KEY}, sum(avg_score)::DECIMAL(18, 2) AS period_score,
    count(*) AS dates, min(integrated_rank) AS best_rank,
    rank() OVER (PARTITION BY grain, period_start ORDER BY sum(avg_score) DESC)::INT AS period_rank
FROM (
    SELECT *, date_trunc(grain, basedt)::DATE AS period_start
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain
        FROM ({views_sql.ALL_CHART_BYPERIOD}) WHERE basedt IS NOT NULL)
)
GROUP BY grain, period_start, {sql.SONG_KEY} QUALIFY period_rank <= 100
"""

CANONICAL_WEEKLY_CHART = f"""
SELECT chart_id, chart_date AS basedt, {sql.SONG_KEY}, {sql.MEAN_POINTS} AS avg_score,
    count(DISTINCT site)::INT AS sites,
    rank() OVER (PARTITION BY chart_id, chart_date ORDER BY avg_score DESC)::INT AS integrated_rank
FROM {sql.CANONICAL_ENTRIES}
WHERE chart_date IS NOT NULL AND music_rank <= 100 AND {sql.HAS_NAMES} AND {sql.IS_HOME_MARKET}
GROUP BY chart_id, chart_date, {sql.SONG_KEY}
"""

HALF_YEAR_LEADERS = f"""
WITH wins AS (
    SELECT *, date_trunc('month', min(basedt) OVER (PARTITION BY chart_id)) AS anchor
    FROM ({CANONICAL_WEEKLY_CHART}) WHERE integrated_rank = 1
), periods AS (
    SELECT *, {sql.half_year_label(sql.half_year_start("basedt", "anchor"))} AS month6 FROM wins
)
SELECT chart_id, month6, {sql.SONG_KEY}, count(*) AS top1_count, min(basedt) AS first_win,
    max(basedt) AS last_win,
    dense_rank() OVER (PARTITION BY chart_id, month6 ORDER BY count(*) DESC)::INT AS place
FROM periods GROUP BY chart_id, month6, {sql.SONG_KEY} QUALIFY place <= 5
"""

TRENDING_SONGS = f"""
WITH weekly AS (
    SELECT chart_date AS week, {sql.SONG_KEY}, sum(points)::BIGINT AS week_points
    FROM {sql.ENTRIES} WHERE {sql.IS_WEEKLY_ENTRY} AND music_rank <= 100 GROUP BY ALL
), sums AS (
    SELECT a.*, sum(if(a.week - b.week <= 21, b.week_points, 0))::BIGINT AS recent_points,
        sum(if(a.week - b.week > 21, b.week_points, 0))::BIGINT AS earlier_points
    FROM weekly a JOIN weekly b USING ({sql.SONG_KEY})
    WHERE a.week - b.week BETWEEN 0 AND 49 GROUP BY ALL
)
SELECT *, recent_points - earlier_points AS gain,
    rank() OVER (PARTITION BY week ORDER BY gain DESC)::INT AS trend_rank
FROM sums QUALIFY gain > 0 AND trend_rank <= 100
"""

DASHBOARD_ROLLUP = f"""
SELECT grouping(site, country_code, month)::INT AS rolled_up, site, country_code, month,
    count(*) AS entries, sum(points)::BIGINT AS points, count(DISTINCT ({sql.SONG_KEY})) AS songs,
    count(DISTINCT artist_name) AS credits
FROM (SELECT *, strftime(chart_date, '%Y-%m') AS month FROM {sql.ENTRIES})
WHERE chart_date IS NOT NULL AND music_rank <= 100 AND {sql.HAS_NAMES}
GROUP BY CUBE (site, country_code, month) HAVING count(*) > 0
"""

RANK_MOVEMENT = f"""
WITH ranks AS {sql.WEEKLY_RANKS}, tracked AS (
    SELECT *, min(music_rank) OVER series AS peak_rank, count(*) OVER series::INT AS weeks_on_chart
    FROM ranks WINDOW series AS (PARTITION BY feed_no, {sql.SONG_KEY} ORDER BY week)
)
SELECT {sql.FEED_KEY}, week, {sql.SONG_KEY}, music_rank, last_rank,
    CASE WHEN weeks_on_chart = 1 THEN 'new' WHEN last_rank IS NULL THEN 're_entry'
        WHEN music_rank < last_rank THEN 'up' WHEN music_rank > last_rank THEN 'down'
        ELSE 'same' END AS movement,
    peak_rank, weeks_on_chart
FROM tracked LEFT JOIN (
    SELECT feed_no, {sql.SONG_KEY}, week_no + 1 AS week_no, music_rank AS last_rank FROM ranks
) USING (feed_no, {sql.SONG_KEY}, week_no)
"""

SONG_CHART_RUNS = f"""
WITH marked AS (
    SELECT *, max(week) OVER (PARTITION BY feed_no) AS final_week,
        lag(week_no) OVER (PARTITION BY feed_no, {sql.SONG_KEY} ORDER BY week)
            IS DISTINCT FROM week_no - 1 AS starts_run
    FROM {sql.WEEKLY_RANKS}
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY feed_no, {sql.SONG_KEY} ORDER BY week) AS run
    FROM marked
)
SELECT {sql.FEED_KEY}, {sql.SONG_KEY}, min(week) AS first_week, max(week) AS last_week,
    count(*)::INT AS weeks, min(music_rank) AS peak_rank,
    count(*) FILTER (music_rank = 1)::INT AS weeks_at_one, max(week) = final_week AS still_charting
FROM numbered GROUP BY {sql.FEED_KEY}, {sql.SONG_KEY}, run, final_week
"""

CHART_TURNOVER = f"""
WITH ranks AS {sql.WEEKLY_RANKS}, sizes AS (
    SELECT {sql.FEED_KEY}, feed_no, week, week_no, count(*) AS songs FROM ranks GROUP BY ALL
), stayers AS (
    SELECT feed_no, a.week_no, count(*) AS songs, avg(abs(a.music_rank - b.music_rank)) AS mean_move
    FROM ranks a JOIN ranks b USING (feed_no, {sql.SONG_KEY})
    WHERE b.week_no = a.week_no - 1 GROUP BY ALL
)
SELECT a.site, a.chart_id, a.country_code, a.week, b.week AS previous_week,
    a.songs - coalesce(s.songs, 0) AS entered, b.songs - coalesce(s.songs, 0) AS exited,
    coalesce(s.songs, 0) AS stayed, mean_move
FROM sizes a JOIN sizes b ON b.feed_no = a.feed_no AND b.week_no = a.week_no - 1
LEFT JOIN stayers s ON s.feed_no = a.feed_no AND s.week_no = a.week_no
"""

SONG_CAREER_SUMMARY = f"""
SELECT {sql.SONG_KEY}, min(chart_date) AS debut_week, max(chart_date) AS last_week,
    count(DISTINCT chart_date)::INT AS weeks, min(music_rank) AS peak_rank,
    first(chart_date ORDER BY music_rank, chart_date) AS peak_week,
    count(DISTINCT chart_date) FILTER (music_rank <= 10)::INT AS top10_weeks,
    count(DISTINCT chart_id) AS charts, string_agg(DISTINCT site, ',' ORDER BY site) AS sites
FROM {sql.CANONICAL_ENTRIES} WHERE {sql.IS_WEEKLY_ENTRY} GROUP BY {sql.SONG_KEY}
"""

SITE_RANK_COMPARISON = f"""
WITH best AS (
    SELECT chart_id, chart_date AS week, {sql.SONG_KEY}, site, min(music_rank) AS place,
        count(DISTINCT site) OVER (PARTITION BY {sql.SONG_KEY}) = 1 AS one_site
    FROM {sql.CANONICAL_ENTRIES} WHERE {sql.IS_WEEKLY_ENTRY} AND music_rank <= 100 AND {sql.IS_HOME_MARKET}
    GROUP BY chart_id, chart_date, {sql.SONG_KEY}, site
)
SELECT chart_id, week, {sql.SONG_KEY},
    min(place) FILTER (site = 'billboard') AS billboard_rank,
    min(place) FILTER (site = 'bugs') AS bugs_rank,
    min(place) FILTER (site = 'genie') AS genie_rank,
    min(place) FILTER (site = 'spotify') AS spotify_rank,
    count(*)::INT AS sites, max(place) - min(place) AS spread, bool_and(one_site) AS "exclusive"
FROM best GROUP BY ALL
"""

FEED_AGREEMENT = f"""
WITH best AS (
    SELECT chart_id, chart_date AS week, concat_ws(':', site, country_code) AS feed, {sql.SONG_KEY},
        min(music_rank) AS place
    FROM {sql.CANONICAL_ENTRIES} WHERE {sql.IS_WEEKLY_ENTRY} AND music_rank <= 100 GROUP BY ALL
), sizes AS (
    SELECT chart_id, week, feed, count(*) AS songs FROM best GROUP BY ALL
), feeds AS (
    SELECT chart_id, week, a.feed AS feed_a, b.feed AS feed_b, a.songs + b.songs AS listed
    FROM sizes a JOIN sizes b USING (chart_id, week) WHERE a.feed < b.feed
), shared AS (
    SELECT chart_id, week, a.feed AS feed_a, b.feed AS feed_b, a.place AS on_a, b.place AS on_b
    FROM best a JOIN best b USING (chart_id, week, {sql.SONG_KEY}) WHERE a.feed < b.feed
), song_counts AS (
    SELECT chart_id, week, feed_a, feed_b, count(*) AS songs FROM shared GROUP BY ALL
), pair_counts AS (
    SELECT chart_id, week, feed_a, feed_b, count(*) FILTER (x.on_b < y.on_b) AS alike,
        count(*) FILTER (x.on_b > y.on_b) AS reversed
    FROM shared x JOIN shared y USING (chart_id, week, feed_a, feed_b)
    WHERE x.on_a < y.on_a GROUP BY ALL
)
SELECT chart_id, week, feed_a, feed_b, coalesce(songs, 0) AS shared_songs,
    shared_songs / (listed - shared_songs) AS overlap,
    coalesce(alike, 0) AS concordant, coalesce(reversed, 0) AS discordant,
    (alike - reversed) / nullif(alike + reversed, 0) AS order_agreement
FROM feeds LEFT JOIN song_counts USING (chart_id, week, feed_a, feed_b)
LEFT JOIN pair_counts USING (chart_id, week, feed_a, feed_b)
"""
