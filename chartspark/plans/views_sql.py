"""DuckDB SQL equivalents of the queries in `views`."""

from chartspark.plans import common_sql as sql

CONFORM_ENTRIES = f"SELECT * FROM {sql.ENTRIES}"

INTEGRATED_CHART = f"""
SELECT chart_date AS basedt, music_name, music_rank, artist_name, points AS score, site AS site_name
FROM {sql.CANONICAL_ENTRIES} WHERE {sql.ON_LEADERBOARD}
"""

INTEGRATED_CHART_SUMMARY = f"""
SELECT {sql.SONG_KEY}, sum(score)::BIGINT AS total_score,
    rank() OVER (ORDER BY sum(score) DESC NULLS LAST)::INT AS total_rank
FROM ({INTEGRATED_CHART}) GROUP BY {sql.SONG_KEY}
"""

ALL_CHART_BYPERIOD = f"""
SELECT chart_date AS basedt, {sql.SONG_KEY}, {sql.MEAN_POINTS} AS avg_score,
    rank() OVER (PARTITION BY chart_date ORDER BY avg_score DESC)::INT AS integrated_rank
FROM {sql.ENTRIES} WHERE music_rank <= 100 AND {sql.IS_HOME_MARKET} GROUP BY chart_date, {sql.SONG_KEY}
"""

RANK_SUMMARY = f"""
SELECT upper(site) AS data_source, basedt, {sql.WEEK_LABEL} AS base_dt_str, {sql.SONG_KEY}, music_rank,
    points AS music_rank_point, music_rank || '등' AS music_rank_str
FROM {sql.ENTRIES} JOIN {sql.CALENDAR_SPINE} USING (basedt) WHERE music_rank <= 100 AND {sql.IS_HOME_MARKET}
"""

TOP_ONE_MONTHLY_CHART = f"""
WITH leaders AS (
    SELECT month_start, {sql.SONG_KEY}, count(*) AS top1_count, min(month_start) OVER () AS anchor
    FROM {sql.WEEKLY_WINNERS} GROUP BY month_start, {sql.SONG_KEY}
    QUALIFY rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC) = 1
), labelled AS (
    SELECT *, {sql.half_year_start("month_start", "anchor")} AS period_start,
        {sql.half_year_label("period_start")} AS month6
    FROM leaders
)
SELECT strftime(month_start, '%Y-%m') AS month, {sql.SONG_KEY}, top1_count, month6,
    (SELECT month6 FROM labelled ORDER BY {sql.NEAREST_PERIOD_FIRST} LIMIT 1) AS recent_month6
FROM labelled ORDER BY month NULLS LAST
"""

TOP_FIVE_MONTHLY_CHART_BY_SITE = f"""
SELECT upper(site) AS site, strftime(month_start, '%Y-%m') AS month, {sql.SONG_KEY},
    count(*) AS top1_count
FROM {sql.ENTRIES} e WHERE music_rank = 1 AND {sql.IS_HOME_MARKET} GROUP BY e.site, month_start, {sql.SONG_KEY}
QUALIFY rank() OVER (PARTITION BY e.site, month_start ORDER BY count(*) DESC) <= 5
"""

KPOP_IN_FOREIGN_CHART = f"""
SELECT DISTINCT basedt, country_code, music_id, music_name, music_rank,
    artist_name AS original_artist_name
FROM {sql.CREDITS} WHERE country_code <> 'KR' AND music_id IS NOT NULL AND artist IN {sql.ROSTER}
"""

PUBLISH_VIEWS = "UNION ALL".join(
    f"""(
    WITH shown AS MATERIALIZED ({query})
    SELECT '{name}' AS view_name,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {query})) AS column_names,
        (SELECT count(*) FROM shown) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM shown)) AS distinct_row_count
    )"""
    for name, query in {
        "integrated_chart": INTEGRATED_CHART,
        "integrated_chart_summary": INTEGRATED_CHART_SUMMARY,
        "all_chart_byperiod": ALL_CHART_BYPERIOD,
        "rank_summary": RANK_SUMMARY,
        "top_one_monthly_chart": TOP_ONE_MONTHLY_CHART,
        "top_five_monthly_chart_by_site": TOP_FIVE_MONTHLY_CHART_BY_SITE,
        "kpop_in_foreign_chart": KPOP_IN_FOREIGN_CHART,
    }.items()
)
