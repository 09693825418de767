"""Building blocks of the `*_sql` modules.

Those modules state, in plain DuckDB SQL over the input tables, what the queries beside them return.
They are written to be obviously right and not to scale, and the tests compare the two.
"""

TODAY = "DATE '2025-06-11'"

PARSED_DATE = """CASE WHEN regexp_full_match(basedt, '[0-9]{8}') AND basedt >= '0001'
    THEN try_strptime(basedt, '%Y%m%d')::DATE END"""

RAW_ROWS = """(
    SELECT 'billboard' AS site, NULL::VARCHAR AS country_code, * FROM billboard_weekly_chart
    UNION ALL BY NAME SELECT 'bugs' AS site, * FROM bugs_weekly_chart
    UNION ALL BY NAME SELECT 'genie' AS site, * FROM genie_weekly_chart
    UNION ALL BY NAME SELECT 'spotify' AS site, * FROM spotify_weekly_chart
)"""

ENTRIES = f"""(
    SELECT site, chart_id, country_code, basedt, {PARSED_DATE} AS chart_date,
        date_trunc('week', chart_date)::DATE AS week_start,
        date_trunc('month', chart_date)::DATE AS month_start,
        music_id, music_name, music_rank, artist_name, 101 - music_rank AS points
    FROM {RAW_ROWS}
)"""

IS_HOME_MARKET = "(site <> 'spotify' OR country_code = 'KR')"
ON_LEADERBOARD = "(site <> 'spotify' OR country_code = 'KR' AND music_rank <= 100)"
HAS_NAMES = "music_name IS NOT NULL AND artist_name IS NOT NULL"
IS_WEEKLY_ENTRY = f"isodow(chart_date) = 1 AND music_rank >= 1 AND {HAS_NAMES}"
FEED_KEY = "site, chart_id, country_code"
SONG_KEY = "music_name, artist_name"

# Half up, in integers; points are positive wherever they are averaged.
MEAN_POINTS = "(((200 * sum(points) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12, 2)"


def rule_match_condition(value: str) -> str:
    """Whether the rule `r` matches `value` of the entry `e`."""
    return f"""r.site = e.site AND (r.only_title IS NULL OR r.only_title = e.music_name)
        AND CASE r.match_kind WHEN 'exact' THEN {value} = r.from_value
            WHEN 'substring' THEN contains({value}, r.from_value) END"""


def _canonical_name_expr(field: str, column: str) -> str:
    return f"""coalesce((
        SELECT arg_min(if(r.match_kind = 'exact', r.to_value,
            replace(e.{column}, r.from_value, r.to_value)), r.rule_id)
        FROM name_rules r WHERE r.field = '{field}' AND {rule_match_condition(f"e.{column}")}
    ), e.{column}) AS {column}"""


CANONICAL_TITLE_EXPR = _canonical_name_expr("title", "music_name")
CANONICAL_CREDIT_EXPR = _canonical_name_expr("artist", "artist_name")
CANONICAL_ENTRIES = f"(SELECT * REPLACE ({CANONICAL_TITLE_EXPR}, {CANONICAL_CREDIT_EXPR}) FROM {ENTRIES} e)"

WEEKLY_RANKS = f"""(
    SELECT {FEED_KEY}, chart_date AS week, {SONG_KEY}, min(music_rank) AS music_rank,
        dense_rank() OVER (PARTITION BY {FEED_KEY} ORDER BY chart_date) AS week_no,
        dense_rank() OVER (ORDER BY {FEED_KEY}) AS feed_no
    FROM {ENTRIES} WHERE {IS_WEEKLY_ENTRY} GROUP BY {FEED_KEY}, chart_date, {SONG_KEY}
)"""

WEEKLY_WINNERS = f"""(
    SELECT chart_date, month_start, {SONG_KEY} FROM {ENTRIES} WHERE music_rank <= 100
    GROUP BY chart_date, month_start, {SONG_KEY}
    QUALIFY rank() OVER (PARTITION BY chart_date ORDER BY {MEAN_POINTS} DESC) = 1
)"""

MARKET_ENTRIES = f"""(
    SELECT *, {PARSED_DATE} AS chart_date,
        [trim(name, ' ') FOR name IN string_split(artist_name, ',') IF trim(name, ' ') <> '']
            AS pieces,
        list_distinct([upper(piece) FOR piece IN pieces]) AS artists
    FROM spotify_weekly_chart
)"""
CREDITS = f"(SELECT *, unnest(artists) AS artist FROM {MARKET_ENTRIES})"
ON_RECENT_HOME_CHART = f"""country_code = 'KR' AND music_rank <= 200
    AND chart_date BETWEEN {TODAY} - INTERVAL 2 YEAR AND {TODAY}"""
ROSTER = f"(SELECT DISTINCT artist FROM {CREDITS} WHERE {ON_RECENT_HOME_CHART})"

ALL_RECORDS = """(
    SELECT batch_id, unnest(records, recursive := true) FROM (SELECT DISTINCT * FROM load_batches)
)"""
BATCHES = f"""(
    SELECT batch_id, site, chart_id, basedt, staged_at, count(r.batch_id)::INT AS record_count,
        CASE WHEN site NOT IN ('billboard', 'bugs', 'genie', 'spotify') THEN 'bad_site'
            WHEN ({PARSED_DATE}) IS NULL THEN 'bad_date'
            WHEN record_count = 0 THEN 'empty'
            WHEN bool_or(regexp_full_match(rank_text, '[0-9]{{1,8}}') IS NOT TRUE) THEN 'bad_rank'
            WHEN bool_or(length(country_code) > 10 OR length(music_id) > 50
                OR length(music_name) > if(site = 'billboard', 200, 100)
                OR length(artist_name) > if(site IN ('billboard', 'genie'), 200, 100))
                THEN 'too_long'
            WHEN site = 'spotify' AND bool_or(country_code IS NULL) THEN 'null_key'
            WHEN site = 'spotify'
                AND count(DISTINCT (country_code, try_cast(rank_text AS INT))) < record_count
                THEN 'repeated_key'
            ELSE 'ok' END AS verdict,
        row_number() OVER (ORDER BY staged_at, batch_id) AS turn
    FROM (SELECT DISTINCT * EXCLUDE (records) FROM load_batches)
    LEFT JOIN {ALL_RECORDS} r USING (batch_id)
    GROUP BY batch_id, site, chart_id, basedt, staged_at
)"""
VALID_RECORDS = f"""(
    SELECT *, try_cast(rank_text AS INT) AS music_rank
    FROM {BATCHES} JOIN {ALL_RECORDS} USING (batch_id) WHERE verdict = 'ok'
)"""


def half_year_start(day: str, anchor: str) -> str:
    return f"({anchor} + to_months((datediff('month', {anchor}, {day}) // 6 * 6)::INT))::DATE"


def half_year_label(start: str) -> str:
    return f"strftime({start}, '%Y-%m') || '~' || strftime({start} + INTERVAL 5 MONTH, '%Y-%m')"


NEAREST_PERIOD_FIRST = f"""abs(datediff('day', period_start + INTERVAL 3 MONTH, {TODAY}))
    NULLS LAST, period_start DESC"""

CALENDAR_SPINE = f"""(
    SELECT strftime(monday, '%Y%m%d') AS basedt, monday::DATE AS monday,
        row_number() OVER (PARTITION BY date_trunc('month', monday) ORDER BY monday)::INT
            AS week_of_month
    FROM generate_series(date_trunc('week', {TODAY} - INTERVAL 6 MONTH), {TODAY}::TIMESTAMP,
        INTERVAL 7 DAY) AS days(monday)
)"""
WEEK_LABEL = "strftime(monday, '%Y년 %m월 ') || week_of_month || '주차'"
