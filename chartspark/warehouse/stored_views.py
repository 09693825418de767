"""The seven dashboard views in Spark SQL, which is the only form that a catalog can store.

Results match `analytics.views`. `{today}` is a placeholder for the reference date. `{entries}` and
`{integrated}` are placeholders for the source relations: other views, or a single period of them.
"""

from datetime import date

from chartspark.operators.artists import ROSTER_DEPTH, ROSTER_YEARS
from chartspark.sites import CHART_DEPTH, HOME_MARKET, SITES

# Calendar dimension bounds: starts on a Monday, ends on a Sunday and spans about 52,000 days.
CALENDAR_START = date(1957, 12, 30)
CALENDAR_END = date(2100, 1, 3)

_SONG = "music_name, artist_name"
# Sentinel for null dates; no entry can have this value.
_NO_DATE = "DATE '0000-01-01'"

# Views cast varchar columns, which blocks predicate pushdown. Wrapping the column in an array
# avoids the cast, and the optimizer then removes the array.
_RAW_ROWS = " UNION ALL ".join(f"""
    SELECT '{site.name}' AS site, {site.has_markets} AS by_market, week_key,
        array(basedt)[0] AS basedt,
        {"array(country_code)[0]" if site.has_markets else "string(NULL)"} AS country_code,
        chart_id, music_id, music_rank, {_SONG}
    FROM raw_data.{site.table}""" for site in SITES)

CHART_ENTRIES = rf"""
SELECT *, {CHART_DEPTH + 1} - music_rank AS points,
    NOT by_market OR country_code = '{HOME_MARKET}' AS at_home,
    CASE WHEN basedt RLIKE r'\A(?!0000)[0-9]{{8}}\z' THEN try_cast(
        concat_ws('-', left(basedt, 4), substr(basedt, 5, 2), right(basedt, 2)) AS DATE)
    END AS chart_date
FROM ({_RAW_ROWS})
"""

CHART_DAYS = f"""
SELECT try_add(DATE '{CALENDAR_START}', int(id)) AS day, replace(string(day), '-') AS basedt,
    replace(string(day - weekday(day)), '-') AS week_key
FROM range(0, {(CALENDAR_END - CALENDAR_START).days + 1}, 1, 1)
"""

_IN_CALENDAR = f"week_key BETWEEN '{CALENDAR_START:%Y%m%d}' AND '{CALENDAR_END:%Y%m%d}'"

# Chart entries with `chart_date` taken from the calendar dimension, so date filters apply to the
# calendar and dynamic partition pruning reads only the matching weeks. The few rows outside the
# calendar, undated rows and inserts not yet moved to a week partition are always scanned.
CALENDAR_ENTRIES = f"""
SELECT /*+ BROADCAST(d) */ e.* EXCEPT (chart_date), d.day AS chart_date
FROM raw_data.chart_entries e LEFT JOIN raw_data.chart_days d
    ON e.week_key = d.week_key AND e.basedt = d.basedt
WHERE e.{_IN_CALENDAR}
UNION ALL
SELECT * FROM raw_data.chart_entries WHERE week_key IS NULL OR NOT {_IN_CALENDAR}
"""


def _date_range_sql(start_date: str, end_date: str) -> str:
    """Build an inclusive date filter that scans only matching weeks and unpartitioned inserts."""
    start_week_key, start_key, end_key = (
        f"date_format({day}, 'yyyyMMdd')"
        for day in (f"trunc({start_date}, 'week')", start_date, end_date)
    )
    return f"""(week_key BETWEEN {start_week_key} AND {end_key} OR week_key IS NULL)
        AND basedt BETWEEN {start_key} AND {end_key} AND chart_date BETWEEN {start_date} AND {end_date}"""


# `greatest` and `least` ignore nulls, so a null bound leaves that end of the range open.
CHART_ENTRIES_BETWEEN = f"""
SELECT * FROM raw_data.chart_entries
WHERE {_date_range_sql("greatest(start_date, DATE '0001-01-01')", "least(end_date, DATE '9999-12-31')")}
"""


def _rule_joins_sql(field: str, column: str) -> str:
    return f"""
    LEFT JOIN rules whole_{field} ON whole_{field}.field = '{field}'
        AND whole_{field}.site = e.site AND whole_{field}.whole_value = e.{column}
    LEFT JOIN rules part_{field} ON part_{field}.field = '{field}'
        AND part_{field}.site = e.site AND part_{field}.whole_value IS NULL"""


def _rewrite_column_sql(field: str, column: str) -> str:
    candidates = ", ".join(
        f"""array_min(transform({alias_prefix}_{field}.listed, r -> CASE
            WHEN contains(e.{column}, r.from_value)
                AND (r.only_title IS NULL OR r.only_title = e.music_name)
            THEN named_struct('rule_id', r.rule_id, 'value', {replacement}) END))"""
        for alias_prefix, replacement in (
            ("whole", "r.to_value"),
            ("part", f"replace(e.{column}, r.from_value, r.to_value)"),
        )
    )
    return f"coalesce(least({candidates}).value, e.{column}) AS {column}"


INTEGRATED_CHART = f"""
WITH rules AS (
    SELECT site, field, CASE match_kind WHEN 'exact' THEN from_value END AS whole_value,
        collect_list(struct(rule_id, from_value, only_title, to_value)) AS listed
    FROM raw_data.name_rules WHERE match_kind IN ('exact', 'substring') GROUP BY ALL
)
SELECT chart_date AS basedt, {_rewrite_column_sql("title", "music_name")}, music_rank,
    {_rewrite_column_sql("artist", "artist_name")}, points AS score, e.site AS site_name
FROM {{entries}} e
    {_rule_joins_sql("title", "music_name")} {_rule_joins_sql("artist", "artist_name")}
WHERE at_home AND (NOT by_market OR music_rank <= {CHART_DEPTH})
"""

# Derive ranks from counts per score and score bucket to avoid sorting all songs in a single task.
INTEGRATED_CHART_SUMMARY = f"""
WITH totals AS (
    SELECT {_SONG}, sum(score) AS total_score FROM {{integrated}} GROUP BY ALL
), levels AS (
    SELECT total_score, shiftright(total_score, 16) AS band, count(*) AS tied
    FROM totals GROUP BY total_score
), bands AS (
    SELECT band, sum(sum(tied)) OVER (ORDER BY band DESC) - sum(tied) AS ahead
    FROM levels GROUP BY band
), ranks AS (
    SELECT total_score,
        1 + ahead + sum(tied) OVER (PARTITION BY l.band ORDER BY total_score DESC) - tied AS rank
    FROM levels l LEFT JOIN bands b ON l.band <=> b.band
)
SELECT t.*, int(rank) AS total_rank
FROM totals t LEFT JOIN ranks r ON t.total_score <=> r.total_score
"""


def _weekly_means_sql(scope: str) -> str:
    return f"""
    SELECT chart_date, {_SONG},
        (sum(points)::DECIMAL(19, 0) / count(points)::DECIMAL(19, 0))::DECIMAL(12, 2) AS avg_score
    FROM {{entries}} WHERE music_rank <= {CHART_DEPTH} AND {scope} GROUP BY ALL"""


# Spark propagates filters across `=` but not `<=>`, so undated rows join on a sentinel date.
# Averages of 1 to 100 points have under 10,000 distinct values per day regardless of song count,
# so their ranks are broadcast and the songs are shuffled only once.
ALL_CHART_BYPERIOD = f"""
WITH means AS (
    SELECT coalesce(chart_date, {_NO_DATE}) AS day, {_SONG}, avg_score
    FROM ({_weekly_means_sql("at_home")})
), ranks AS (
    SELECT day, avg_score,
        1 + sum(count(*)) OVER (PARTITION BY day ORDER BY avg_score DESC) - count(*) AS rank
    FROM means GROUP BY day, avg_score
)
SELECT /*+ BROADCAST(r) */
    nullif(m.day, {_NO_DATE}) AS basedt, {_SONG}, m.avg_score, int(rank) AS integrated_rank
FROM means m LEFT JOIN ranks r ON m.day = r.day AND m.avg_score <=> r.avg_score
"""

_FIRST_MONDAY = "trunc(add_months({today}, -6), 'week')"

RANK_SUMMARY = f"""
WITH recent AS (
    SELECT *, greatest(trunc(chart_date, 'month'), {_FIRST_MONDAY}) AS start
    FROM raw_data.chart_entries
    WHERE {_date_range_sql(_FIRST_MONDAY, "{today}")}
        AND weekday(chart_date) = 0 AND at_home AND music_rank <= {CHART_DEPTH}
)
SELECT upper(site) AS data_source, basedt,
    format_string('%s년 %s월 %d주차', left(basedt, 4), substr(basedt, 5, 2),
        datediff(chart_date, start) DIV 7 + 1) AS base_dt_str,
    {_SONG}, music_rank, points AS music_rank_point, music_rank || '등' AS music_rank_str
FROM recent
"""

TOP_ONE_MONTHLY_CHART = f"""
WITH weekly AS (
    SELECT *, rank() OVER (PARTITION BY chart_date ORDER BY avg_score DESC) AS place
    FROM ({_weekly_means_sql("true")})
), wins AS (
    SELECT trunc(chart_date, 'month') AS month_start, {_SONG}, count(*) AS top1_count
    FROM weekly WHERE place = 1 GROUP BY ALL
), periods AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY top1_count DESC) AS place,
        add_months(month_start,
            -int(months_between(month_start, (SELECT min(month_start) FROM wins))) % 6) AS start
    FROM wins
), leaders AS (
    SELECT *,
        date_format(start, 'yyyy-MM~') || date_format(add_months(start, 5), 'yyyy-MM') AS month6
    FROM periods WHERE place = 1
)
SELECT date_format(month_start, 'yyyy-MM') AS month, {_SONG}, top1_count, month6, (
    SELECT month6 FROM leaders
    ORDER BY abs(datediff(add_months(start, 3), {{today}})) NULLS LAST, start DESC LIMIT 1
) AS recent_month6
FROM leaders ORDER BY month NULLS LAST
"""

TOP_FIVE_MONTHLY_CHART_BY_SITE = f"""
WITH wins AS (
    SELECT upper(site) AS site, date_format(chart_date, 'yyyy-MM') AS month, {_SONG},
        count(*) AS top1_count
    FROM {{entries}} WHERE music_rank = 1 AND at_home GROUP BY ALL
), placed AS (
    SELECT *, rank() OVER (PARTITION BY site, month ORDER BY top1_count DESC) AS place FROM wins
)
SELECT site, month, {_SONG}, top1_count FROM placed WHERE place <= 5
"""

# Joining by track also co-locates duplicate entries, so they are shuffled only once.
KPOP_IN_FOREIGN_CHART = f"""
WITH home_credits AS (
    SELECT DISTINCT artist_name FROM raw_data.chart_entries
    WHERE country_code = '{HOME_MARKET}' AND music_rank <= {ROSTER_DEPTH}
        AND {_date_range_sql(f"add_months({{today}}, -{12 * ROSTER_YEARS})", "{today}")}
), roster AS (
    SELECT DISTINCT upper(trim(name)) AS artist
    FROM home_credits LATERAL VIEW explode(split(artist_name, ',')) AS name WHERE trim(name) <> ''
), abroad AS (
    SELECT basedt, country_code, music_id, music_name, music_rank, artist_name
    FROM raw_data.chart_entries WHERE country_code <> '{HOME_MARKET}' AND music_id IS NOT NULL
), tracks AS (
    SELECT DISTINCT artist_name, music_id FROM (SELECT DISTINCT artist_name, music_id FROM abroad)
        LATERAL VIEW explode(split(artist_name, ',')) AS name
    WHERE upper(trim(name)) IN (SELECT artist FROM roster)
)
SELECT DISTINCT basedt, country_code, music_id, music_name, music_rank,
    artist_name AS original_artist_name
FROM abroad JOIN tracks USING (artist_name, music_id)
"""
