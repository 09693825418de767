"""DuckDB reference SQL for the exact queries in `artists`."""

from chartspark.plans import common_sql as sql

_ENTRY_KEY = "chart_id, basedt, country_code, music_rank"
_IS_FOREIGN_ENTRY = (
    "country_code <> 'KR' AND chart_date IS NOT NULL AND music_id IS NOT NULL"
)

HOME_ARTIST_ROSTER = f"""
SELECT upper(piece) AS artist, count(DISTINCT ({_ENTRY_KEY})) AS entries,
    min(chart_date) AS first_date, max(chart_date) AS last_date, min(music_rank) AS best_rank,
    count(DISTINCT piece) AS spellings
FROM (SELECT *, unnest(pieces) AS piece FROM {sql.MARKET_ENTRIES})
WHERE {sql.ON_RECENT_HOME_CHART} GROUP BY ALL
"""

HOME_ARTIST_SHARE_ABROAD = f"""
WITH totals AS (
    SELECT country_code, chart_date, count(*) AS entries
    FROM {sql.MARKET_ENTRIES} WHERE {_IS_FOREIGN_ENTRY} GROUP BY ALL
), home AS (
    SELECT country_code, chart_date, count(DISTINCT ({_ENTRY_KEY})) AS hits,
        count(DISTINCT artist) AS names, min(music_rank) AS best_home_rank
    FROM {sql.CREDITS} WHERE {_IS_FOREIGN_ENTRY} AND artist IN {sql.ROSTER} GROUP BY ALL
)
SELECT country_code, chart_date, entries, coalesce(hits, 0) AS home_entries,
    coalesce(names, 0) AS home_artists, home_entries / entries AS home_share, best_home_rank
FROM totals LEFT JOIN home USING (country_code, chart_date)
"""

KPOP_ABROAD_POINT_IN_TIME = f"""
WITH home AS (
    SELECT artist AS home_artist, chart_date AS last_home_date, min(music_rank) AS last_home_rank
    FROM {sql.CREDITS} WHERE country_code = 'KR' AND music_rank <= 200 GROUP BY ALL
)
SELECT chart_id, chart_date, country_code, music_rank, artist, music_id, music_name,
    last_home_date, last_home_rank
FROM {sql.CREDITS} ASOF JOIN home ON artist = home_artist AND chart_date >= last_home_date
WHERE {_IS_FOREIGN_ENTRY} AND last_home_date >= chart_date - INTERVAL 2 YEAR
"""

HOME_TO_FOREIGN_LAG = f"""
WITH reach AS (
    SELECT music_id, country_code, min(chart_date) AS debut, min(music_rank) AS peak
    FROM {sql.MARKET_ENTRIES} WHERE chart_date IS NOT NULL AND music_id <> '' GROUP BY ALL
), home AS (
    SELECT music_id, debut AS home_debut, peak AS home_peak,
        unnest((SELECT list(DISTINCT country_code) FROM reach WHERE country_code <> 'KR')) AS market
    FROM reach WHERE country_code = 'KR'
)
SELECT home.music_id, market AS country_code, home_debut, home_peak, debut AS foreign_debut,
    peak AS foreign_peak, (debut - home_debut)::INT AS lag_days
FROM home LEFT JOIN reach ON reach.music_id = home.music_id AND reach.country_code = market
"""

ARTIST_LEADERBOARD = f"""
SELECT *,
    rank() OVER (PARTITION BY country_code, chart_year ORDER BY points DESC)::INT AS artist_rank
FROM (
    SELECT country_code, year(chart_date)::INT AS chart_year, artist, count(*) AS entries,
        count(*) FILTER (music_rank = 1) AS number_ones, count(DISTINCT music_name) AS titles,
        sum(101 - music_rank)::BIGINT AS points,
        sum((101 - music_rank) / len(artists)) AS shared_points
    FROM {sql.CREDITS} WHERE chart_date IS NOT NULL AND music_rank <= 100 GROUP BY ALL
)
"""

ARTIST_COLLABORATIONS = f"""
SELECT artist AS artist_a, artist_b, count(*) AS entries, count(DISTINCT music_name) AS titles,
    count(DISTINCT country_code)::INT AS markets, min(music_rank) AS best_rank
FROM (SELECT *, unnest(artists) AS artist_b FROM {sql.CREDITS})
WHERE artist < artist_b GROUP BY ALL
"""

# Enumerate every valid segmentation of each credit, then select the best one.
ARTIST_CREDIT_BRIDGE = f"""
WITH RECURSIVE credits AS (
    SELECT site, artist_name, count(*) AS entries,
        if(site = 'spotify', ',', ' & | FEATURING ') AS separator,
        if(site = 'bugs', [upper(artist_name)], string_split_regex(upper(artist_name), separator))
            AS pieces,
        regexp_extract_all(upper(artist_name), separator) AS joints
    FROM {sql.RAW_ROWS} WHERE artist_name IS NOT NULL GROUP BY site, artist_name
), parts AS (
    SELECT site, artist_name, low, high, trim(array_to_string(
        [pieces[n] || if(n < high, joints[n], '') FOR n IN range(low, high + 1)], ''), ' ') AS name
    FROM credits, unnest(range(1, len(pieces) + 1)) a(low),
        unnest(range(low, len(pieces) + 1)) b(high)
    WHERE low = high OR name IN (SELECT trim(pieces[1], ' ') FROM credits WHERE len(pieces) = 1)
), cuts AS (
    SELECT site, artist_name, [0]::BIGINT[] AS ends, []::VARCHAR[] AS names FROM credits
    UNION ALL
    SELECT site, artist_name, ends || [high], names || [name]
    FROM cuts JOIN parts USING (site, artist_name) WHERE low = ends[-1] + 1
), best AS (
    FROM cuts JOIN credits USING (site, artist_name) WHERE ends[-1] = len(pieces)
    QUALIFY row_number() OVER (PARTITION BY site, artist_name ORDER BY len(ends), ends DESC) = 1
)
SELECT site, artist_name,
    row_number() OVER (PARTITION BY site, artist_name ORDER BY list_position(names, artist))::INT
        AS position,
    artist, entries
FROM (SELECT site, artist_name, entries, names, unnest(list_distinct(names)) AS artist FROM best)
WHERE artist <> ''
"""

CROSS_SITE_ARTISTS = f"""
SELECT artist, count(DISTINCT site) AS sites, count(*) AS entries,
    count(*) FILTER (position = 1) AS lead_entries, sum(points)::BIGINT AS points,
    rank() OVER (ORDER BY sum(points) DESC)::INT AS artist_rank
FROM {sql.ENTRIES} JOIN ({ARTIST_CREDIT_BRIDGE}) USING (site, artist_name)
WHERE music_rank <= 100 AND {sql.IS_HOME_MARKET} GROUP BY artist
"""
