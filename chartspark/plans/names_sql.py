"""DuckDB SQL equivalents of the queries in `names`, except clustering and similarity search."""

from chartspark.plans import common_sql as sql

_HAS_MUSIC_ID = "site <> 'billboard' AND music_id NOT IN ('', 'None')"
_RULE_VALUE = (
    "CASE r.field WHEN 'title' THEN e.music_name WHEN 'artist' THEN e.artist_name END"
)

NAME_RULE_USAGE = f"""
WITH matches AS (
    SELECT rule_id, copies,
        rule_id = min(rule_id) OVER (PARTITION BY e.site, field, {sql.SONG_KEY}) AS wins
    FROM (SELECT site, {sql.SONG_KEY}, count(*) AS copies FROM {sql.RAW_ROWS}
        WHERE {sql.ON_LEADERBOARD} GROUP BY ALL) e
    JOIN name_rules r ON {sql.rule_match_condition(_RULE_VALUE)}
)
SELECT rule_id, site, field, coalesce(sum(copies), 0)::BIGINT AS matched_rows,
    coalesce(sum(copies) FILTER (wins), 0)::BIGINT AS applied_rows,
    CASE WHEN applied_rows > 0 THEN 'active' WHEN matched_rows > 0 THEN 'shadowed'
        ELSE 'unused' END AS status
FROM name_rules LEFT JOIN matches USING (rule_id) GROUP BY rule_id, site, field
"""

RESOLVE_ALIAS_CHAINS = f"""
WITH RECURSIVE renames AS (
    SELECT site, from_value AS name, arg_min(to_value, rule_id) AS next_name FROM name_rules
    WHERE field = 'artist' AND match_kind = 'exact' AND only_title IS NULL GROUP BY ALL
), walk AS (
    SELECT site, artist_name, count(*) AS entries, artist_name AS name, []::VARCHAR[] AS passed
    FROM {sql.RAW_ROWS} WHERE artist_name IS NOT NULL GROUP BY site, artist_name
    UNION ALL
    SELECT site, artist_name, entries, next_name, list_append(passed, name)
    FROM walk JOIN renames USING (site, name) WHERE NOT list_contains(passed, name)
)
SELECT site, artist_name, entries, if(circular, NULL, name) AS final_name,
    if(circular, NULL, len(passed))::INT AS hops, circular
FROM (SELECT *, list_contains(passed, name) AS circular FROM walk)
QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY site, artist_name)
"""

SONG_NAME_HISTORY = f"""
WITH spelled AS (
    SELECT site, music_id, chart_date, {sql.SONG_KEY} FROM {sql.ENTRIES}
    WHERE {_HAS_MUSIC_ID} AND chart_date IS NOT NULL AND {sql.HAS_NAMES}
    GROUP BY site, music_id, chart_date, {sql.SONG_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY site, music_id, chart_date ORDER BY count(*) DESC, {sql.SONG_KEY}) = 1
), starts AS (
    SELECT * FROM spelled QUALIFY [{sql.SONG_KEY}] IS DISTINCT FROM
        lag([{sql.SONG_KEY}]) OVER (PARTITION BY site, music_id ORDER BY chart_date)
)
SELECT site, music_id, row_number() OVER along::INT AS version, {sql.SONG_KEY},
    chart_date AS valid_from, lead(chart_date) OVER along AS valid_to
FROM starts WINDOW along AS (PARTITION BY site, music_id ORDER BY chart_date)
"""

SITE_ID_CROSSWALK = f"""
WITH usual AS (
    SELECT {sql.SONG_KEY}, site, first(music_id ORDER BY uses DESC, music_id) AS id, count(*) AS ids
    FROM (SELECT {sql.SONG_KEY}, site, music_id, count(*) AS uses
        FROM (SELECT * REPLACE ({sql.CANONICAL_TITLE_EXPR}, {sql.CANONICAL_CREDIT_EXPR}) FROM {sql.RAW_ROWS} e
            WHERE {_HAS_MUSIC_ID} AND e.music_name <> '' AND e.artist_name <> '')
        GROUP BY ALL)
    GROUP BY ALL
)
SELECT {sql.SONG_KEY}, min(id) FILTER (site = 'bugs') AS bugs_id,
    min(id) FILTER (site = 'genie') AS genie_id, min(id) FILTER (site = 'spotify') AS spotify_id,
    max(ids) > 1 AS ambiguous
FROM usual GROUP BY {sql.SONG_KEY} HAVING count(*) >= 2
"""
