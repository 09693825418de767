"""DuckDB reference SQL for the queries in `extraction_steps` that do not require page parsing."""

REPORTING_WEEK = """
SELECT run_id, run_date, run_date - 7 AS week_key, run_date - 4 AS page_date
FROM crawl_runs WHERE site = 'spotify'
"""

DROP_UNAVAILABLE_PAGES = """
SELECT page_id, run_id, site, country_code, length(html)::INT AS html_length
FROM chart_pages
WHERE html IS NOT NULL AND CASE site
    WHEN 'bugs' THEN coalesce(http_status, 0) < 400
    WHEN 'spotify' THEN NOT regexp_matches(html, 'No data available|데이터를 사용할 수 없습니다')
    ELSE site IN ('billboard', 'genie') END
"""
