"""DuckDB reference SQL for the queries in `extraction` that do not require page parsing."""

PAGE_MANIFEST = """
WITH due AS (
    SELECT *,
        CASE WHEN site IN ('billboard', 'bugs') OR site = 'genie' AND grain = 'D' THEN run_date
            WHEN site = 'genie' AND grain = 'W' THEN date_trunc('week', run_date)
            WHEN site = 'genie' AND grain = 'M' THEN date_trunc('month', run_date)
            WHEN site = 'spotify' THEN run_date - 7 END AS day,
        CASE site WHEN 'billboard' THEN strftime(run_date, '%Y-%m-%d')
            WHEN 'spotify' THEN strftime(run_date - 4, '%Y-%m-%d')
            ELSE strftime(day, '%Y%m%d') END AS page_date
    FROM crawl_runs WHERE run_kind <> 'backfill'
)
SELECT run_id, template_id, site, chart_id, country_code, page_no,
    strftime(day, '%Y%m%d') AS basedt,
    url_template.replace('{chart}', chart_id::VARCHAR).replace('{date}', page_date)
        .replace('{grain}', grain) AS url
FROM due JOIN page_templates USING (site) WHERE day IS NOT NULL
"""
