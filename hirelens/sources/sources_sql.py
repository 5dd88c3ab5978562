"""Reference SQL (DuckDB dialect) for searches, saved pages and category split."""

from __future__ import annotations

RESUME_POINT_SQL = """
WITH latest AS (
  SELECT query_params, last_page FROM crawl_progress
  QUALIFY row_number() OVER (PARTITION BY query_params
                             ORDER BY saved_at DESC NULLS LAST, last_page DESC NULLS LAST) = 1)
SELECT s.search_id, s.query_params, COALESCE(l.last_page, 1) AS last_page
FROM job_searches s LEFT JOIN latest l ON s.query_params = l.query_params"""

PAGE_MANIFEST_SQL = f"""
WITH r AS ({RESUME_POINT_SQL}),
b AS (SELECT s.search_id, s.base_url, s.query_params, greatest(s.start_page, r.last_page) AS first_page,
             s.start_page, s.end_page
      FROM job_searches s JOIN r USING (search_id)
      WHERE s.end_page IS NOT NULL AND s.start_page <= s.end_page)
SELECT search_id, n::INTEGER AS page,
       base_url || '?' || query_params || '&page=' || CAST(n AS VARCHAR) AS url
FROM b, range(first_page, end_page + 1) t(n)"""

READ_SNAPSHOTS_SQL = """
SELECT DISTINCT snapshot_id, url, kind, page, fetched_at, html,
       CASE WHEN kind = 'detail' AND strpos(url, '/job/') > 0
            THEN regexp_extract(url, '^.*/job/(.*)$', 1) END AS job_id
FROM page_snapshots"""

WRITE_BY_CATEGORY_SQL = """
SELECT seq,
       right(COALESCE(NULLIF(regexp_extract(source_url, 'jobcat=([\\pL\\pN_]+)', 1), ''), 'unknown'), 4)
         AS category,
       strftime(timezone('UTC', crawled_at), '%Y%m%d') AS run_date
FROM listings"""
