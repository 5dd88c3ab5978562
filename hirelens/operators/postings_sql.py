"""Reference SQL (DuckDB dialect) for the posting-set operations."""

from __future__ import annotations

from ..plans.features_sql import nulled

KNOWN_JOB_IDS_SQL = f"""
SELECT DISTINCT job_id FROM (SELECT {nulled('job_id')} AS job_id FROM posting_store)
WHERE job_id IS NOT NULL"""

_PRESENT = f"""present AS (
  SELECT seq, {nulled('job_id')} AS job_id, {nulled('job_title')} AS job_title,
         {nulled('company')} AS company, {nulled('salary')} AS salary,
         {nulled('source_url')} AS source_url, card_pos, crawled_at
  FROM listings WHERE {nulled('job_id')} IS NOT NULL),
known AS ({KNOWN_JOB_IDS_SQL})"""

NEW_POSTINGS_SQL = f"""WITH {_PRESENT}
SELECT seq, job_id, job_title, company, source_url FROM present
WHERE job_id NOT IN (SELECT job_id FROM known)"""

DEDUP_WITHIN_PAGE_SQL = f"""WITH {_PRESENT}
SELECT source_url, job_id, seq, job_title, card_pos FROM present
QUALIFY row_number() OVER (PARTITION BY source_url, job_id ORDER BY seq) = 1"""

UNION_DEDUP_SQL = f"""WITH {_PRESENT}
SELECT job_id, seq, job_title, company, salary, source_url, crawled_at FROM present
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq) = 1"""

DETAIL_FETCH_QUEUE_SQL = f"""WITH {_PRESENT}
SELECT job_id, seq, source_url, 'https://jobs.example/job/' || job_id AS detail_url FROM present
WHERE job_id NOT IN (SELECT job_id FROM known)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seq) = 1"""
