"""Reference SQL for the queries whose result SQL can state exactly, by query name.

Every statement runs in DuckDB over views named after the crawl tables.
Queries that parse HTML, tag skills with look-around rules, estimate, or
stream have no entry here; they are checked against hand-derived cases and
brute-force versions instead.
"""

from __future__ import annotations

from .operators import postings_sql as PS
from .plans import features_sql as FS
from .plans import reports_sql as RS
from .sources import sources_sql as SS

REFERENCE_SQL: dict[str, str] = {
    "null_sentinels": FS.NULL_SENTINELS_SQL,
    "normalize_salaries": FS.NORMALIZE_SALARIES_SQL,
    "rank_experience": FS.RANK_EXPERIENCE_SQL,
    "impute_salaries": FS.IMPUTE_SALARIES_SQL,
    "build_features": FS.BUILD_FEATURES_SQL,
    "flag_tags": FS.FLAG_TAGS_SQL,
    "classify_company_size": FS.CLASSIFY_COMPANY_SIZE_SQL,
    "clean_titles": FS.CLEAN_TITLES_SQL,
    "match_title_skills": FS.MATCH_TITLE_SKILLS_SQL,
    "salaried_postings": FS.SALARIED_POSTINGS_SQL,
    "remote_postings": FS.REMOTE_POSTINGS_SQL,
    "preview_titles": FS.PREVIEW_TITLES_SQL,
    "slice_postings": FS.SLICE_POSTINGS_ALL_SQL,
    "posting_counts": RS.POSTING_COUNTS_SQL,
    "null_profile": RS.NULL_PROFILE_SQL,
    "experience_distribution": RS.EXPERIENCE_DISTRIBUTION_SQL,
    "top_industries": RS.TOP_INDUSTRIES_SQL,
    "industry_salary": RS.INDUSTRY_SALARY_SQL,
    "flagship_industry_pay": RS.INDUSTRY_SALARY_SQL,
    "location_salary": RS.LOCATION_SALARY_SQL,
    "top_skills": RS.TOP_SKILLS_SQL,
    "remote_top_skills": RS.REMOTE_TOP_SKILLS_SQL,
    "skill_salary": RS.SKILL_SALARY_SQL,
    "skills_by_experience": RS.SKILLS_BY_EXPERIENCE_SQL,
    "skills_by_education": RS.SKILLS_BY_EDUCATION_SQL,
    "remote_by_industry": RS.REMOTE_BY_INDUSTRY_SQL,
    "remote_by_education": RS.REMOTE_BY_EDUCATION_SQL,
    "remote_distribution": RS.REMOTE_DISTRIBUTION_SQL,
    "industry_experience_pivot": RS.INDUSTRY_EXPERIENCE_PIVOT_SQL,
    "experience_remote_pivot": RS.EXPERIENCE_REMOTE_PIVOT_SQL,
    "salary_box_by_experience": RS.SALARY_BOX_BY_EXPERIENCE_SQL,
    "salary_box_by_remote": RS.SALARY_BOX_BY_REMOTE_SQL,
    "salary_histogram": RS.SALARY_HISTOGRAM_SQL,
    "company_size_pay": RS.COMPANY_SIZE_PAY_SQL,
    "top_hiring_companies": RS.TOP_HIRING_COMPANIES_SQL,
    "pay_by_crawl_month": RS.PAY_BY_CRAWL_MONTH_SQL,
    "known_job_ids": PS.KNOWN_JOB_IDS_SQL,
    "new_postings": PS.NEW_POSTINGS_SQL,
    "dedup_within_page": PS.DEDUP_WITHIN_PAGE_SQL,
    "union_dedup": PS.UNION_DEDUP_SQL,
    "detail_fetch_queue": PS.DETAIL_FETCH_QUEUE_SQL,
    "resume_point": SS.RESUME_POINT_SQL,
    "page_manifest": SS.PAGE_MANIFEST_SQL,
    "read_snapshots": SS.READ_SNAPSHOTS_SQL,
    "write_by_category": SS.WRITE_BY_CATEGORY_SQL,
}
