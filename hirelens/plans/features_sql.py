"""Reference SQL (DuckDB dialect) for the analysis table and the column rules.

Used to cross-check the Spark plans: views named after the crawl tables
(``listings``, ...) must exist. The rules are restated in SQL rather than
generated from the Spark code; only the word lists are shared.
"""

from __future__ import annotations

from ..functions.experience import EXPERIENCE_LEVELS
from ..functions.flags import LARGE_COMPANY_WORDS
from ..functions.nulls import NA_TOKENS
from ..functions.salary import DIGITS_FROM, DIGITS_TO
from ..functions.titles import TITLE_SKILLS, TITLE_STOP_WORDS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in NA_TOKENS)
_LISTING_TEXT = ("job_title", "job_id", "company", "industry", "location", "experience",
                 "education", "salary", "tags", "update_date", "source_url")
# RE2 has no Unicode white-space class, so the characters are listed.
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STOP_RE2 = "|".join("ai" + _SPACE if w == "ai " else w for w in TITLE_STOP_WORDS)
_LEVEL_CASE = "CASE {col} " + " ".join(
    f"WHEN {_q(l)} THEN {i + 1}" for i, l in enumerate(EXPERIENCE_LEVELS)) + " END"
_SKILL_VALUES = ", ".join(f"({i}, {_q(t)})" for i, t in enumerate(TITLE_SKILLS))


def nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


NULL_SENTINELS_SQL = (
    "SELECT seq, " + ", ".join(f"{nulled(c)} AS {c}" for c in _LISTING_TEXT)
    + ", page, card_pos, crawled_at FROM listings"
)

NORMALIZE_SALARIES_SQL = f"""
WITH t AS (
  SELECT seq, salary,
         regexp_replace(translate(salary, {_q(DIGITS_FROM)}, {_q(DIGITS_TO)}), ',', '', 'g') AS s
  FROM listings
), g AS (
  SELECT seq, salary,
         salary IS NULL OR salary = '' OR salary = '待遇面議' AS no_info,
         regexp_matches(s, '^月薪[0-9]+(~[0-9]+)?元') AS monthly,
         regexp_matches(s, '^年薪[0-9]+(~[0-9]+)?元') AS annual,
         regexp_matches(s, '^時薪[0-9]+元') AS hourly,
         regexp_matches(s, '^日薪[0-9]+元') AS daily,
         TRY_CAST(NULLIF(regexp_extract(s, '^(?:月|年)薪([0-9]+)(?:~([0-9]+))?元', 1), '') AS BIGINT) AS a,
         TRY_CAST(NULLIF(regexp_extract(s, '^(?:月|年)薪([0-9]+)(?:~([0-9]+))?元', 2), '') AS BIGINT) AS b,
         TRY_CAST(NULLIF(regexp_extract(s, '^(?:時|日)薪([0-9]+)元', 1), '') AS HUGEINT) AS h
  FROM t
), m AS (
  SELECT seq, salary,
    CASE WHEN no_info THEN NULL WHEN monthly THEN a WHEN annual THEN a // 12
         WHEN hourly THEN TRY_CAST(h * 176 AS BIGINT) WHEN daily THEN TRY_CAST(h * 22 AS BIGINT) END AS salary_min,
    CASE WHEN no_info THEN NULL WHEN monthly THEN b WHEN annual THEN b // 12 END AS salary_max,
    CASE WHEN no_info THEN '無薪資資訊'
         WHEN monthly THEN CASE WHEN b IS NOT NULL AND b <> 0 THEN '' ELSE '最低保證薪資' END
         WHEN annual THEN '年薪轉換為月薪'
         WHEN hourly THEN '推估（時薪 × 8小時 × 22天）'
         WHEN daily THEN '推估（日薪 × 22天）'
         ELSE '無法解析薪資格式' END AS salary_note
  FROM g
)
SELECT seq, salary, salary_min, salary_max,
       CASE WHEN salary_max IS NOT NULL AND salary_max <> 0
            THEN (salary_min::DOUBLE + salary_max::DOUBLE) / 2 ELSE salary_min::DOUBLE END AS salary_avg,
       salary_note
FROM m
"""

RANK_EXPERIENCE_SQL = f"""
SELECT seq, CASE WHEN r IS NOT NULL THEN experience END AS experience_level, r AS experience_rank
FROM (SELECT seq, experience, {_LEVEL_CASE.format(col='experience')} AS r FROM listings)
"""

_DEFAULT_PAY = """CASE WHEN {lvl} IN ('1年以上', '2年以上', '3年以上') THEN 57000.0
                      WHEN {lvl} IN ('4年以上', '5年以上') THEN 60000.0
                      WHEN {lvl} IN ('6年以上', '7年以上', '8年以上', '10年以上') THEN 65000.0
                      ELSE 50000.0 END"""

IMPUTE_SALARIES_SQL = f"""
WITH pay AS ({NORMALIZE_SALARIES_SQL}), lvl AS ({RANK_EXPERIENCE_SQL})
SELECT seq, COALESCE(p.salary_avg, {_DEFAULT_PAY.format(lvl='l.experience_level')}) AS salary_avg,
       p.salary_avg IS NULL AS imputed
FROM pay p JOIN lvl l USING (seq)
"""

_LARGE = " OR ".join(f"contains(company, {_q(w)})" for w in LARGE_COMPANY_WORDS)

#: CTE ``features``: the analysis table plus imputed flag and cleaned titles.
FEATURES_CTE = f"""
pay AS ({NORMALIZE_SALARIES_SQL}),
nl AS ({NULL_SENTINELS_SQL}),
ranked AS (
  SELECT nl.*, {_LEVEL_CASE.format(col='nl.experience')} AS experience_rank, pay.salary_avg AS parsed_avg
  FROM nl JOIN pay USING (seq)
),
features AS (
  SELECT seq, job_id, job_title, company, industry, location,
         CASE WHEN experience_rank IS NOT NULL THEN experience END AS experience_level,
         experience_rank, education, tags,
         COALESCE(parsed_avg, {_DEFAULT_PAY.format(lvl='CASE WHEN experience_rank IS NOT NULL THEN experience END')}) AS salary_avg,
         COALESCE(contains(tags, '遠端工作'), false) AS is_remote,
         COALESCE(contains(tags, '上市上櫃'), false) AS is_listed,
         CASE WHEN COALESCE({_LARGE}, false) THEN '大型' ELSE '中小型' END AS company_size,
         parsed_avg IS NULL AS imputed,
         lower(job_title) AS title_lower,
         regexp_replace(lower(job_title), {_q(_STOP_RE2)}, '', 'g') AS title_clean,
         crawled_at
  FROM ranked
),
title_terms(skill_index, skill) AS (VALUES {_SKILL_VALUES})
"""

FEATURE_LIST = ("seq, job_id, job_title, company, industry, location, experience_level, "
                "experience_rank, education, tags, salary_avg, is_remote, is_listed, company_size")

BUILD_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT {FEATURE_LIST} FROM features"

FLAG_TAGS_SQL = f"WITH {FEATURES_CTE} SELECT seq, is_remote, is_listed FROM features"

CLASSIFY_COMPANY_SIZE_SQL = f"WITH {FEATURES_CTE} SELECT seq, company_size FROM features"

CLEAN_TITLES_SQL = (f"WITH {FEATURES_CTE} SELECT seq, title_lower, title_clean FROM features "
                    "WHERE job_title IS NOT NULL")

MATCH_TITLE_SKILLS_SQL = f"""
WITH {FEATURES_CTE}
SELECT f.seq, t.skill, t.skill_index FROM features f JOIN title_terms t
  ON f.title_clean IS NOT NULL AND strpos(f.title_clean, t.skill) > 0
"""

SALARIED_POSTINGS_SQL = f"""
WITH {FEATURES_CTE}
SELECT seq, job_title, industry, location, experience_level, education, salary_avg, is_remote,
       is_listed, tags, company_size
FROM features WHERE salary_avg IS NOT NULL
"""

REMOTE_POSTINGS_SQL = f"""
WITH {FEATURES_CTE}
SELECT seq, job_id, job_title, industry, education, experience_level, salary_avg
FROM features WHERE is_remote
"""

PREVIEW_TITLES_SQL = f"SELECT seq, {nulled('job_title')} AS job_title FROM listings ORDER BY seq LIMIT 10"

SLICE_POSTINGS_ALL_SQL = "SELECT seq, job_id, job_title, company, salary, source_url FROM listings"
