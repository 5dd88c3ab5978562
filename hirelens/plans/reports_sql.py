"""Reference SQL (DuckDB dialect) for the market reports, over the ``features`` CTE."""

from __future__ import annotations

from ..functions.experience import EXPERIENCE_LEVELS
from .features_sql import FEATURES_CTE, _q
from .reports import LEVEL_ALIASES

_W = f"WITH {FEATURES_CTE}"
_LEVELS = ", ".join(f"({i + 1}, {_q(l)})" for i, l in enumerate(EXPERIENCE_LEVELS))

POSTING_COUNTS_SQL = f"""{_W}
SELECT count(*) AS total_rows, count(salary_avg) AS salaried_rows,
       count(*) FILTER (WHERE NOT imputed) AS parsed_rows FROM features"""

NULL_PROFILE_SQL = f"""{_W}
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
    "seq", "job_id", "job_title", "company", "industry", "location", "experience_level",
    "experience_rank", "education", "tags", "salary_avg", "is_remote", "is_listed",
    "company_size"))} FROM features)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

EXPERIENCE_DISTRIBUTION_SQL = f"""{_W},
levels(experience_rank, experience_level) AS (VALUES {_LEVELS})
SELECT l.experience_level, l.experience_rank, count(f.seq) AS n
FROM levels l LEFT JOIN features f ON f.experience_level = l.experience_level
GROUP BY l.experience_level, l.experience_rank
ORDER BY n DESC, l.experience_rank"""

TOP_INDUSTRIES_SQL = f"""{_W}
SELECT industry, count(*) AS n FROM features WHERE industry IS NOT NULL
GROUP BY industry ORDER BY n DESC, industry LIMIT 10"""

INDUSTRY_SALARY_SQL = f"""{_W}
SELECT industry, avg(salary_avg) AS mean_salary, median(salary_avg) AS median_salary,
       count(*) AS n
FROM features WHERE industry IS NOT NULL
GROUP BY industry ORDER BY n DESC, industry LIMIT 10"""

LOCATION_SALARY_SQL = f"""{_W}
SELECT location, avg(salary_avg) AS mean_salary, count(*) AS n
FROM features WHERE location IS NOT NULL GROUP BY location ORDER BY location"""

TOP_SKILLS_SQL = f"""{_W}
SELECT t.skill, count(*) AS n FROM features f JOIN title_terms t
  ON strpos(f.title_clean, t.skill) > 0
GROUP BY t.skill ORDER BY n DESC, t.skill LIMIT 10"""

REMOTE_TOP_SKILLS_SQL = f"""{_W}
SELECT t.skill, count(*) AS n FROM features f JOIN title_terms t
  ON strpos(f.title_clean, t.skill) > 0
WHERE f.is_remote
GROUP BY t.skill ORDER BY n DESC, t.skill LIMIT 10"""

SKILL_SALARY_SQL = f"""{_W}
SELECT t.skill, avg(f.salary_avg) AS mean_salary, count(*) AS n
FROM features f JOIN title_terms t ON strpos(f.title_lower, t.skill) > 0
WHERE f.salary_avg IS NOT NULL
GROUP BY t.skill ORDER BY mean_salary DESC, t.skill LIMIT 10"""

SKILLS_BY_EXPERIENCE_SQL = f"""{_W}
SELECT f.experience_level, t.skill, count(*) AS n
FROM features f JOIN title_terms t ON strpos(f.title_clean, t.skill) > 0
WHERE t.skill_index < 5
GROUP BY f.experience_level, f.experience_rank, t.skill
ORDER BY n DESC, f.experience_rank ASC NULLS LAST, t.skill LIMIT 10"""

SKILLS_BY_EDUCATION_SQL = f"""{_W}
SELECT f.education, t.skill, count(*) AS n
FROM features f JOIN title_terms t ON strpos(f.title_clean, t.skill) > 0
WHERE t.skill_index < 5
GROUP BY f.education, t.skill
ORDER BY n DESC, f.education ASC NULLS LAST, t.skill LIMIT 10"""

REMOTE_BY_INDUSTRY_SQL = f"""{_W}
SELECT industry, count(job_id) AS n FROM features WHERE is_remote AND industry IS NOT NULL
GROUP BY industry ORDER BY n DESC, industry LIMIT 10"""

REMOTE_BY_EDUCATION_SQL = f"""{_W}
SELECT education, count(job_id) AS n FROM features WHERE is_remote AND education IS NOT NULL
GROUP BY education ORDER BY n DESC, education"""

REMOTE_DISTRIBUTION_SQL = f"""{_W}
SELECT is_remote, count(*) AS n FROM features GROUP BY is_remote ORDER BY n DESC, is_remote"""

INDUSTRY_EXPERIENCE_PIVOT_SQL = f"""{_W}
SELECT industry, {", ".join(
    f"count(job_id) FILTER (WHERE experience_level = {_q(l)}) AS {a}"
    for l, a in zip(EXPERIENCE_LEVELS, LEVEL_ALIASES))}
FROM features WHERE industry IS NOT NULL AND experience_level IS NOT NULL
GROUP BY industry ORDER BY industry LIMIT 10"""

EXPERIENCE_REMOTE_PIVOT_SQL = f"""{_W}
SELECT experience_level, count(job_id) FILTER (WHERE NOT is_remote) AS remote_false,
       count(job_id) FILTER (WHERE is_remote) AS remote_true
FROM features WHERE experience_level IS NOT NULL
GROUP BY experience_level, experience_rank ORDER BY experience_rank"""


def _box_sql(keys: str, where: str, order: str) -> str:
    return f"""{_W},
v AS (SELECT {keys}, salary_avg AS x FROM features WHERE {where}),
q AS (SELECT {keys}, count(*) AS n,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY {keys}),
b AS (SELECT q.*, q3 - q1 AS iqr FROM q)
SELECT {", ".join("b." + k.strip() for k in keys.split(","))}, b.n, b.q1, b.median, b.q3,
       COALESCE(min(v.x) FILTER (WHERE v.x >= b.q1 - 1.5 * b.iqr AND v.x <= b.q1), b.q1) AS whisker_low,
       COALESCE(max(v.x) FILTER (WHERE v.x >= b.q3 AND v.x <= b.q3 + 1.5 * b.iqr), b.q3) AS whisker_high,
       count(*) FILTER (WHERE v.x < b.q1 - 1.5 * b.iqr OR v.x > b.q3 + 1.5 * b.iqr) AS n_outliers
FROM b JOIN v USING ({keys})
GROUP BY {", ".join("b." + k.strip() for k in keys.split(","))}, b.n, b.q1, b.median, b.q3, b.iqr
ORDER BY {order}"""


SALARY_BOX_BY_EXPERIENCE_SQL = _box_sql("experience_level, experience_rank",
                                        "experience_level IS NOT NULL", "b.experience_rank")
SALARY_BOX_BY_REMOTE_SQL = _box_sql("is_remote", "true", "b.is_remote")

SALARY_HISTOGRAM_SQL = f"""{_W},
r AS (SELECT CASE WHEN min(salary_avg) = max(salary_avg) THEN min(salary_avg) - 0.5 ELSE min(salary_avg) END AS lo,
             CASE WHEN min(salary_avg) = max(salary_avg) THEN max(salary_avg) + 0.5 ELSE max(salary_avg) END AS hi,
             count(salary_avg) AS cnt
      FROM features),
w AS (SELECT lo, hi, (hi - lo) / 20 AS width FROM r WHERE cnt > 0),
bins AS (SELECT range::INTEGER AS bin FROM range(20)),
placed AS (
  SELECT LEAST(GREATEST(CASE WHEN x < lo + b0 * width THEN b0 - 1
                             WHEN x >= lo + (b0 + 1) * width THEN b0 + 1 ELSE b0 END, 0), 19) AS bin
  FROM (SELECT f.salary_avg AS x, w.lo, w.width,
               floor((f.salary_avg - w.lo) / w.width)::INTEGER AS b0
        FROM features f, w WHERE f.salary_avg IS NOT NULL)
)
SELECT bins.bin, w.lo + bins.bin * w.width AS lower, w.lo + (bins.bin + 1) * w.width AS upper,
       count(placed.bin) AS n
FROM w, bins LEFT JOIN placed ON placed.bin = bins.bin
GROUP BY bins.bin, w.lo, w.width ORDER BY bins.bin"""

COMPANY_SIZE_PAY_SQL = f"""{_W}
SELECT company_size, is_listed, count(*) AS n, avg(salary_avg) AS mean_salary,
       median(salary_avg) AS median_salary, avg(is_remote::DOUBLE) AS remote_share
FROM features GROUP BY company_size, is_listed ORDER BY company_size, is_listed"""

TOP_HIRING_COMPANIES_SQL = f"""{_W}
SELECT company, count(*) AS n, count(DISTINCT job_id) AS postings, avg(salary_avg) AS mean_salary
FROM features WHERE company IS NOT NULL
GROUP BY company ORDER BY n DESC, company LIMIT 10"""

PAY_BY_CRAWL_MONTH_SQL = f"""{_W}
SELECT industry, strftime(timezone('UTC', crawled_at), '%Y-%m') AS month, count(*) AS n,
       count(DISTINCT job_id) AS postings, median(salary_avg) AS median_salary
FROM features WHERE industry IS NOT NULL AND crawled_at IS NOT NULL
GROUP BY industry, month ORDER BY industry, month"""
