"""The analysis table every report reads.

Pay is parsed from the raw text first (absent markers and nulls get
different notes), then absent markers become nulls, experience is ranked,
missing pay is imputed by level, and remote/listed flags and company size
are derived. All of it is projection: one narrow stage, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.experience import impute_salaries, rank_experience
from ..functions.flags import classify_company_size, flag_tags
from ..functions.nulls import null_sentinels
from ..functions.salary import normalize_salaries
from ..functions.titles import clean_titles

FEATURE_COLUMNS = (
    "seq", "job_id", "job_title", "company", "industry", "location", "experience_level",
    "experience_rank", "education", "tags", "salary_avg", "is_remote", "is_listed",
    "company_size",
)

#: Columns the salary reports work from.
SALARIED_COLUMNS = (
    "seq", "job_title", "industry", "location", "experience_level", "education", "salary_avg",
    "is_remote", "is_listed", "tags", "company_size",
)

REMOTE_COLUMNS = ("seq", "job_id", "job_title", "industry", "education", "experience_level",
                  "salary_avg")


def prepare_features(listings: DataFrame) -> DataFrame:
    """Feature columns plus ``imputed`` (pay filled by default), the cleaned title and the
    crawl time."""
    parsed = normalize_salaries(listings.select(
        "seq", "job_id", "job_title", "company", "industry", "location", "experience",
        "education", "tags", "salary", "crawled_at"))
    df = null_sentinels(parsed.drop("salary_note", "salary_min", "salary_max"))
    df = rank_experience(df, "experience")
    df = impute_salaries(df)
    df = flag_tags(df)
    df = classify_company_size(df)
    df = clean_titles(df)
    return df.select(*FEATURE_COLUMNS, "imputed", "title_lower", "title_clean", "crawled_at")


def build_features(listings: DataFrame) -> DataFrame:
    """One row per listing with the 14 analysis columns; repeated listings are kept."""
    return prepare_features(listings).select(*FEATURE_COLUMNS)


def salaried_postings(features: DataFrame) -> DataFrame:
    """Rows with a pay figure, projected to the salary-report columns."""
    return features.where(F.col("salary_avg").isNotNull()).select(*SALARIED_COLUMNS)


def remote_postings(features: DataFrame) -> DataFrame:
    """Rows flagged as offering remote work."""
    return features.where(F.col("is_remote"))


def preview_titles(listings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` titles in crawl order (absent markers nulled); a bounded top-n."""
    return (null_sentinels(listings.select("seq", "job_title")).orderBy("seq").limit(n))


def slice_postings(listings: DataFrame, start: int = 0, end: int | None = None) -> DataFrame:
    """Listings at 0-based positions [start, end) of crawl order, columns unchanged."""
    from ..operators.positions import slice_by_position
    return slice_by_position(listings, "seq", start, end)
