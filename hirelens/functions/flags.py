"""Flags and labels derived from card text: remote work, listed company, company size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Card tag marking remote work (also matches '部分遠端工作', partly remote).
REMOTE_TAG = "遠端工作"
#: Card tag marking a company listed on an exchange.
LISTED_TAG = "上市上櫃"
#: Name fragments marking a large company: international, group, corporation, tech, electronics.
LARGE_COMPANY_WORDS = ("國際", "集團", "股份", "科技", "電子")
LARGE = "大型"
SMALL_MEDIUM = "中小型"


def has_tag(tags: Column, tag: str) -> Column:
    """Substring test on the joined tag text; null tags give false."""
    return F.coalesce(tags.contains(tag), F.lit(False))


def flag_tags(df: DataFrame, col: str = "tags") -> DataFrame:
    """Add is_remote and is_listed from the tag text."""
    return df.withColumns({
        "is_remote": has_tag(F.col(col), REMOTE_TAG),
        "is_listed": has_tag(F.col(col), LISTED_TAG),
    })


def company_size(company: Column) -> Column:
    """'大型' when the name holds a large-company word, else '中小型' (also for null)."""
    hit = F.lit(False)
    for w in LARGE_COMPANY_WORDS:
        hit = hit | F.coalesce(company.contains(w), F.lit(False))
    return F.when(hit, F.lit(LARGE)).otherwise(F.lit(SMALL_MEDIUM))


def classify_company_size(df: DataFrame, col: str = "company") -> DataFrame:
    return df.withColumn("company_size", company_size(F.col(col)))
