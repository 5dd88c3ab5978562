"""Job-title cleaning and the skill terms matched in titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .patterns import SPACE_CHAR, literal

#: Role and filler words deleted from lower-cased titles, tried in this order at each
#: position; 'ai' counts only when followed by one white-space character.
TITLE_STOP_WORDS = (
    "工程師", "資料", "數據", "analyst", "engineer", "scientist", "developer", "ai ",
    "人工智慧", "機器學習", "資深", "主任", "專案", "管理", "系統", "技術", "資訊", "研發",
    "助理", "中心", "維運", "應屆", "新鮮人", "應用", "軟體", "it", "php", "ml",
)

#: Skill terms looked for as substrings of titles, in report order.
TITLE_SKILLS = (
    "python", "sql", "etl", "big data", "hadoop", "spark", "aws", "gcp", "azure",
    "machine learning", "llm", "mongodb", "mysql", "pandas", "tableau", "docker",
    "kubernetes", "data analysis", "cloud", "power bi", "tensorflow", "pytorch",
)

#: How many leading terms of TITLE_SKILLS the pair reports (by level, by education) use.
PAIR_REPORT_SKILLS = 5


def _stop_pattern() -> str:
    parts = []
    for w in TITLE_STOP_WORDS:
        parts.append("ai" + SPACE_CHAR if w == "ai " else literal(w))
    return "|".join(parts)


STOP_PATTERN = _stop_pattern()


def title_lower(title: Column) -> Column:
    return F.lower(title)


def title_clean(lowered: Column) -> Column:
    """Delete stop words in one left-to-right pass; can join text ('big 資料data' -> 'big data')."""
    return F.regexp_replace(lowered, STOP_PATTERN, "")


def clean_titles(df: DataFrame, col: str = "job_title") -> DataFrame:
    """Add title_lower and title_clean for each title (null titles stay null)."""
    low = title_lower(F.col(col))
    return df.withColumns({"title_lower": low, "title_clean": title_clean(low)})


def title_skill_hits(text: Column, terms: tuple[str, ...] = TITLE_SKILLS) -> Column:
    """array<struct<skill_index:int, skill:string>> of the terms that are substrings of ``text``."""
    catalog = F.array(*[
        F.struct(F.lit(i).alias("skill_index"), F.lit(t).alias("skill"))
        for i, t in enumerate(terms)
    ])
    return F.filter(catalog, lambda s: F.coalesce(F.instr(text, s["skill"]) > 0, F.lit(False)))


def match_title_skills(df: DataFrame, text_col: str = "title_clean",
                       terms: tuple[str, ...] = TITLE_SKILLS) -> DataFrame:
    """One row per (row, term) where the term occurs in ``text_col``; other columns carried.

    A narrow generator: no shuffle, one pass, each term counted once per title.
    """
    hits = F.explode(title_skill_hits(F.col(text_col), terms)).alias("_hit")
    keep = [c for c in df.columns]
    return (df.select(*keep, hits)
            .select(*keep, F.col("_hit.skill").alias("skill"),
                    F.col("_hit.skill_index").alias("skill_index")))
