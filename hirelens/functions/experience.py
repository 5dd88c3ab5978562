"""Experience levels, their order, and default pay by level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The ten ordered experience levels: any experience, then 'n years or more'.
#: There is no nine-year level, so '9年以上' ranks as null.
EXPERIENCE_LEVELS = (
    "經歷不拘", "1年以上", "2年以上", "3年以上", "4年以上", "5年以上",
    "6年以上", "7年以上", "8年以上", "10年以上",
)

#: Default monthly pay filled in when none could be parsed, by experience level.
DEFAULT_PAY_1_TO_3_YEARS = 57000.0
DEFAULT_PAY_4_TO_5_YEARS = 60000.0
DEFAULT_PAY_6_YEARS_UP = 65000.0
DEFAULT_PAY_OTHER = 50000.0

_LEVELS_1_TO_3 = ("1年以上", "2年以上", "3年以上")
_LEVELS_4_TO_5 = ("4年以上", "5年以上")
_LEVELS_6_UP = ("6年以上", "7年以上", "8年以上", "10年以上")


def experience_rank(col: Column) -> Column:
    """1..10 for an exact level text, else null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in EXPERIENCE_LEVELS]), col)
    return F.when(pos > 0, pos.cast("int"))


def rank_experience(df: DataFrame, col: str = "experience") -> DataFrame:
    """Add experience_level (the text when it is a level, else null) and experience_rank."""
    rank = experience_rank(F.col(col))
    return df.withColumns({
        "experience_level": F.when(rank.isNotNull(), F.col(col)),
        "experience_rank": rank,
    })


def default_pay(level: Column) -> Column:
    """Fixed default pay for a level; a null or unknown level gets the general default."""
    return (F.when(level.isin(*_LEVELS_1_TO_3), F.lit(DEFAULT_PAY_1_TO_3_YEARS))
            .when(level.isin(*_LEVELS_4_TO_5), F.lit(DEFAULT_PAY_4_TO_5_YEARS))
            .when(level.isin(*_LEVELS_6_UP), F.lit(DEFAULT_PAY_6_YEARS_UP))
            .otherwise(F.lit(DEFAULT_PAY_OTHER)))


def impute_salaries(df: DataFrame, avg_col: str = "salary_avg",
                    level_col: str = "experience_level") -> DataFrame:
    """Fill a null average pay from the experience level; add ``imputed``."""
    avg = F.col(avg_col)
    return df.withColumns({
        "imputed": avg.isNull(),
        avg_col: F.coalesce(avg, default_pay(F.col(level_col))),
    })
