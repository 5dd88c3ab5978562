"""Absent markers written by the extractors, and their conversion to real nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts a CSV reader treats as missing (the pandas default NA tokens), matched exactly.
NA_TOKENS = (
    "", "N/A", "n/a", "NA", "<NA>", "#N/A", "#N/A N/A", "#NA", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def nulled(col: Column | str) -> Column:
    """The value, or null when it is exactly one of the absent markers."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NA_TOKENS), c)


def null_sentinels(df: DataFrame) -> DataFrame:
    """Turn absent markers into nulls in every string column; other columns unchanged.

    Exact, case-sensitive matching without trimming, so ' N/A' and the
    Chinese defaults such as '未知' stay. Idempotent.
    """
    return df.select(*[
        nulled(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
