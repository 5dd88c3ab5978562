"""Top-k and keep-first helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; planned as a bounded top-k (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (make ``order`` total for a deterministic pick).

    Planned as a partial group limit before the shuffle, so a key that
    holds a large share of rows sends one row per map task, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
