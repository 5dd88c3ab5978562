"""Shuffle rows into shards by a permutation that can be computed for any single row.

A Feistel network permutes the smallest power-of-four range that holds all row
numbers. A number that lands outside the table is permuted again until it is
inside, which keeps the whole a permutation. The shard is the new number
modulo the number of shards and the slot what is left, so shards differ by at
most one row, and anyone who knows a row's number, the number of rows and the
seed can say where the row is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.positions import unused_name, with_position
from .wordhash import GOLDEN, mix

#: Rounds of the network; four make the order hard to tell from a random one.
ROUNDS = 4


def permute(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The new place of each of ``numbers`` in a permutation of range(n)."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * GOLDEN + np.uint64(seed))
    out = np.array(numbers, np.uint64)
    live = np.arange(len(out))
    while len(live):
        x = out[live]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[live] = left << half | right
        live = live[out[live] >= n]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, *order_cols: str, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (from 0 without gaps).

    Rows are numbered in ascending ``order_cols``, nulls first; rows that tie
    on all of them take their places in no set order. An existing shard or
    slot column is replaced. The rows are written once on the way, so pass
    keys and sizes here rather than whole texts.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    rows = rows.drop("shard", "slot")
    number = unused_name(rows, "_number")
    rows = with_position(rows, *order_cols, out=number)
    n = rows.count()

    @F.pandas_udf("bigint")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    return rows.withColumn(number, place(number)).select(
        "*", F.pmod(number, F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col(number) / n_shards).cast("bigint").alias("slot")).drop(number)
