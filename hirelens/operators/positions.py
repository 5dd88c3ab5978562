"""Dense 0-based row positions in a total order, without a global sort task.

Rows are range-partitioned and sorted by the order key, so partitions follow
each other in key order. A row's position is then the number of rows in the
partitions before its own plus its index within it. The sorted rows are
written once below the checkpoint folder: the counts and the rows then come
from the same partitions, even when an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

#: monotonically_increasing_id() keeps the partition above this bit, the row index below it.
PARTITION_BIT = 33


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def with_position(df: DataFrame, *order_cols: str, out: str = "position") -> DataFrame:
    """Add ``out``: each row's 0-based position in ascending ``order_cols`` (nulls first).

    Rows that tie on every order column get distinct positions in no set order.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "positions")
    row, part, before = (unused_name(df, name) for name in ("_row", "_part", "_before"))
    (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
     .withColumn(row, F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn(part, F.shiftright(row, PARTITION_BIT))
    # One row per partition, so the running sum and the broadcast stay small.
    earlier = rows.groupBy(part).agg(F.count("*").alias("size")).select(
        part, F.coalesce(F.sum("size").over(
            Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias(before))
    index = F.col(row).bitwiseAND((1 << PARTITION_BIT) - 1)
    return (rows.join(F.broadcast(earlier), part)
            .withColumn(out, F.col(before) + index)
            .select(*df.columns, out))


def slice_by_position(df: DataFrame, order_col: str, start: int = 0,
                      end: int | None = None) -> DataFrame:
    """Rows whose 0-based position in ``order_col`` order (unique, not null) lies in [start, end).

    Only the keys are numbered; the rows are then read with a plain range
    filter on the key, which reaches the scan.
    """
    if start < 0 or (end is not None and end < start):
        raise ValueError("need 0 <= start <= end")
    if start == 0 and end is None:
        return df
    wanted = F.col("_pos") >= start
    if end is not None:
        wanted = wanted & (F.col("_pos") < end)
    low, high = (with_position(df.select(order_col), order_col, out="_pos").where(wanted)
                 .agg(F.min(order_col), F.max(order_col)).first())
    return df.where(F.lit(False) if low is None else F.col(order_col).between(low, high))
