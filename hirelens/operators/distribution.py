"""Distribution statistics of a numeric column: box plots, histogram, density curve.

Rows are counted once for each group and value. Everything else works on this
small table, with counts as weights: Spark scans the input once and uses the
table again for each step. Scalars that a second step needs (range, bandwidth)
are scalar subqueries, so nothing comes to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHISKER_IQR = 1.5


def value_counts(df: DataFrame, value: str, *keys: str) -> DataFrame:
    """How many rows have each value (``_v``, ``_c``) in each group; null values are left out."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
            .agg(F.count("*").alias("_c")))


def box_stats(df: DataFrame, value: str, keys: Sequence[str],
              few_groups: bool = False) -> DataFrame:
    """Per group: n, q1, median, q3 (linear interpolation), whiskers and outlier count.

    A whisker is the furthest value within 1.5 IQR of its quartile, or the
    quartile itself when no value lies in that band. The quartiles (one row
    per group) are joined back to the values by group key. Pass
    ``few_groups=True`` when the group count is bounded by construction (ten
    experience levels, two remote flags): the quartile table is then
    broadcast, so a group holding most rows is never shuffled into one task.
    """
    vals = value_counts(df, value, *keys)
    quart = (vals.groupBy(*keys)
             .agg(F.sum("_c").alias("n"), F.percentile("_v", [0.25, 0.5, 0.75], F.col("_c")).alias("_q"))
             .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo_fence = F.col("q1") - WHISKER_IQR * F.col("iqr")
    hi_fence = F.col("q3") + WHISKER_IQR * F.col("iqr")
    v = F.col("_v")
    # Values below the low whisker are exactly those below the low fence (and
    # likewise above), so whiskers and outliers come from one more pass.
    quart_side = F.broadcast(quart) if few_groups else quart
    tails = (vals.join(quart_side, on=list(keys), how="inner")
             .groupBy(*keys)
             .agg(F.min(F.when((v >= lo_fence) & (v <= F.col("q1")), v)).alias("_wl"),
                  F.max(F.when((v >= F.col("q3")) & (v <= hi_fence), v)).alias("_wh"),
                  F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_c")).otherwise(0)).alias("n_outliers")))
    return (quart.join(tails, on=list(keys), how="inner")
            .select(*keys, "n", "q1", "median", "q3",
                    F.coalesce("_wl", "q1").alias("whisker_low"),
                    F.coalesce("_wh", "q3").alias("whisker_high"),
                    F.col("n_outliers").cast("bigint").alias("n_outliers")))


def _with_stats(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Add n, lo, hi and squares (the sum of squared differences from the mean) of all ``values`` to each row.

    A range without width is widened by 0.5 each way.
    """
    v, c = F.col("_v"), F.col("_c")
    stats = values.agg(F.struct(F.sum("_c").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"),
                                F.sum(v * c).alias("sum"), F.sum(v * v * c).alias("squares"))).scalar()
    flat = F.col("s.lo") == F.col("s.hi")
    return rows.withColumn("s", stats).select(
        *rows.columns, "s.n", F.when(flat, F.col("s.lo") - 0.5).otherwise(F.col("s.lo")).alias("lo"),
        F.when(flat, F.col("s.hi") + 0.5).otherwise(F.col("s.hi")).alias("hi"),
        F.when(flat, 0.0).otherwise(F.col("s.squares") - F.col("s.sum") * F.col("s.sum") / F.col("s.n")).alias("squares"))


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins over [min, max]; last bin closed; empty bins kept.

    Counts are a grouped aggregate over bin numbers, joined to the fixed list
    of ``bins`` bins. No rows for empty input.
    """
    values = value_counts(df, value)
    width = ((F.col("hi") - F.col("lo")) / bins).alias("width")
    placed = _with_stats(values, values).select("_v", "_c", "lo", width)
    v, start, step = F.col("_v"), F.col("lo"), F.col("width")
    b0 = F.floor((v - start) / step).cast("int")
    # Correct floating-point rounding so bin b holds exactly [lo + b w, lo + (b+1) w).
    b = (F.when(v < start + b0 * step, b0 - 1)
         .when(v >= start + (b0 + 1) * step, b0 + 1)
         .otherwise(b0))
    counts = (placed.select("_c", F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.sum("_c").alias("n")))
    grid = _with_stats(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), values).where(
        "lo is not null").select("bin", "lo", width)
    # The bin list has exactly ``bins`` rows, so broadcasting it is size-bounded.
    return (counts.join(F.broadcast(grid), "bin", "right")
            .select("bin", (start + F.col("bin") * step).alias("lower"), (start + (F.col("bin") + 1) * step).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def density_curve(df: DataFrame, value: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x, scaled by n x bin width.

    Bandwidth is Scott's rule, stddev_samp x n^(-1/5). Each distinct value adds
    its weighted kernel to every grid point; the per-point sums aggregate
    map-side, so work is (distinct values x points) and no pair table is
    materialised. No rows when n < 2 or the variance is 0.
    """
    values = value_counts(df, value)
    grid = _with_stats(values, values).where("n > 1 and squares > 0").withColumns({
        "span": F.col("hi") - F.col("lo"),
        "bw": F.sqrt(F.col("squares") / (F.col("n") - 1)) * F.pow("n", F.lit(-0.2))})
    contrib = (grid.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
               .withColumn("x", F.col("lo") + F.col("point") * (F.col("span") / (points - 1)))
               .withColumn("_k", F.col("_c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("_v")) / F.col("bw"), 2))
                           / (math.sqrt(2.0 * math.pi) * F.col("bw")) * (F.col("span") / bins)))
    return (contrib.groupBy("point", "x").agg(F.sum("_k").alias("density"))
            .select(F.col("point").cast("int").alias("point"), "x", "density")
            .orderBy("point"))
