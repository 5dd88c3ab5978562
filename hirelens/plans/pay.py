"""What postings pay: subtotals, lasting shifts, what a skill adds, and estimates where no pay is stated."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.experience import default_pay
from ..functions.nulls import nulled
from ..functions.salary import normalize_salaries
from ..functions.titles import clean_titles, title_skill_hits
from ..functions.urls import utc_date
from ..operators.postings import union_dedup

# -- subtotals ----------------------------------------------------------------------

CUBE = ("industry", "location", "experience_level")


def pay_cube(features: DataFrame) -> DataFrame:
    """Pay by industry, location and experience level, with every subtotal and the total.

    The flags by_industry, by_location and by_experience tell a subtotal's null
    from a missing value. Counts and pay come from rows counted once for each
    pay value, distinct postings from their own pass over distinct ids, so
    neither multiplies whole rows by the eight kinds of subtotal.
    """
    subset = F.grouping_id(*CUBE).cast("int").alias("subset")
    values = features.groupBy(*CUBE, "salary_avg").agg(F.count("*").alias("c"))
    pay = values.cube(*CUBE).agg(
        subset, F.sum("c").alias("n"), F.lit(None).cast("bigint").alias("n_postings"),
        (F.sum(F.col("salary_avg") * F.col("c")) / F.sum(F.when(F.col("salary_avg").isNotNull(), F.col("c")))).alias("mean_pay"),
        F.percentile("salary_avg", F.lit(0.5), F.col("c")).alias("median_pay"))
    ids = features.select(*CUBE, "job_id").distinct().cube(*CUBE).agg(
        subset, F.lit(None).cast("bigint").alias("n"), F.count_distinct("job_id").alias("n_postings"),
        F.lit(None).cast("double").alias("mean_pay"), F.lit(None).cast("double").alias("median_pay"))
    both = pay.unionByName(ids).groupBy("subset", *CUBE).agg(
        *[F.max(c).alias(c) for c in ("n", "n_postings", "mean_pay", "median_pay")])
    flags = [(F.col("subset").bitwiseAND(bit) == 0).alias(name)
             for name, bit in (("by_industry", 4), ("by_location", 2), ("by_experience", 1))]
    return both.select(*flags, *CUBE, "n", "n_postings", "mean_pay", "median_pay")


# -- shifts ---------------------------------------------------------------------------

#: Weeks that a pay level has to last, and what a further level costs in the choice of levels.
LEAST_WEEKS, PENALTY = 4, 3.0
#: Sums closer than this count as equal.
SAME = 1e-9


def weekly_pay(listings: DataFrame) -> DataFrame:
    """The median stated pay of each industry and week (Monday, UTC), over rows with pay above 0."""
    rows = normalize_salaries(listings.select(nulled("industry").alias("industry"), "salary", "crawled_at"))
    day = utc_date(F.col("crawled_at"))
    week = F.date_sub(day, F.weekday(day))
    return (rows.where("industry is not null and salary_avg > 0")
            .groupBy("industry", week.alias("week")).agg(F.percentile("salary_avg", 0.5).alias("pay")))


def pay_shift_points(listings: DataFrame) -> DataFrame:
    """The lasting pay levels of each industry: when each began, for how long, and its ratio to the one before."""
    schema = "industry string, run int, start_week date, n_weeks int, pay_level double, pay_ratio double"
    return weekly_pay(listings).groupBy("industry").applyInPandas(_levels_of_industry, schema)


def _levels_of_industry(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week")
    y = np.log(weeks["pay"].to_numpy())
    starts = level_starts(y)
    levels = [math.exp(part.mean()) for part in np.split(y, starts[1:])]
    return pd.DataFrame({
        "industry": weeks["industry"].iloc[0], "run": range(1, len(starts) + 1),
        "start_week": weeks["week"].to_numpy()[starts], "n_weeks": np.diff([*starts, len(y)]), "pay_level": levels,
        "pay_ratio": [None, *[b / a for a, b in zip(levels, levels[1:], strict=False)]]})


def level_starts(y: np.ndarray) -> list[int]:
    """Where the levels of a series start, such that they fit it best for their number.

    Each level but the first costs PENALTY * ln(n) times the variance that
    neighbouring values show. Of equally good choices the one with fewest
    levels wins, then the one that starts them earliest.
    """
    n = len(y)
    if n < 2 * LEAST_WEEKS:
        return [0]
    cost = PENALTY * math.log(n) * float(np.square(np.diff(y)).sum()) / (2 * (n - 1))
    # Sums from the mean keep the squares small and exact enough.
    z = y - y.mean()
    sums, squares = np.append(0, np.cumsum(z)), np.append(0, np.cumsum(z * z))

    def spread(i: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i), 0)

    # best[k][i]: the least sum for the values from i on in k + 1 levels.
    best = [np.array([spread(i, np.array([n]))[0] if n - i >= LEAST_WEEKS else np.inf for i in range(n)])]
    while (len(best) + 1) * LEAST_WEEKS <= n:
        rest = np.full(n, np.inf)
        for i in range(n - (len(best) + 1) * LEAST_WEEKS + 1):
            ends = np.arange(i + LEAST_WEEKS, n)
            rest[i] = (spread(i, ends) + best[-1][ends]).min() + cost
        best.append(rest)
    totals = np.array([b[0] for b in best])
    k, starts = int(np.flatnonzero(totals <= totals.min() + SAME)[0]), [0]
    while k:
        ends = np.arange(starts[-1] + LEAST_WEEKS, n)
        totals = spread(starts[-1], ends) + best[k - 1][ends]
        starts.append(int(ends[np.flatnonzero(totals <= totals.min() + SAME)[0]]))
        k -= 1
    return starts


# -- what a skill adds ------------------------------------------------------------------

OTHERS = ("industry", "experience", "education", "city")


def skill_pay_premium(listings: DataFrame) -> DataFrame:
    """How much more postings with a skill pay when industry, experience, education and city are equal.

    A ridge regression of the logarithm of pay on one indicator for each skill
    and each value of the other four. Spark adds up the products of all pairs
    of indicators; their table has a row and a column for each value, not for
    each posting, and is solved at once.
    """
    kept = union_dedup(normalize_salaries(listings)).where("salary_avg > 0")
    kept = clean_titles(kept.withColumn("city", F.substring("location", 1, 3)))
    skills = F.coalesce(title_skill_hits(F.col("title_clean"))["skill"], F.array().cast("array<string>"))
    named = [F.concat(F.lit(c + "="), F.coalesce(F.concat(F.lit("="), c), F.lit(""))) for c in OTHERS]
    rows = kept.select(F.log("salary_avg").alias("y"), F.concat(
        F.transform(skills, lambda s: F.concat(F.lit("skill="), s)), F.array(*named)).alias("x"))
    low, high = rows.agg(F.percentile("y", [0.01, 0.99])).first()[0] or (0.0, 0.0)
    alike = rows.groupBy("x").agg(F.count("*").alias("n"), F.sum(F.greatest(F.lit(low), F.least(F.lit(high), "y"))).alias("y"))
    products = (alike.withColumn("a", F.explode("x")).withColumn("b", F.explode(F.concat("x", F.array(F.lit(""))))).groupBy("a", "b")
                .agg(F.sum("n").alias("n"), F.sum("y").alias("y")).toPandas())
    spark, schema = listings.sparkSession, "skill string, n bigint, pay_ratio double"
    if products.empty:
        return spark.createDataFrame([], schema)
    own = products[products["b"] == ""].set_index("a").sort_index()
    total = alike.agg(F.sum("n"), F.sum("y")).first()
    place = {name: i for i, name in enumerate(own.index)}
    gram = np.zeros((len(place) + 1,) * 2)
    pairs = products[products["b"] != ""]
    gram[pairs["a"].map(place), pairs["b"].map(place)] = pairs["n"]
    gram[-1, :-1] = gram[:-1, -1] = own["n"]
    gram[-1, -1] = total[0]
    penalty = np.diag([1.0] * len(place) + [0.0])
    b = np.linalg.solve(gram + penalty, np.append(own["y"], total[1]))
    return spark.createDataFrame([(name[6:], int(own["n"].iloc[i]), float(math.exp(b[i]))) for name, i in place.items()
                                  if name.startswith("skill=")], schema)


# -- estimates --------------------------------------------------------------------------

#: What an estimate may depend on.
INPUTS = ("job_title", "company", "industry", "location", "experience", "education", "tags")
#: Hashed features, weight of the penalty, and one in how many postings is held out.
N_FEATURES, REGULARISATION, HELD_OUT = 1 << 14, 0.01, 5
#: How far beyond the quartiles pay is taken at its word, in distances between them (of logarithms).
OUTLIER_IQR = 1.5


def _tokens() -> Column:
    """Each input as a whole, and the words, the pairs of characters and the tags in it."""
    fields = [F.concat(F.lit(c + "="), F.coalesce(c, F.lit(""))) for c in INPUTS]
    title = F.lower(F.coalesce("job_title", F.lit("")))
    parts = [F.regexp_extract_all(title, F.lit("([a-z0-9+#]+)"), 1), F.regexp_extract_all(title, F.lit("(?=([^ -~]{2}))"), 1),
             F.split(F.coalesce("tags", F.lit("")), ", "), F.array(F.substring(F.coalesce("location", F.lit("")), 1, 3))]
    return F.concat(F.array(*fields), *[F.transform(p, lambda w, i=i: F.concat(F.lit(f"{i}:"), w)) for i, p in enumerate(parts)])


def estimate_undisclosed_pay(listings: DataFrame) -> DataFrame:
    """Monthly pay of each listing as its title, company and conditions suggest it.

    A linear model of the logarithm of pay learns from four fifths of the
    postings that state it. Amounts far outside the middle half count as the
    furthest that still belong to it, so absurd ones have no more weight than
    others; estimates stay within the same bounds.
    ``role`` tells 'train', 'test' (held out by posting id) and 'undisclosed'
    rows. Stated pay of 0 is not learned from. Without any stated pay the
    estimate is the default for the experience level.
    """
    key = F.when(F.col("job_id") != "N/A", F.xxhash64("job_id")).otherwise(F.xxhash64(F.lit("seq"), "seq"))
    rows = normalize_salaries(listings.select("seq", "job_id", "salary", *INPUTS)).select(
        "seq", "salary_avg", "experience", _tokens().alias("tokens"),
        (F.pmod(key, F.lit(HELD_OUT)) == 0).alias("held_out"))
    rows = HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="tokens", outputCol="features").transform(rows)
    known = rows.where("not held_out and salary_avg > 0").select("features", F.log("salary_avg").alias("pay"))
    quartiles = known.agg(F.percentile_approx("pay", [0.25, 0.75])).first()[0]
    role = F.when(F.col("salary_avg").isNull(), "undisclosed").when(F.col("held_out"), "test").otherwise("train").alias("role")
    if not quartiles:
        return rows.select("seq", role, "salary_avg", default_pay(F.col("experience")).alias("predicted_pay"))
    reach = OUTLIER_IQR * (quartiles[1] - quartiles[0])
    low, high = quartiles[0] - reach, quartiles[1] + reach
    known = known.select("features", F.greatest(F.lit(low), F.least(F.lit(high), "pay")).alias("label")).persist()
    try:
        model = LinearRegression(solver="l-bfgs", regParam=REGULARISATION, standardization=False).fit(known)
    finally:
        known.unpersist()
    estimate = F.greatest(F.lit(low), F.least(F.lit(high), "prediction"))
    return model.transform(rows).select("seq", role, "salary_avg", F.exp(estimate).alias("predicted_pay"))
