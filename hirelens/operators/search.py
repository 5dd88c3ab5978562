"""Ranked full-text search over postings, for Chinese and English, by an inverted index.

English terms are runs of ASCII letters and digits in lower case; Chinese, which
has no spaces, is indexed by overlapping pairs of characters. The index lists
for each term the postings that have it and how often, clustered by term, so a
search reads only the parts of the files that hold its own terms. Postings are
ranked by BM25.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How soon further occurrences of a term stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Digits that scores are rounded to before ranking.
DIGITS = 6


def terms(text: Column) -> Column:
    """The search terms of a text, repeats kept; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit("([a-z0-9]+)"), 1)
    pairs = F.regexp_extract_all(lowered, F.lit(r"(?=([\x{4E00}-\x{9FFF}]{2}))"), 1)
    return F.coalesce(F.concat(words, pairs), F.array().cast("array<string>"))


def build_index(postings: DataFrame, path: str) -> None:
    """Write the index of ``postings`` (job_id, job_title, job_description) below ``path``.

    Postings without an id can't be found and are left out.
    """
    found = postings.where("job_id is not null").select(
        "job_id", "job_title", F.concat(terms(F.col("job_title")), terms(F.col("job_description"))).alias("terms"))
    found.select("job_id", "job_title", F.size("terms").alias("length")).write.parquet(f"{path}/postings")
    (found.select("job_id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
     .groupBy("term", "job_id", "length").agg(F.count("*").alias("n"))
     .repartitionByRange("term", "job_id").sortWithinPartitions("term").write.parquet(f"{path}/terms"))


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best postings for each query: query, rank, job_id, job_title and score.

    Only postings that have a term of the query are returned. Ties go to the
    lower id. A query asked twice is answered once.
    """
    postings, index = spark.read.parquet(f"{path}/postings"), spark.read.parquet(f"{path}/terms")
    size = postings.agg(F.count("*").alias("n"), F.avg("length").alias("length")).first()
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))
    wanted = [r.term for r in asked.select("term").distinct().collect()]
    hits = index.where(F.col("term").isin(wanted))
    spread = hits.groupBy("term").agg(F.count("*").alias("d"))
    weight = F.log(1 + (F.lit(size["n"]) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    # One row for each term of the queries, so these sides are as small as the queries.
    weights = F.broadcast(asked.join(F.broadcast(spread), "term").select("query", "term", weight.alias("weight")))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size["length"]))
    scores = (hits.join(weights, "term").groupBy("query", "job_id")
              .agg(F.round(F.sum(F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)), DIGITS).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "job_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return postings.join(F.broadcast(top), "job_id").select("query", "rank", "job_id", "job_title", "score")
