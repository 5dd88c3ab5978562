"""Saved searches, resume points and the list-page URLs still to crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.topk import keep_first

FIRST_PAGE = 1


def resume_point(searches: DataFrame, progress: DataFrame) -> DataFrame:
    """Per search, the last page of its latest progress save (ties: larger page); else 1."""
    latest = keep_first(progress, ["query_params"],
                        [F.desc_nulls_last("saved_at"), F.desc_nulls_last("last_page")])
    return (searches.select("search_id", "query_params")
            .join(latest.select("query_params", "last_page"), "query_params", "left")
            .select("search_id", "query_params",
                    F.coalesce("last_page", F.lit(FIRST_PAGE)).cast("int").alias("last_page")))


def page_manifest(searches: DataFrame, progress: DataFrame) -> DataFrame:
    """One row per (search, page) from max(start, resume page) to end_page inclusive."""
    resume = resume_point(searches, progress).select("search_id", "last_page")
    first = F.greatest(F.col("start_page"), F.col("last_page"))
    return (searches.join(resume, "search_id")
            .where(F.col("end_page").isNotNull() & (F.col("start_page") <= F.col("end_page"))
                   & (first <= F.col("end_page")))
            .select("search_id", "base_url", "query_params",
                    F.explode(F.sequence(first, F.col("end_page"))).alias("page"))
            .select("search_id", F.col("page").cast("int").alias("page"),
                    F.concat(F.col("base_url"), F.lit("?"), F.col("query_params"),
                             F.lit("&page="), F.col("page").cast("string")).alias("url")))
