"""Saved pages: one row per distinct snapshot, with the posting id of detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import job_id_from_url
from .tables import PAGE_SNAPSHOTS, bind_schema

LIST, DETAIL = "list", "detail"


def distinct_snapshots(pages: DataFrame) -> DataFrame:
    """Drop repeated arrivals of the same snapshot.

    A snapshot that arrives twice is an exact copy (same id, same page), so
    a hash distinct over the row is exact; it avoids sorting page bodies,
    which a keep-first by id would need.
    """
    return pages.distinct()


def with_job_id(pages: DataFrame) -> DataFrame:
    """Saved pages (copies kept) with ``job_id`` for posting pages."""
    df = bind_schema(pages, PAGE_SNAPSHOTS)
    return df.withColumn("job_id", F.when(F.col("kind") == DETAIL, job_id_from_url(F.col("url"))))


def read_snapshots(pages: DataFrame) -> DataFrame:
    """Distinct saved pages with ``job_id`` for detail pages (text after the last '/job/')."""
    df = distinct_snapshots(bind_schema(pages, PAGE_SNAPSHOTS))
    return df.withColumn("job_id", F.when(F.col("kind") == DETAIL, job_id_from_url(F.col("url"))))


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages from parquet files (one row per page) under ``path``."""
    return read_snapshots(spark.read.schema(PAGE_SNAPSHOTS).parquet(path))
