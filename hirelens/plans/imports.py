"""Bring in what earlier crawls left behind: files of postings, and saved pages without a crawl record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.salary import normalize_salaries
from ..operators import extract as X
from ..operators.postings import new_rows_for_store
from ..session import scratch_path
from ..sources.postings_io import read_json_arrays
from ..sources.tables import ARR, JOB_DETAILS, LISTINGS, TS

#: A posting as the crawls archive it: the listing, its detail record and the skills found in it.
RECORD = T.StructType([
    *LISTINGS.fields, *[f for f in JOB_DETAILS.fields if f.name not in LISTINGS.fieldNames()],
    T.StructField("skills", ARR), T.StructField("detail_crawled_at", TS)])


def import_json_archive(spark: SparkSession, folder: str, store_path: str) -> DataFrame:
    """Append the postings in the JSON array files of ``folder`` to the store that lacks them; returns these.

    Of records that share an id, the one with the lowest seq counts, whatever
    files they are in. Stored postings stay as they are, so a second import of
    the same files adds nothing. The new rows are written apart first: a run
    that stops before the store has them can simply start again.
    """
    store = spark.read.parquet(store_path)
    path = scratch_path(spark, "imported")
    new_rows_for_store(store, read_json_arrays(spark, folder, RECORD)).write.parquet(path)
    added = spark.read.parquet(path)
    (store.limit(0).unionByName(added, allowMissingColumns=True).select(*store.columns)
     .write.mode("append").parquet(store_path))
    return added


def import_html_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The job cards, with monthly pay, of search-result pages saved as plain HTML files.

    A file is one page; its name ends in the page's number, as ``page-17.html``
    does. Bytes that aren't UTF-8 become replacement characters. Files without
    cards (challenge pages, empty results) give no rows, and a page that was cut
    off gives the cards it has. ``source_url`` is the path of the file.
    """
    files = spark.read.text(folder, wholetext=True).select("value", "_metadata.file_name", "_metadata.file_path")
    pages = files.select(
        F.regexp_extract("file_name", r"([0-9]+)[^0-9]*$", 1).try_cast("bigint").alias("snapshot_id"),
        F.col("file_path").alias("url"), F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.make_valid_utf8("value").alias("html"))
    return normalize_salaries(X.cards_from_pages(X.parse_list_pages(pages))).drop("url", "page", "fetched_at")
