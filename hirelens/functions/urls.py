"""Posting ids, detail URLs, search category codes and run dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import WORD_CHAR

#: Detail pages live at this prefix followed by the posting id.
DETAIL_URL_PREFIX = "https://jobs.example/job/"
#: Category code written when a search URL has no jobcat; cut to its last four like codes.
UNKNOWN_CATEGORY = "unknown"
CATEGORY_CHARS = 4

_JOBCAT = f"jobcat=({WORD_CHAR}+)"


def detail_url(job_id: Column, prefix: str = DETAIL_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), job_id)


def job_id_from_url(url: Column) -> Column:
    """Text after the last '/job/' of a detail URL; null when there is none."""
    return F.when(url.contains("/job/"), F.substring_index(url, "/job/", -1))


def category_code(source_url: Column) -> Column:
    """Last four characters of the first jobcat value of a search URL ('nown' when absent)."""
    code = F.regexp_extract(source_url, _JOBCAT, 1)
    code = F.when(code != "", code).otherwise(F.lit(UNKNOWN_CATEGORY))
    return F.substring(code, -CATEGORY_CHARS, CATEGORY_CHARS)


def utc_date(ts: Column) -> Column:
    """A timestamp's UTC date, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_date_text(ts: Column) -> Column:
    """yyyyMMdd of a timestamp's UTC date."""
    return F.date_format(utc_date(ts), "yyyyMMdd")
