"""Streaming ingest agrees with the batch crawl, survives replays and restarts.

Pages are small invented list and posting pages written as arriving files.
"""

import os
import tempfile
import time

from pyspark.sql import functions as F

from hirelens.plans.crawl import parse_pages, plan_integrated_crawl
from hirelens.sources.tables import LISTINGS, PAGE_SNAPSHOTS
from hirelens.streaming.counts import run_new_posting_counts


def _card(job_id, title, salary="月薪40,000元"):
    return (f'<div class="date-container">10/19</div><div class="info-container"><h2>'
            f'<a data-gtm-joblist="職缺-職缺名稱" href="//jobs.example/job/{job_id}">{title}</a></h2>'
            f'<div class="info-tags"><a data-gtm-joblist="職缺-薪資-1">{salary}</a></div></div>')


def _detail(text):
    return f'<html><body><p class="job-description__content">{text}</p></body></html>'


CHALLENGE = "<html><head><title>Just a moment...</title></head></html>"


def _pages():
    pages = [
        # list page 1: a, b; a's detail fails, b ok
        (0, "list", "https://jobs.example/s?jobcat=1&page=1", "<html>" + _card("a", "A") + _card("b", "B") + "</html>"),
        (1, "detail", "https://jobs.example/job/a", CHALLENGE),
        (2, "detail", "https://jobs.example/job/b", _detail("Python")),
        # list page 2: a again (now with a good detail), c stored already
        (3, "list", "https://jobs.example/s?jobcat=1&page=2", "<html>" + _card("a", "A2") + _card("c", "C") + "</html>"),
        (4, "detail", "https://jobs.example/job/a", _detail("R and SQL")),
        (5, "detail", "https://jobs.example/job/c", _detail("Java")),
        # list page 3: b repeated with its own detail page, d new
        (6, "list", "https://jobs.example/s?jobcat=2&page=1", "<html>" + _card("b", "B2") + _card("d", "D") + "</html>"),
        (7, "detail", "https://jobs.example/job/b", _detail("Scala")),
        (8, "detail", "https://jobs.example/job/d", _detail("Spark")),
    ]
    return [(sid, url, kind, 1, html) for sid, kind, url, html in pages]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, url string, kind string, page int, html string") \
        .withColumn("fetched_at", F.lit("2026-07-01 10:00:00").cast("timestamp")) \
        .select(*PAGE_SNAPSHOTS.fieldNames())


def _stage(spark, rows, inbox, owner_groups):
    """One file per list page group, with increasing modification times."""
    for group in owner_groups:
        part = [r for r in rows if r[0] in group]
        before = set(os.listdir(inbox)) if os.path.isdir(inbox) else set()
        _frame(spark, part).coalesce(1).write.mode("append").parquet(inbox)
        new = [f for f in os.listdir(inbox) if f.startswith("part-") and f not in before]
        stamp = time.time() + len(os.listdir(inbox))
        for f in new:
            os.utime(os.path.join(inbox, f), (stamp, stamp))


def _ids(df):
    return {r.job_id: r for r in df.collect()}


def test_first_seen_counts_stream(spark):
    rows = [(1, "a", "https://x/s?jobcat=9100200101&page=1", "2026-07-02 01:00:00"),
            (2, "b", "https://x/s?jobcat=9100200101&page=1", "2026-07-02 01:00:00"),
            (3, "a", "https://x/s?jobcat=9100200102&page=1", "2026-07-01 05:00:00"),
            (4, "N/A", "https://x/s?jobcat=9100200102&page=1", "2026-07-01 05:00:00"),
            (5, "c", "https://x/s?jobcat=9100200102&page=1", "2026-07-01 05:00:00"),
            (6, "b", "https://x/s?keyword=z", "2026-07-03 05:00:00")]
    df = spark.createDataFrame(rows, "seq long, job_id string, source_url string, crawled_at string") \
        .withColumn("crawled_at", F.col("crawled_at").cast("timestamp"))
    for c in LISTINGS.fieldNames():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(LISTINGS[c].dataType))
    df = df.select(*LISTINGS.fieldNames())
    # In crawl order and against it, one file a batch, with a stop before the last.
    for parts in ((1, 3, 5), (5, 3, 1)):
        root = tempfile.mkdtemp(prefix="hirelens-counts-")
        inbox, out = os.path.join(root, "inbox"), os.path.join(root, "out")
        for lo in parts:
            df.where(F.col("seq").between(lo, lo + 1)).coalesce(1).write.mode("append").parquet(inbox)
            if lo != parts[0]:
                counts = run_new_posting_counts(spark, inbox, out, files_per_batch=1)
        got = {(r.category, r.run_date): r.n for r in counts.collect()}
        assert got == {("0101", "20260702"): 2, ("0102", "20260701"): 1}
