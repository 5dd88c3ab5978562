"""Crawl jobs write their outputs in the promised shapes (pages invented for the tests)."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from hirelens.plans import crawl as C
from hirelens.sources.tables import LISTINGS
from tests.test_streaming import _frame, _pages


def _listings(spark):
    rows = [(10, "b", "B"), (11, "N/A", "x"), (12, "a", "A"), (13, "b", "B again"), (14, "zz", "Z")]
    df = spark.createDataFrame(rows, "seq long, job_id string, job_title string")
    for c in LISTINGS.fieldNames():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(LISTINGS[c].dataType))
    return df.select(*LISTINGS.fieldNames())


def test_list_crawl_outputs(spark):
    out = tempfile.mkdtemp(prefix="hirelens-list-")
    res = C.run_list_crawl(_frame(spark, _pages()), out)
    rows = {r.job_id: r for r in res.listings.collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    assert rows["a"].job_title == "A" and rows["a"].salary_avg == 40000.0
    assert rows["b"].job_title == "B"
    folders = sorted(os.path.relpath(p, res.csv_path) for p in glob.glob(os.path.join(res.csv_path, "category=*", "run_date=*")))
    assert folders == ["category=1/run_date=20260701", "category=2/run_date=20260701"]
    part = glob.glob(os.path.join(res.csv_path, "category=1", "run_date=20260701", "*.csv"))[0]
    with open(part, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    assert res.audit.count() == 3


def test_detail_crawl_outputs(spark):
    out = tempfile.mkdtemp(prefix="hirelens-detail-")
    res = C.run_detail_crawl(_listings(spark), _frame(spark, _pages()), out)
    rows = sorted((r.seq, r.job_id, r.job_description, tuple(r.tools), tuple(r.skills))
                  for r in res.postings.collect())
    # 'a': its lowest non-failed page says 'R and SQL'; loose tags; tools default to '不拘'.
    assert rows == [(10, "b", "Python", ("不拘",), ("Python",)),
                    (12, "a", "R and SQL", ("不拘",), ("R", "SQL")),
                    (13, "b", "Python", ("不拘",), ("Python",))]
    assert {r.snapshot_id for r in res.quarantined.collect()} == {1}
    assert glob.glob(os.path.join(res.paths["csv"], "*.csv"))
    assert glob.glob(os.path.join(res.paths["json"], "*.json"))


def test_detail_crawl_range(spark):
    out = tempfile.mkdtemp(prefix="hirelens-detail-range-")
    res = C.run_detail_crawl(_listings(spark), _frame(spark, _pages()), out, start=1, end=3)
    assert sorted(r.seq for r in res.postings.collect()) == [12]


def test_integrated_crawl_outputs_and_rerun(spark):
    out = tempfile.mkdtemp(prefix="hirelens-crawl-")
    pages = _frame(spark, _pages())
    store = spark.createDataFrame([("c",)], "job_id string")
    first = C.run_integrated_crawl(pages, store, os.path.join(out, "run1"))
    assert sorted(r.job_id for r in first.added.collect()) == ["a", "b", "d"]
    progress = {r.query_params: r.last_page for r in spark.read.parquet(first.paths["progress"]).collect()}
    assert progress == {"jobcat=1": 2, "jobcat=2": 1}
    assert spark.read.parquet(first.paths["quarantine"]).count() == 1
    assert glob.glob(os.path.join(first.paths["by_category"], "category=*", "run_date=*"))
    stored = spark.read.parquet(first.paths["store"]).select("job_id").unionByName(store)
    again = C.run_integrated_crawl(pages, stored, os.path.join(out, "run2"))
    assert again.added.count() == 0
