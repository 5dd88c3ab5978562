"""Approximate queries stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hirelens import queries as Q
from hirelens.plans.features import build_features
from hirelens.sources.partitioned import with_category_and_date
from hirelens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_quantiles_within_rank_error(spark, data_dir):
    got = {r.industry: r for r in Q.approx_industry_salary_quantiles(spark, data_dir).collect()}
    feats = build_features(read_table(spark, data_dir, "listings")).where("industry is not null")
    values = {}
    for r in feats.select("industry", "salary_avg").collect():
        values.setdefault(r.industry, []).append(r.salary_avg)
    assert set(got) == set(values)
    for ind, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ind].n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, q in ((0.25, got[ind].q1), (0.5, got[ind].median), (0.75, got[ind].q3)):
            exact = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - exact) for r in ranks) <= tol
        assert got[ind].q1 <= got[ind].median <= got[ind].q3


def test_distinct_estimate_within_five_percent(spark, data_dir):
    got = {(r.category, r.run_date): r for r in Q.approx_distinct_postings(spark, data_dir).collect()}
    lst = Q.null_sentinels(spark, data_dir).where("job_id is not null")
    exact = (with_category_and_date(lst).groupBy("category", "run_date")
             .agg(F.count("*").alias("rows"), F.countDistinct("job_id").alias("d")).collect())
    assert len(got) == len(exact) > 0
    for r in exact:
        g = got[(r.category, r.run_date)]
        assert g.rows == r.rows and g.distinct_ids <= g.rows
        assert abs(g.distinct_ids - r.d) <= 0.05 * r.d


def test_extracted_cards_agree_with_audit(spark, data_dir):
    audit = {r.snapshot_id: r for r in Q.audit_pages(spark, data_dir).collect()}
    cards = Q.extract_listings(spark, data_dir).groupBy("snapshot_id").count().collect()
    for r in cards:
        assert audit[r.snapshot_id].n_cards == r["count"]
    assert all(a.n_cards == 0 for sid, a in audit.items() if a.challenge)
    dates = Q.align_update_dates(spark, data_dir)
    short = [sid for sid, a in audit.items() if a.dates_short]
    if short:
        missing = dates.where(F.col("snapshot_id").isin(short) & (F.col("update_date") == "N/A")).count()
        assert missing >= len(short)
