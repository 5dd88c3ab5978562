"""Plan shapes that matter at scale: where Python runs, what is scanned, how keep-first shuffles."""

import re

import pytest

from hirelens import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_extraction_uses_one_arrow_pass(spark, small_dir):
    plan = _plan(Q.extract_listings(spark, small_dir))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(Q.flagship_industry_pay(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = sorted(f.split(":")[0] for f in schema.split(","))
    assert cols == ["experience", "industry", "salary"]


def test_keep_first_limits_before_shuffle(spark, small_dir):
    plan = _plan(Q.union_dedup(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    lines = plan.splitlines()
    partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(job_id" in l)
    assert exchange < partial   # printed top-down: the partial limit runs below (before) the shuffle
